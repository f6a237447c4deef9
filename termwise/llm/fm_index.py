"""A compressed full-text index over sequences of words.

The text's Burrows-Wheeler transform is kept in a wavelet matrix, one packed
bit vector per bit of a word's number.  Backward search extends a pattern to
the left one word at a time; here many patterns take each step together.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)])
        self.zeros = len(bits) - int(self.before[-1])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        pair = rank * (len(text) + 1)
        pair[:-step] += rank[step:] + 1
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        step *= 2
        if rank[order[-1]] == len(text) - 1 or step >= len(text):
            return order


class FmIndex:
    """An index over several sequences, each owned by a document.

    Words are numbered from 1; 0 ends every sequence.
    """

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray):
        self.vocabulary = np.unique(np.concatenate(sequences))
        lengths = np.array([len(s) for s in sequences]) + 1
        ends = np.cumsum(lengths) - 1
        text = np.zeros(ends[-1] + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = self.number(np.concatenate(sequences))
        # Ends differ from each other, so no match runs over one.
        distinct = text + len(sequences)
        distinct[ends] = np.arange(len(sequences))
        order = suffix_array(distinct)
        self.size = len(text)
        column = text[order - 1]
        self.starts = np.searchsorted(np.sort(text), np.arange(len(self.vocabulary) + 2))
        self.levels = []
        current = column
        for bit in reversed(range(int(len(self.vocabulary)).bit_length())):
            bits = (current >> bit) & 1 == 1
            self.levels.append((bit, BitVector(bits)))
            current = np.concatenate([current[~bits], current[bits]])
        self.base = self._descend(np.arange(len(self.vocabulary) + 1), np.zeros(len(self.vocabulary) + 1, np.int64))
        # Smallest owner of any stretch of suffixes, from two overlapping powers of two.
        self.least = [np.repeat(owners, lengths)[order]]
        while 2 << (len(self.least) - 1) <= self.size:
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def number(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.vocabulary, words) + 1

    def _descend(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, vector in self.levels:
            ones = vector.rank(at)
            at = np.where((words >> bit) & 1 == 1, vector.zeros + ones, at - ones)
        return at

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a word before each pattern: the new stretches of suffixes."""
        both = self._descend(np.concatenate([words, words]), np.concatenate([low, high]))
        shift = self.starts[words] - self.base[words]
        return both[: len(words)] + shift, both[len(words) :] + shift

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for n in np.unique(level):
            which = level == n
            out[which] = np.minimum(self.least[n][low[which]], self.least[n][high[which] - (1 << int(n))])
        return out

    def first_owners(self, sequence: np.ndarray, length: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of an indexed sequence, up to ``length``.

        For the words at ``ends``: how many words up to there match somewhere
        besides that place itself, and the smallest owner of such a match of
        full length (the largest integer where there is none).  Both have a
        value for every word of the sequence.
        """
        numbers = self.number(sequence)
        low, high = self.starts[numbers[ends]], self.starts[numbers[ends] + 1]
        matched = np.zeros(len(numbers), np.int64)
        first = np.full(len(numbers), np.iinfo(np.int64).max)
        for step in range(1, length + 1):
            # A single suffix is the place itself.
            alive = high - low > 1
            ends, low, high = ends[alive], low[alive], high[alive]
            matched[ends] = step
            if step == length:
                first[ends] = self.least_owner(low, high)
                break
            within = ends >= step
            ends, low, high = ends[within], low[within], high[within]
            low, high = self.extend(numbers[ends - step], low, high)
        return matched, first
