"""Encodings of words, made once and kept, as most words of a text recur."""

from __future__ import annotations

from collections.abc import Callable, Iterable

# Entries kept, and the longest part that is kept.
MOST = 1_000_000
LONGEST = 64
# Parts encoded at once; a tokenizer's own results are far larger than their ids.
AT_ONCE = 5_000


class Remembered:
    """What ``encode_all`` makes of parts of texts.

    It gets lists of the parts that are not known yet.  Long ones are
    forgotten again, and once there are more than ``most`` all but those of
    the latest texts, so texts full of junk words take bounded memory.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[object]], most: int = MOST):
        self.encode_all, self.most, self.known = encode_all, most, {}

    def encoded(self, texts: list[list[str]]) -> list[list]:
        """The encodings of each text's parts."""
        known = self.known
        new = [part for part in set().union(*texts) if part not in known]
        for i in range(0, len(new), AT_ONCE):
            some = new[i : i + AT_ONCE]
            known.update(zip(some, self.encode_all(some), strict=True))
        out = [[known[part] for part in parts] for parts in texts]
        for part in new:
            if len(part) > LONGEST:
                del known[part]
        if len(known) > self.most:
            # Words in use just now are those that recur most.
            self.known = {part: known[part] for part in set().union(*texts) if part in known}
        return out
