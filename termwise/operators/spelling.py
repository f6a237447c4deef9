"""Closest known words for misspelt ones.

Two words within two edits of each other have, wherever one of them is cut,
a half on one side that is within a single edit of the other's.  Halves within
one edit become equal once at most one character is taken out of each.  So
words are joined on their halves with up to one character taken out, which
gives about one row per character and never pairs all words; the true distance
is then computed for the pairs that meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.operators.sizing import spread_by

MOST_EDITS = 2


def _keys(side: str, length: Column, half: Column) -> Column:
    """Keys of a half of a known word of ``length``: itself, and without each
    of its characters in turn."""
    places = F.when(F.length(half) > 0, F.sequence(F.lit(1), F.length(half))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(half, F.lit(1), i - 1), F.substring(half, i + 1, F.length(half))))
    return F.transform(F.array_distinct(F.array_append(shorter, half)), lambda x: F.xxhash64(F.lit(side), length, x))


def _known_keys(word: Column) -> Column:
    length, middle = F.length(word), F.floor(F.length(word) / 2).cast("int")
    left, right = F.substring(word, F.lit(1), middle), F.substring(word, middle + 1, length)
    return F.concat(_keys("left", length, left), _keys("right", length, right))


def _asked_keys(word: Column) -> Column:
    """Keys under which known words within two edits of ``word`` can stand:
    their length differs by up to two, the half that agrees by up to one."""
    size, out = F.length(word), []
    for longer in range(-MOST_EDITS, MOST_EDITS + 1):
        length = size + longer
        middle = F.floor(length / 2).cast("int")
        for shift in (-1, 0, 1):
            left, right = middle + shift, length - middle + shift
            none = F.array().cast("array<bigint>")
            fits = lambda half: (length > 0) & (half >= 0) & (half <= size)
            out.append(F.when(fits(left), _keys("left", length, F.substring(word, F.lit(1), left))).otherwise(none))
            out.append(F.when(fits(right), _keys("right", length, F.substring(word, size - right + 1, right))).otherwise(none))
    return F.array_distinct(F.concat(*out))


def closest_words(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``word, suggestion, distance``: for each ``asked`` word the closest one
    of ``known`` (``word, df``), if it is within ``MOST_EDITS`` edits.

    Ties go to the larger ``df``, then to the first word.  Words of ``asked``
    are distinct; an edit adds, drops or replaces one character.
    """
    left = spread_by(asked, "word").select("word", F.explode(_asked_keys(F.col("word"))).alias("key"))
    right = spread_by(known, "word").select(F.col("word").alias("suggestion"), "df", F.explode(_known_keys(F.col("word"))).alias("key"))
    near = F.levenshtein("word", "suggestion", MOST_EDITS)
    # A few bytes of a word give a hundred keys, so a table that looks small enough
    # to be broadcast is not: both sides are shuffled.
    pairs = left.join(right.hint("merge"), "key").select("word", "suggestion", "df", near.alias("distance")).filter(F.col("distance") >= 0)
    best = pairs.groupBy("word").agg(F.min(F.struct("distance", (-F.col("df")).alias("less"), "suggestion")).alias("best"))
    return best.select("word", "best.suggestion", "best.distance")


# What ``closest_words`` returns, over views ``asked`` and ``known``, by
# comparing all words; for tests.
CLOSEST_WORDS_SQL = f"""
SELECT a.word, k.word AS suggestion, levenshtein(a.word, k.word)::INT AS distance
FROM asked a JOIN known k ON abs(length(a.word) - length(k.word)) <= {MOST_EDITS} AND levenshtein(a.word, k.word) <= {MOST_EDITS}
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY levenshtein(a.word, k.word), k.df DESC, k.word) = 1
"""
