"""The search request log: de-duplication, validation and text
normalisation shared by the request reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.operators.retrieval import DEFAULT_K

# White space for query text: ASCII space and controls plus the Unicode
# space separators, line and paragraph separators, NEL and the
# information-separator controls.
WHITE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` (copies of a request are identical)."""
    return requests.dropDuplicates(["request_id"])


def normalized_text(text: Column | str) -> Column:
    """Lower-cased (full Unicode), white-space runs made one space, trimmed.
    Blank text becomes ``""``; NULL stays NULL."""
    c = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(F.lower(c), WHITE_SPACE, " ")
    return F.regexp_replace(spaced, "^ | $", "")


def is_blank(text: Column | str) -> Column:
    return normalized_text(text) == F.lit("")


def requested_k(top_k: Column | str = "top_k") -> Column:
    """Result depth asked for: ``top_k`` when positive, the default when
    NULL; NULL (rejected) for 0 or below."""
    c = F.col(top_k) if isinstance(top_k, str) else top_k
    return F.when(c.isNull(), F.lit(DEFAULT_K)).when(c > 0, c)


def query_keys(requests: DataFrame) -> DataFrame:
    """Distinct query texts as ``(qkey, text)`` with a compact ``bigint`` key.

    Work is shared per text, and the key (not the text, which may run to
    hundreds of words) is what the scoring joins and aggregations carry.
    Materialise the result: the ids are only stable once written.
    """
    texts = requests.select(F.col("query_text").alias("text")).filter(F.col("text").isNotNull()).distinct()
    return texts.select(F.monotonically_increasing_id().alias("qkey"), "text")
