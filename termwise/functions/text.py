"""Column expressions for turning raw text into word tokens.

A token is a maximal run of ASCII letters, digits and ``_``.  Every other
byte separates tokens, including each byte of a multi-byte (non-ASCII)
character, and tokens are lower-cased afterwards.  Because only ASCII
characters can be part of a token, lower-casing never maps a non-ASCII
letter (such as the Kelvin sign) onto an ASCII one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a token is made of.
TOKEN_PATTERN = "[A-Za-z0-9_]+"

# Leading or trailing white space, as stripped from stop words.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_as_text(content: Column | str) -> Column:
    """Decode raw bytes one character per byte (ISO-8859-1).

    Bytes 0-127 map to the same ASCII characters and bytes 128-255 to
    non-ASCII characters, so byte runs of ASCII word characters become the
    same runs of characters whatever the file's real encoding was.
    """
    return F.decode(_col(content), "ISO-8859-1")


def words_of_text(text: Column | str) -> Column:
    """Array of the tokens of a string column as they are written, in text
    order; each is still to be lower-cased."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def tokens_of_text(text: Column | str) -> Column:
    """Array of lower-case tokens of a string column, in text order.

    NULL text gives an empty array.
    """
    return F.transform(words_of_text(text), lambda t: F.lower(t))


def tokens_of_bytes(content: Column | str) -> Column:
    """Array of lower-case tokens of a binary column (raw file bytes)."""
    return tokens_of_text(bytes_as_text(content))


def normalize_word(word: Column | str) -> Column:
    """Stop-word form of a listed word: edge white space removed, lower-cased."""
    return F.lower(F.regexp_replace(_col(word), _EDGE_SPACE, ""))
