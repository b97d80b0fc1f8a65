"""Text column functions: tokenising, ASCII clean-up and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of Unicode letters, Unicode digits, underscores and straight
# apostrophes.  Everything else (white space, punctuation, the curly apostrophe) splits.
TOKEN = r"[\p{L}\p{N}_']+"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text``, case kept; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN), 0), F.array().cast("array<string>"))


def strip_non_ascii(text: Column) -> Column:
    """``text`` without its non-ASCII characters."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def mask_non_ascii(text: Column, mark: str = "?") -> Column:
    """``text`` with each non-ASCII character replaced by ``mark``."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", mark)


def count_line(word: Column, count: Column) -> Column:
    """``'word: count'``."""
    return F.concat(word, F.lit(": "), count.cast("string"))


def last_digits(n: Column, width: int = 4) -> Column:
    """The last ``width`` digits of ``n``, zero-padded on the left."""
    return F.substring(F.concat(F.lit("0" * width), n.cast("string")), -width, width)
