"""Column-level building blocks.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed by ``strip_ws``: space, tab, newline, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# A genre list as the metadata source writes it: brackets around zero or more
# single- or double-quoted strings separated by commas, e.g. "['Drama', 'Comedy']".
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
GENRE_LIST_PATTERN = rf"^\[\s*(?:{_QUOTED}\s*(?:,\s*{_QUOTED}\s*)*)?\]$"
GENRE_ITEM_PATTERN = _QUOTED

# Tokens of an overview: maximal runs of two or more Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]{2,}"


def strip_ws(col: Column | str) -> Column:
    """Trim surrounding white space (not only spaces)."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def blank(col: Column | str) -> Column:
    """True when the value is null or empty after trimming white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == "")


def parse_genre_list(col: Column | str) -> Column:
    """Parse a quoted-list text such as ``"['Drama', 'Comedy']"`` into an array.

    Items are unquoted and trimmed, order and case are kept.  Null, empty,
    pipe-separated, cut-off or otherwise malformed text gives an empty array,
    never null.
    """
    c = strip_ws(col)
    items = F.regexp_extract_all(c, F.lit(GENRE_ITEM_PATTERN), 0)
    unquoted = F.transform(items, lambda x: strip_ws(F.substring(x, 2, F.length(x) - 2)))
    return F.when(c.rlike(GENRE_LIST_PATTERN), unquoted).otherwise(
        F.array().cast("array<string>"))


def genre_list_parses(col: Column | str) -> Column:
    """True when the text (trimmed) is a well-formed quoted list."""
    return strip_ws(col).rlike(GENRE_LIST_PATTERN)


def parse_iso_date(col: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date when it is a real calendar date, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def truncate_text(col: Column | str, width: int = 200, suffix: str = "...") -> Column:
    """Text longer than ``width`` characters becomes its first ``width`` plus ``suffix``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit(suffix))).otherwise(c)


def tokens(col: Column | str) -> Column:
    """Lower-cased overview tokens; null text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def round6(col: Column) -> Column:
    """Round half to even at six places, as Python's ``round`` does."""
    return F.bround(col, 6)


def minmax_scaled(col: str, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo); a null value, or hi equal to lo, gives 0."""
    x = F.col(col).cast("double")
    return F.when(x.isNull() | (hi == lo) | hi.isNull(), F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def iso_micros(col: Column | str) -> Column:
    """A timestamp as ISO text with six fraction digits: ``YYYY-MM-DDTHH:MM:SS.ffffff``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
