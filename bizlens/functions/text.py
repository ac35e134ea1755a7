"""Text cleaning: sentinel nulls, trimmed tokens and integer lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that raw feeds use to mean "no value" (compared after trim, any case).
MISSING_SENTINELS = ("", "null")


# Characters stripped from both ends of raw text.
WHITESPACE = " \t\n\r\f\v"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Text with white space (not only spaces) removed from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_missing_text(c, sentinels: Iterable[str] = MISSING_SENTINELS) -> Column:
    """True when the text is null, blank, or a sentinel such as ``'null'`` (any case)."""
    col = _col(c)
    lowered = F.lower(strip(col))
    return col.isNull() | lowered.isin(*[s.lower() for s in sentinels])


def clean_text(c, sentinels: Iterable[str] = MISSING_SENTINELS) -> Column:
    """Trimmed text, or null when it is missing by :func:`is_missing_text`."""
    col = _col(c)
    return F.when(~is_missing_text(col, sentinels), strip(col))


def split_tokens(c, sep: str = ",") -> Column:
    """Split on a literal separator, trim each token and drop empty tokens."""
    parts = F.split(_col(c), "\\" + sep if sep in ".|+*?^$()[]{}\\" else sep)
    return F.filter(F.transform(parts, lambda t: strip(t)), lambda t: t != "")


def parse_int_list(c) -> Column:
    """Comma-separated integer ids as ``array<int>``.

    Missing text (null, blank, ``'null'``) is an empty list; tokens are
    trimmed, empty tokens dropped, integer tokens kept in written order with
    repeats, and any other token ignored, also numbers that no int can hold.
    """
    col = _col(c)
    tokens = F.filter(split_tokens(col), lambda t: t.rlike("^[+-]?[0-9]+$"))
    ints = F.filter(F.transform(tokens, lambda t: t.try_cast("int")), lambda i: i.isNotNull())
    return F.when(is_missing_text(col), F.array().cast("array<int>")).otherwise(ints)
