"""Cleaning raw feeds: sentinel nulls, numbers with units, and quarantine splits.

A raw value is *missing* when null, blank, or a sentinel such as ``'null'``;
missing values become null. A value that is present but does not parse is
not silently nulled: the whole row is routed to a quarantine output so bad
feed rows stay visible and never reach the clean table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.text import clean_text, is_missing_text

_NUMBER = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
_INTEGER = r"([+-]?[0-9]+)"
#: About as many rows of a raw feed go to one task at most.
TASK_ROWS = 500_000


def task_count(feed: DataFrame, rows: int = TASK_ROWS) -> int:
    """A number of partitions that gives a task about ``rows`` rows of the feed, or less if cores would be idle.

    Partitions of a given number are not merged by their size in bytes, which says little about the memory that the
    rows take once they are grouped.
    """
    return max(math.ceil(feed.count() / rows), feed.sparkSession.sparkContext.defaultParallelism)


def enough_partitions(feed: DataFrame) -> list[int]:
    """What to put before the columns of a ``repartition``, so that a task's memory doesn't grow with the feed.

    That is a number of partitions if the session's own gives a task more than ``TASK_ROWS`` rows, and else nothing.
    """
    n = math.ceil(feed.count() / TASK_ROWS)
    return [n] if n > int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def normalize_nulls(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn missing text (null, blank, ``'null'`` in any case) into null and trim the rest."""
    return df.withColumns({c: clean_text(c) for c in cols})


def parse_measure(c, units: Sequence[str], kind: str = "double") -> tuple[Column, Column]:
    """Parse a number written with an optional unit, e.g. ``'7.5 km'`` or ``'25mins'``.

    Spaces are removed and units compared case-insensitively; the longest
    unit is tried first. Returns ``(value, bad)``: ``value`` is null when the
    text is missing or does not parse, ``bad`` is true only when the text is
    present and does not parse.
    """
    col = F.col(c) if isinstance(c, str) else c
    compact = F.lower(F.regexp_replace(col, r"\s+", ""))
    alternatives = "|".join(sorted((u.lower() for u in units), key=len, reverse=True))
    number = _INTEGER if kind == "int" else _NUMBER
    pattern = f"^{number}(?:{alternatives})?$"
    matched = compact.rlike(pattern)
    value = F.when(matched, F.regexp_extract(compact, pattern, 1).try_cast(kind))
    missing = is_missing_text(col)
    bad = ~missing & value.isNull()
    return F.when(~missing, value), bad


def split_quarantine(df: DataFrame, bad: Column, keep: Sequence[str],
                     raw: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by the ``bad`` flag into (clean rows with ``keep``, bad rows with ``raw``)."""
    flagged = df.withColumn("__bad", F.coalesce(bad, F.lit(False)))
    return (flagged.where(~F.col("__bad")).select(*keep),
            flagged.where(F.col("__bad")).select(*raw))
