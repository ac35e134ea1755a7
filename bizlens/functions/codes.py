"""Decoding codes and banding numbers into labels, as plain ``CASE``-like expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c, mapping: Mapping, default=None) -> Column:
    """Label of a code from ``mapping``; ``default`` (or null) for any other value."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    value = lookup[_col(c)]
    return F.coalesce(value, F.lit(default)) if default is not None else value


def band(c, edges: Sequence, labels: Sequence, above=None) -> Column:
    """Right-closed bands: the first ``labels[i]`` with ``c <= edges[i]``, else ``above``."""
    col = _col(c)
    out = F.lit(above)
    for edge, label in reversed(list(zip(edges, labels))):
        out = F.when(col <= edge, F.lit(label)).otherwise(out)
    return F.when(col.isNotNull(), out)
