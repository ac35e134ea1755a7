"""Connected components of a link table, as DataFrame joins and aggregates.

Each pass hangs every node's larger neighbours on its smallest one, then its
smaller neighbours likewise, until only stars around each component's smallest
node remain. That takes a number of passes logarithmic in practice, never moves a
component into one task, and leaves links bounded by their first number.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from bizlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of one orderable type, in any direction; repeats,
    self-links and rows with a null are ignored. Returns ``node, component``: the smallest
    node in reach of every linked node but that one itself, which has no row, like nodes
    without links. Empty input gives no rows.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, F.col("b") > F.col("a"))
        edges = _hang(edges, F.lit(True))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _hang(edges: DataFrame, which) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` chosen by ``which``, and ``a``, to the smallest node around.

    The smallest neighbours are stored first: the join then shuffles both sides
    itself, and Spark can split the partition of a node with very many links.
    """
    least = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
    moved = (edges.where(which).join(least, "a").where(F.col("b") != F.col("least"))
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    own = least.where(F.col("a") != F.col("least")).select("a", F.col("least").alias("b"))
    return stored(moved.unionByName(own).distinct(), "links")


def _signature(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum, to see that a pass changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each of ``n`` positions linked by ``left[i] - right[i]``.

    Works on the pairs that one task found in its own block of rows.
    """
    root = np.arange(n)
    while True:
        least = np.minimum(root[left], root[right])
        was = root.copy()
        np.minimum.at(root, root[left], least)
        np.minimum.at(root, root[right], least)
        root = root[root]
        if (root == was).all() and (root[left] == root[right]).all():
            return root
