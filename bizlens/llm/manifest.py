"""Merkle manifest of a dataset: one digest for all rows, and a proof for each that it belongs there.

Rows of a group, in order, are the leaves of a tree in which every node is the digest of up to ``FAN`` nodes below it.
The groups' top nodes are the leaves of one more tree, whose top is the root. Whoever knows the root can check a
single row with its proof: the digests that stand beside its ancestors on the way up.

Proofs come from pointer jumping. Every node holds the segment of siblings that leads to its parent. A self-join on the
ancestor reached so far appends that ancestor's own segment, so each pass doubles the distance until all leaves have
reached the root. An ancestor at distance ``d`` serves up to ``FAN ** d`` leaves, and there are as many times fewer of
them: once one is shared by very many rows, all of them together are few enough for Spark to broadcast by their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from bizlens.llm.storage import stored

#: Nodes that one digest covers.
FAN = 8
#: Room for the level in a node's number, beside the position of its first leaf.
LEVELS = 64


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row's values, each as its length in bytes, ``:`` and its text; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf's to those below the root."""
    return digest(F.array_join(F.transform(proof, lambda s: F.lower(F.concat(F.hex(s["left"]), F.hex(s["right"])))), ""))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a proof; it differs from the manifest's if the row was changed."""
    return F.aggregate(proof, leaf, lambda below, s: digest(
        F.concat(F.lower(F.hex(s["left"])), below, F.lower(F.hex(s["right"])))))


def _ordered(leaves: DataFrame) -> DataFrame:
    """Number leaves in the order of group, id and digest: ``first`` over all, ``place`` and ``size`` in their ``tree``.

    Rows are range-partitioned, so a group with most of the rows spreads over tasks; only the number of rows
    per partition and group is put in order as a whole.
    """
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "digest")]
    sliced = leaves.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    local = stored(sliced.withColumn("local", F.row_number().over(Window.partitionBy("slice").orderBy(*order))),
                   "ordered-leaves")
    counts = local.groupBy("slice", "group").agg(F.count(F.lit(1)).alias("n"), F.min("local").alias("from"))
    own, before = Window.partitionBy("group"), Window.orderBy("slice", F.col("group").asc_nulls_first())
    starts = counts.withColumn("start", F.sum("n").over(before) - F.col("n")) \
        .withColumn("tree", F.min("start").over(own)).withColumn("size", F.sum("n").over(own)) \
        .withColumn("number", F.dense_rank().over(Window.orderBy("tree")) - 1).withColumnsRenamed({"slice": "s", "group": "g"})
    starts = stored(starts, "slice-starts")
    return local.join(starts, (F.col("slice") == F.col("s")) & F.col("group").eqNullSafe(F.col("g"))).select(
        (F.col("start") + F.col("local") - F.col("from")).alias("first"), "tree", "number", "size", "digest", "doc") \
        .withColumn("place", F.col("first") - F.col("tree"))


def _runs(nodes: DataFrame) -> DataFrame:
    """Nodes gathered below their common parents, in order."""
    members = F.struct("place", "node", "digest", *[c for c in ("doc",) if c in nodes.columns])
    return nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("place")).agg(
        F.min("first").alias("first"), F.ceil(F.first("size") / FAN).alias("size"), F.first("number").alias("number"),
        F.sort_array(F.collect_list(members)).alias("below"))


def _parents(runs: DataFrame, level: int) -> DataFrame:
    return runs.select("tree", "place", "first", "size", "number", (F.col("first") * LEVELS + level).alias("node"),
                       digest(F.array_join("below.digest", "")).alias("digest"))


def _segments(runs: DataFrame, level: int) -> DataFrame:
    """What leads from each node to its parent: ``node``, ``ancestor`` and the siblings on both sides."""
    def joined(digests: Column) -> Column:
        return F.unhex(F.array_join(digests, ""))

    at = F.col("at")
    return runs.select("first", F.col("below.digest").alias("digests"), F.posexplode("below").alias("at", "own")).select(
        F.col("own.node").alias("node"), *[F.col(f"own.{c}") for c in runs.schema["below"].dataType.elementType.names if c == "doc"],
        (F.col("first") * LEVELS + level).alias("ancestor"),
        F.array(F.struct(joined(F.slice("digests", F.lit(1), at)).alias("left"),
                         joined(F.slice("digests", at + 2, F.lit(FAN))).alias("right"))).alias("proof"))


def _jump(nodes: DataFrame, others: DataFrame) -> DataFrame:
    """Go on from each node's ancestor with that one's own segment; who is at the root stays there."""
    further = others.select(F.col("node").alias("reached"), F.col("ancestor").alias("beyond"), F.col("proof").alias("rest"))
    return nodes.join(further, F.col("ancestor") == F.col("reached"), "left") \
        .withColumn("proof", F.when(F.col("rest").isNull(), F.col("proof")).otherwise(F.concat("proof", "rest"))) \
        .withColumn("ancestor", F.coalesce("beyond", "ancestor")).select(nodes.columns)


def manifest(docs: DataFrame, columns: Sequence[str], group_col: str = "lang", id_col: str = "doc_id",
             keep: Sequence[str] | None = None) -> DataFrame:
    """Leaf, roots and proof of every row of ``docs``.

    ``columns`` are hashed into the leaf by :func:`leaf_digest`. Groups are ordered by their text's bytes and rows by
    id, each with null first; rows that share an id follow each other by digest. Returns ``doc`` (the ``keep`` columns,
    or all), ``leaf``, ``subroot`` (of the row's group), ``root`` and ``proof``, an array with the digests ``left`` and
    ``right`` of each ancestor as bytes. A lone row is its own root with an empty proof, and equal rows differ in
    their proofs only. Without rows there is no root and no result.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)))
    leaves = _ordered(docs.select(F.col(f"`{group_col}`").cast("string").alias("group"), F.col(f"`{id_col}`").alias("id"),
                                  leaf_digest(*(F.col(f"`{c}`") for c in columns)).alias("digest"), kept.alias("doc")))
    nodes = leaves.withColumn("node", F.col("first") * LEVELS) \
        .withColumn("doc", F.struct("doc", F.col("digest").alias("leaf"), "number"))
    level, tops = 0, []

    def climb(nodes: DataFrame) -> list[DataFrame]:
        """Build a tree over ``nodes``; returns the segments of each level. Its top nodes go to ``tops``."""
        nonlocal level
        found = []
        while True:
            tops.append(nodes.where("size = 1").select("first", "number", "node", "digest"))
            if nodes.where("size > 1").isEmpty():
                return found
            level += 1
            runs = stored(_runs(nodes), "runs")
            found.append(_segments(runs, level))
            nodes = stored(_parents(runs, level), "nodes")

    leaf_segments, *inner = climb(nodes) or [None]
    subroots = stored(_union(tops), "subroots")
    n_groups, tops = subroots.count(), []
    above = climb(subroots.select(F.lit(0).alias("tree"), F.col("number").cast("long").alias("place"), "first", "node",
                                  F.lit(n_groups).cast("long").alias("size"), "number", "digest"))
    root = _union(tops).first()

    # A lone leaf is its group's top node, so its way up begins among those.
    reached = nodes.where("size = 1").select("node", "doc", F.col("node").alias("ancestor"),
                                             F.array().cast("array<struct<left: binary, right: binary>>").alias("proof"))
    reached = _jump(reached, above[0]) if above else reached
    if leaf_segments:
        reached = reached.unionByName(leaf_segments)
    if inner or above:
        others, distance = stored(_union(inner + above), "segments"), 1
        while distance < level:
            reached = _jump(reached, others)
            distance *= 2
            if distance < level:
                others = stored(_jump(others, others), "segments")
    return reached.join(subroots.select("number", F.col("digest").alias("subroot")), F.col("doc.number") == F.col("number")) \
        .select("doc.doc", "doc.leaf", "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
