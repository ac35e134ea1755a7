"""Near-duplicate embeddings: int8 tile products with error bounds, then exact cosines.

Equal vectors are counted once. The rest of each label is dealt into tiles, and one task
compares two tiles: the product of their 8-bit roundings is exact, and for each pair
bounds how far the true cosine can be from it. Only pairs that might reach the threshold are
recomputed in double precision. A task returns link counts and a forest, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bizlens.llm.components import connected_components, roots
from bizlens.llm.storage import stored

#: Vectors on each side of a tile product.
TILE = 2048
#: Rows of a tile that are multiplied at once.
STRIP = 256


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rounding of unit vectors: whole numbers, the scale of each, and the length of what was lost."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all rows of ``left`` and ``right``, unit vectors, with a cosine of at least ``threshold``.

    With a = a' + e and b = b' + f, a.b - a'.b' = a'.f + e.b, which is at most |a'||f| + |e||b|. Products of
    8-bit numbers add up to less than 2^24 for up to 1,000 dimensions, where single precision is exact.
    """
    exact = np.float32 if left.shape[1] <= 1000 else np.float64
    (a, a_scale, a_lost), (b, b_scale, b_lost) = quantised(left), quantised(right)
    a_length = np.linalg.norm(a * a_scale[:, None], axis=1)
    b = b.T.astype(exact)
    for at in range(0, len(a), STRIP):
        own = slice(at, at + STRIP)
        about = (a[own].astype(exact) @ b) * a_scale[own, None] * b_scale
        most = about + a_length[own, None] * b_lost + a_lost[own, None]
        i, j = np.nonzero(most >= threshold - 1e-9)
        i += at
        for some in range(0, len(i), 1 << 18):
            x, y = i[some:some + (1 << 18)], j[some:some + (1 << 18)]
            near = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            yield x[near], y[near]


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """Groups of vectors with the same label and a cosine of at least ``threshold``.

    Returns one row per row of ``vectors``: its id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id in reach) and ``kept`` (whether that is its own). Vectors that are null,
    empty or zero, hold a null or non-finite number, or have no label link with nothing; nor do vectors of
    different length. Equal vectors of a label link with each other; other columns are not read.
    """
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    valid = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    # Two hashes of the vector name it; copies then meet by name and don't carry their numbers.
    named = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0))) \
        .withColumn("name", F.when(valid, F.concat_ws("/", F.col("label").cast("string"), F.xxhash64("vector"),
                                                      F.xxhash64(F.reverse("vector"), F.lit(1)))))
    named = stored(named, "vectors")
    distinct = named.where("name is not null").groupBy("name").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("width", F.size("vector"))
    distinct = stored(distinct, "distinct-vectors")
    found = stored(_tile_links(distinct, threshold), "vector-links")

    links = found.groupBy("name").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.where("root is not null").select("name", "root"))
    placed = stored(distinct.select("name", "first", "copies").join(links, "name", "left")
                    .join(groups.withColumnRenamed("node", "name"), "name", "left")
                    .withColumn("component", F.coalesce("component", "name")), "placed-vectors")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(placed.join(least, "component").select(
        "name", "component_id", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")), "labels")
    component = F.coalesce("component_id", "id")
    return named.select("id", "name").join(labels, "name", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _tile_links(distinct: DataFrame, threshold: float) -> DataFrame:
    """For each vector and pair of tiles: ``n_links``, counted with copies, and the ``root`` it hangs on."""
    sizes = stored(distinct.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")),
                   "tile-counts")
    own = F.pmod(F.xxhash64("name"), F.col("tiles")).cast("int")
    dealt = distinct.join(sizes, ["label", "width"]).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .select("label", "width", "name", "copies", "vector", "own",
                F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def run(group: pa.Table) -> pa.Table:
        width = group["width"][0].as_py()
        group = group.sort_by("name")
        names, copies = group["name"], group["copies"].to_numpy()
        unit = np.concatenate([c.flatten().to_numpy() for c in group["vector"].chunks]).reshape(-1, width)
        # Divided by the largest number first, so that no square overflows or vanishes.
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        tile, i, j = group["own"].to_numpy(), group["i"][0].as_py(), group["j"][0].as_py()
        left, right = np.nonzero(tile == i)[0], np.nonzero(tile == j)[0]
        n_links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
        for x, y in close_pairs(unit[left], unit[right], threshold):
            x, y = left[x], right[y]
            if i == j:
                x, y = x[x < y], y[x < y]
            n_links += np.bincount(x, copies[y], len(unit)).astype(np.int64)
            n_links += np.bincount(y, copies[x], len(unit)).astype(np.int64)
            here = np.arange(len(unit))
            root = roots(len(unit), np.concatenate([here, x]), np.concatenate([root, y]))
        linked = np.nonzero(n_links)[0]
        return pa.table({"name": names.take(linked), "n_links": n_links[linked], "root": names.take(root[linked])})

    return dealt.groupBy("label", "width", "i", "j").applyInArrow(run, "name string, n_links long, root string")
