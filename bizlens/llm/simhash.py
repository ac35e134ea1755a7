"""Near-duplicate texts by SimHash: pigeonhole blocks, then the exact bit distance.

Fingerprints that differ in at most ``distance`` bits must agree on ``distance``
fewer blocks than there are, so every close pair shares at least one choice of
``BLOCKS - distance`` whole blocks. Distinct fingerprints are joined on those
choices and each candidate's bit distance is checked. Equal texts share one
fingerprint and are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from bizlens.llm.components import connected_components, roots
from bizlens.llm.rows import in_small_batches, release_memory
from bizlens.llm.storage import stored

SEED = 42
#: Blocks a fingerprint is cut into. With distance 3 any three of six must agree: keys of about 32 bits.
BLOCKS = 6
#: Fingerprints that share a key are joined pair by pair up to this number; larger groups are compared in tiles.
CROWD = 64
#: Most fingerprints on either side of a tile.
TILE = 2048


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of ``text``, as an unsigned number.

    Words are runs without white space after lower-casing A-Z. A text of fewer words
    than ``shingle`` is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``id, fingerprint`` (a signed long with the same bits) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], "<u8")
            yield pa.record_batch([batch.column(0), pa.array(prints.view("<i8"))], ["id", "fingerprint"])
        release_memory()

    kind = docs.schema[id_col].dataType.simpleString()
    return (in_small_batches(docs).select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
            .mapInArrow(run, f"id {kind}, fingerprint long"))


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Every pair within the distance is connected by the links, and only such pairs are
    linked directly, but a crowded group yields a spanning set in place of all its pairs.
    """
    edges = np.linspace(0, 64, max(BLOCKS, distance + 1) + 1).round().astype(int)
    blocks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(sum(chosen)).astype(np.int64))
             for chosen in combinations(blocks, len(blocks) - distance)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask")) \
        .select("fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    sizes = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(keyed.join(stored(sizes, "block-sizes"), ["choice", "key"]), "blocks")

    few = shared.where(F.col("size") <= CROWD)
    pairs = few.withColumnRenamed("fingerprint", "a").join(
        few.select("choice", "key", F.col("fingerprint").alias("b")), ["choice", "key"]) \
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)) \
        .select("a", "b")
    return pairs.unionByName(_crowded(shared.where(F.col("size") > CROWD), distance))


def _crowded(shared: DataFrame, distance: int) -> DataFrame:
    """Links inside large groups: each pair of tiles is compared by one task, which returns a forest."""
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    dealt = (shared.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select("choice", "key", "fingerprint", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j")))

    def run(group: pa.Table) -> pa.Table:
        prints = np.sort(group["fingerprint"].to_numpy())
        left, right = [], []
        for at in range(0, len(prints), 512):
            i, j = np.nonzero(np.bitwise_count(prints[at:at + 512, None] ^ prints) <= distance)
            left.append((i + at)[i + at < j])
            right.append(j[i + at < j])
        root = roots(len(prints), np.concatenate(left), np.concatenate(right))
        child = np.nonzero(root != np.arange(len(prints)))[0]
        return pa.table({"a": prints[root[child]], "b": prints[child]})

    return dealt.groupBy("choice", "key", "i", "j").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and links
    chain. Returns ``id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id in reach, one row for each row of ``docs``; other columns are not read.
    Texts without words and null texts share fingerprint 0 and are linked like others. A row
    with a null id keeps it and never names a group that has another id.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    groups = stored(connected_components(close_links(distinct, distance)), "groups")
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(named.join(first, "component").select("fingerprint", "component_id"), "labels")
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
