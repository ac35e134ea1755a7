"""Merkle manifests against a tree built in plain Python, on made-up rows."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bizlens.llm.manifest import folded_root, leaf_digest, manifest, siblings_digest

SCHEMA = "doc_id long, lang string, text string, leaf string, root long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Top of a tree over ``nodes`` and, for each of them, the siblings on its way up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i:i + 8], below[i:i + 8]) for i in range(0, len(nodes), 8)]
        for run, leaves in runs:
            for at, own in enumerate(leaves):
                for i in own:
                    siblings[i] += run[:at] + run[at + 1:]
        nodes, below = [digest(*run) for run, _ in runs], [sum(leaves, []) for _, leaves in runs]
    return nodes[0], siblings


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row[:3])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [tree([own for *_, own in sorted(groups[g])]) for g in names]
    root, above = tree([top for top, _ in tops])
    return sorted((own, top, root, digest(*path, *up)) for g, (top, paths), up in zip(names, tops, above)
                  for (*_, own), path in zip(sorted(groups[g]), paths))


ROWS = [(i, "en", f"text {i}", "x", i) for i in range(70)] + [(i, None, None, "x", 1) for i in range(9)] \
    + [(5, "dé", "", None, None), (None, "fr", "no id", "x", 2), (7, "fr", "twice", "x", 2), (7, "fr", "twice", "x", 2),
       (7, "fr", "other", "x", 2), (8, "fr", "long " * 50_000, "x", 2)]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:8], ROWS[:1] + ROWS[79:81], [(1, f"l{i}", "x", "y", i) for i in range(9)]],
                         ids=["mixed", "one row", "one run", "lone rows", "nine groups"])
def test_manifest_matches_a_plain_tree(spark, rows):
    found = manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "lang", "text"])
    assert found.schema["doc"].dataType.names == ["doc_id", "lang", "text", "leaf", "root"]
    got = found.withColumn("path", siblings_digest(F.col("proof"))).withColumn("folded", folded_root(F.col("leaf"), F.col("proof")))
    got = got.collect()
    assert sorted((r.leaf, r.subroot, r.root, r.path) for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_changed_rows_lead_to_another_root(spark):
    docs = spark.createDataFrame(ROWS[:20], SCHEMA)
    now = docs.withColumn("now", leaf_digest(F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") == 3, "new").otherwise(F.col("text"))))
    found = manifest(now, ["doc_id", "lang", "text"]).where(folded_root(F.col("doc.now"), F.col("proof")) != F.col("root"))
    assert [r.doc.doc_id for r in found.collect()] == [3]


def test_no_rows_have_no_manifest(spark):
    assert manifest(spark.createDataFrame([], SCHEMA), ["text"]).collect() == []
