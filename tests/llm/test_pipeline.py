"""Stages of the corpus pipeline on small made-up rows."""

import numpy as np

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = np.random.default_rng(8)
    a, b, c, d, e = (" ".join(f"w{n}" for n in rng.integers(0, 10_000, 80)) for _ in range(5))
    rows = [(None, a), (None, a),  # copies without an id
            (1, b), (1, b),  # a row loaded twice
            (2, c), (3, c), (3, d),  # two texts share an id, one of them is a copy
            (None, e), (9, e), (7, e)]  # the smallest id stays, before rows without one
    docs = spark.createDataFrame([(text, i, "x") for i, text in rows], "text string, doc_id long, row string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.where("doc_id is not null").collect()) == sorted(
        [(b, 1), (c, 2), (d, 3), (e, 7)])
    assert [r.text for r in kept.where("doc_id is null").collect()] == [a]
