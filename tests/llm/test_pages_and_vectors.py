"""Archives, URL filters, embeddings and the pipeline on small made-up rows."""

import numpy as np
import pytest

from bizlens.llm import urls, vectors, warc
from bizlens.llm.components import roots


def test_archives_round_trip(spark):
    rows = [(1, "http://a.org/x y", "same"), (5, None, "same"), (3, "http://b.org", "same"), (7, "u", None), (8, "u", ""),
            (9, "http://c.org/é\n", "größer\r\n\r\n" * 50_000), (None, "http://d.org", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_warc(spark, warc.write_warc(pages)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 7: ("revisit", 8), 8: ("response", None),
        9: ("response", None), None: ("revisit", 5)}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest, found[page].intact) == (len(data), warc.digest(data), True)
    large = warc.read_warc(spark, warc.write_warc(pages, revisit_bytes=5)).where("record_type = 'revisit'")
    assert large.count() == 0
    assert warc.read_warc(spark, warc.write_warc(pages.limit(0))).count() == 0


def test_damaged_archives_are_noticed(tmp_path):
    good = warc.record(1, "http://a.org", b"payload", None, False, "2024-01-01T00:00:00Z")
    (tmp_path / "cut").write_bytes(good + good[:-20])
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(str(tmp_path / "cut")))
    import gzip
    (tmp_path / "changed").write_bytes(gzip.compress(gzip.decompress(good).replace(b"payload\r", b"pAyload\r")))
    assert [r.intact for r in warc.read_records(str(tmp_path / "changed"))] == [False]


def test_verdicts_pass_over_links(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("z.org", "/", "block")],
                                  "host string, path string, action string")
    rows = [(1, "http://A.example.net/en/x?y", '<link rel="canonical" href="https://q.org/">', "allow", "example.net/en/"),
            (2, "https://q.org#top", None, "allow", None),  # an allowing rule wins over the blocked page 9
            (3, None, None, "allow", None), (4, "x.net/", None, "allow", None), (5, "http://n.net", "", "block", None),
            (6, "http://w.com/a", '<meta http-equiv="refresh" content="0; url=//n.net">', "block", None),
            (7, "http://w.com/b", "<link href=/a rel=canonical>", "block", None), (8, "http://w.com/c", "", "allow", None),
            (9, "http://z.org/1", '<link rel="canonical" href="https://q.org/">', "block", "z.org/")]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    pages = pages.union(spark.createDataFrame([(10, "http://n.net/deep", "<link rel=canonical href='http://n.net/'>")], pages.schema))
    found = {r.page_id: (r.verdict, r.rule) for r in urls.judge_urls(pages, urls.declared_links(pages), rules).collect()}
    assert found == {r[0]: r[3:] for r in rows} | {10: ("block", "net/")}
    assert urls.judge_urls(pages.limit(0), urls.declared_links(pages), rules.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [16, 2048])
def test_vector_groups_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 24))
    rows = [[i, (centres[rng.integers(12)] + rng.normal(size=24) * rng.choice([0, 0.08, 0.2])).tolist(), int(i % 3)]
            for i in range(150)]
    rows += [[200, None, 1], [201, [0.0] * 24, 1], [202, [float("nan")] * 24, 1], [203, [None] * 24, 1], [204, [], 1],
             [205, rows[0][1], None], [206, [x * 1e-200 for x in rows[0][1]], 0]]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")) \
        .orderBy("vec_id").collect()
    valid = [r[0] < 200 or r[0] == 206 for r in rows]
    unit = np.array([np.array(r[1]) / np.abs(r[1]).max() if ok else np.zeros(24) for r, ok in zip(rows, valid)])
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-300)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = roots(len(rows), *np.nonzero(near))
    assert near.sum() > 100
    assert [tuple(r) for r in found] == [(r[0], near[i].sum(), rows[root[i]][0], root[i] == i) for i, r in enumerate(rows)]


def test_pipeline_keeps_clean_documents_and_drops_planted_ones(spark, tmp_path):
    import corpus_pipeline

    rng = np.random.default_rng(8)
    words = {"en": "the of and to in is was that for with".split(), "de": "der die und zu ist das mit für auf nicht".split()}
    texts = [" ".join(rng.choice(words[lang], 60)) for i in range(40) for lang in words]
    item = " ".join(rng.choice(words["en"], 30))
    rows = [(i, t, ("en", "de")[i % 2], "s", len(t)) for i, t in enumerate(texts)]
    # Made-up cases: no letters, a copy, and a text that holds the benchmark item.
    rows += [(100, "123 --- 456", "en", "s", 1), (101, texts[4], "en", "s", 1), (102, f"{texts[6]} {item} {texts[8]}", "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(80)) and all(r.decoded == texts[r.doc_id] for r in found)
