"""Texts that repeat themselves, and archives and texts with nothing in them."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from bizlens.llm import suffix, warc
from bizlens.llm.language import LanguageModel

REPETITIVE = """
import resource, sys
from bizlens.llm import suffix
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
sizes, hits, matches = suffix._judge(["same " * 100_000, "other"], [sys.argv[1]], 10)
assert sizes.tolist() == [100_000, 1] and hits.tolist() == [100_000, 0]
assert [m["item"] for m in matches[0].as_py()] == ["a"] and not matches[1].as_py()
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) >> 10)
"""


def test_repetitive_texts_and_items_take_little_memory(tmp_path):
    pq.write_table(pa.table({"item": ["a"], "text": ["same " * 1000]}), path := str(tmp_path / "items.parquet"))
    done = subprocess.run([sys.executable, "-c", REPETITIVE, path], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
    assert int(done.stdout) < 300  # MB


def test_items_that_share_passages_are_all_named(tmp_path, monkeypatch):
    monkeypatch.setattr(suffix, "PAIRS", 7)
    passage = " ".join(f"w{i}" for i in range(14))
    items = {"item": [f"i{i}" for i in range(30)], "text": [f"{passage} {i}" if i % 2 else f"{i}" for i in range(30)]}
    pq.write_table(pa.table(items), path := str(tmp_path / "items.parquet"))
    _, hits, matches = suffix._judge([f"x {passage}", None, f"{passage} 4 {passage} 7", passage], [path], 10)
    found = [{(m["item"], m["doc_word"], m["item_word"], m["n_words"]) for m in own} for own in matches.to_pylist()]
    odd = range(1, 30, 2)
    assert hits.tolist() == [14, 0, 30, 14]
    assert found[0] == {(f"i{i}", 1, 0, 14) for i in odd} and found[1] == set() and found[3] == {(f"i{i}", 0, 0, 14) for i in odd}
    assert {item for item, *_ in found[2]} == {f"i{i}" for i in odd} | {"i4"}


def test_archive_without_records_has_no_rows(spark, tmp_path):
    (tmp_path / "empty").write_bytes(b"")
    assert warc.read_warc(spark, [str(tmp_path / "empty")]).collect() == []


def test_numerals_are_no_letters():
    model = LanguageModel(["en"], np.zeros((1, 1 << 16)), np.zeros(1), np.zeros((1, 1 << 16)))
    assert [model.predict(t)[0] for t in ("½ ²", "① Ⅷ", "a", "é", None)] == ["und", "und", "en", "en", "und"]
