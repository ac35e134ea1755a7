"""Columns that the ready-made runs add, recomputed in plain Python over made-up documents."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import xxhash

from bizlens.llm import queries, simhash

ITEM = "one two three four five six seven eight nine ten eleven"
TEXTS = [f"A {ITEM} b", "Plain words, nothing else", None, "", "short item here", ITEM.upper(), "½ ²", "word word Word\tword",
         *[f"the house number {i} stands on the hill and the road" for i in range(30)]]
ITEMS = [("b10", ITEM), ("b2", f"x {ITEM}"), ("b3", "Short item"), ("b4", None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en" if i % 2 else "de", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def part(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_contaminated_documents_name_their_items(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    rows = {r.doc_id: r for r in queries.benchmark_passages(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, hit, items = words(text), set(), set()
        for item, item_text in ITEMS:
            theirs = words(item_text)
            n = min(10, len(theirs))
            windows = {tuple(theirs[at:at + n]) for at in range(len(theirs) - n + 1)} if n else set()
            for at in range(len(own) - n + 1):
                if tuple(own[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    items.add(item)
        named = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        r = rows[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(items), named, bool(hit))


def test_scores_count_words_of_the_training_part(spark, folder):
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) + [None]

    seen = Counter(t for i, text in enumerate(TEXTS) if part(i, 7) != 2 for t in tokens(text))
    total = sum(seen.values())
    rows = queries.document_scores(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = tokens(TEXTS[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            part(r.doc_id, 7) == 2, len(own), sum(t in seen for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own))


def test_languages_mark_what_was_held_out(spark, folder):
    rows = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert [rows[i].held_out for i in range(len(TEXTS))] == [part(i, 5) == 0 for i in range(len(TEXTS))]
    assert [rows[i].lang_pred for i in (2, 3, 6)] == ["und"] * 3 and rows[1].lang_pred in ("en", "de")


@pytest.mark.parametrize("text", [t for t in TEXTS[:10] if t])
def test_fingerprint_bits_are_set_in_over_half_the_shingles(text):
    words = text.translate({c: c + 32 for c in range(65, 91)}).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
