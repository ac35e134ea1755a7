"""Operators on texts against plain re-computations, on small made-up rows that include odd ones."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import hash_arrays, kneser_ney, language, pieces, simhash, suffix, tokens
from bizlens.llm.components import connected_components, roots

SCHEMA = "doc_id long, text string, doc string, n_words string, score string"
PASSAGE = "One two three four five six seven eight nine ten eleven twelve"


def table(spark, texts, schema=SCHEMA):
    """Documents numbered from 1, with further columns whose names results use as well."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts, 1)], schema)


@pytest.fixture(scope="module")
def odd(spark):
    rng = np.random.default_rng(5)
    long = " ".join(rng.choice(["red", "blue", "Green", "grün", "7", "x,y"], 30_000))
    return table(spark, [None, "", "  \n\t ", "word", "word", f"Before. {PASSAGE}, after", PASSAGE.upper(), long,
                         long + " end", "ten-eleven", PASSAGE, "日本語 テキスト\x00\x1c!"])


def test_components_match_a_local_search(spark):
    rng = np.random.default_rng(3)
    pairs = rng.integers(0, 300, (220, 2))
    pairs = np.concatenate([pairs, np.column_stack([np.arange(400, 430), np.arange(401, 431)])])
    found = connected_components(spark.createDataFrame(pairs.tolist(), "x long, y long"))
    root = roots(431, pairs[:, 0], pairs[:, 1])
    linked = {int(v) for a, b in pairs if a != b for v in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {v: root[v] for v in linked if root[v] != v}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_suffix_array_sorts_suffixes():
    symbols = np.random.default_rng(1).integers(1, 4, 400)
    padded = [*symbols, *[0] * 16]
    order = suffix.suffix_array(symbols, 16)
    assert [tuple(padded[i:i + 16]) for i in order] == sorted(tuple(padded[i:i + 16]) for i in range(400))


def windows(texts, size):
    """Every window of ``size`` words of each item, or the whole item if it is shorter."""
    for item, text in texts:
        own = suffix.words(text)
        n = min(size, len(own))
        for at in range(len(own) - n + 1 if own else 0):
            yield item, tuple(own[at:at + n])


def test_test_passages_match_a_plain_search(spark, odd, monkeypatch):
    items = [(1, PASSAGE), (2, "TEN eleven"), (3, None), (4, "..."), (2, "word"), (None, "blue blue 7 red")]
    found = suffix.test_passages(odd, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == odd.count()
    for row in found:
        own, hit, names = suffix.words(row.doc.text), set(), set()
        for item, window in windows(items, 10):
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names.add(item)
        assert (row.n_words, row.n_hit) == (len(own), len(hit))
        assert {m["item"] for m in row.matches} == {None if n is None else str(n) for n in names}
    longest = next(r for r in found if r.doc.doc_id == 6).matches
    assert [tuple(m) for m in longest if m["item"] == "1"] == [("1", 1, 0, 12)]
    kept = suffix.without_test_passages(odd, spark.createDataFrame(items[:1], "item_id long, text string"))
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 5, 8, 9, 10, 12}


def test_texts_longer_than_a_suffix_array_are_searched_whole(monkeypatch, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    monkeypatch.setattr(suffix, "SHARD", 64)
    pq.write_table(pa.table({"item": ["a"], "text": [PASSAGE]}), path := str(tmp_path / "items.parquet"))
    for before in range(40, 75):
        text = f"{'w ' * before}{PASSAGE}{' w' * 80}"
        sizes, hits, matches = suffix._judge([text], [path], 10)
        assert (sizes[0], hits[0]) == (before + 92, 12)
        assert matches.to_pylist() == [[{"item": "a", "doc_word": before, "item_word": 0, "n_words": 12}]]


def test_fingerprints_and_groups_match_all_pairs(spark, odd, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 3)  # so that tiles are compared as well
    monkeypatch.setattr(simhash, "TILE", 4)
    base = " ".join(f"w{i}" for i in range(300)).split()
    near = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(0, 300, 12)]
    docs = odd.unionByName(table(spark, near).withColumn("doc_id", F.col("doc_id") + 100))
    rows = simhash.near_duplicates(docs).orderBy("doc_id").collect()
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    prints = np.array([simhash.fingerprint(t) for t in texts], np.uint64)
    left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    root = roots(len(texts), left, right)
    assert [r.fingerprint for r in rows] == [f"{int(p):016x}" for p in prints]
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in root]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_shingle_is_its_own_fingerprint(spark):
    known = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert simhash.fingerprint("A b\n c") == known % 2**64 and simhash.fingerprint(None) == 0


def test_word_model_adds_up_and_beats_single_words(spark, odd):
    rng = np.random.default_rng(2)
    chain = lambda: " ".join(f"v{(i * 7 + rng.integers(2)) % 40}" for i in range(200))
    docs = table(spark, [chain() for _ in range(60)] + [None, ""])
    model = kneser_ney.train(docs)
    known = kneser_ney._chunks([" ".join(f"v{i}" for i in range(40)) + " never"])
    hashes, flat, _ = next(known)
    every = np.arange(len(hashes))
    for before in every:  # the unseen word stands for all unseen ones
        for earlier in every:
            context = np.full(len(every), before), np.full(len(every), earlier)
            assert abs(model.probabilities(hashes, every, *context).sum() - 1) < 1e-9
    scored = kneser_ney.score(table(spark, [chain() for _ in range(10)]), model).agg(
        F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1]
    rows = {r.doc.doc_id: r for r in kneser_ney.score(odd, model).collect()}
    assert rows[1].n_tokens == rows[2].n_tokens == rows[3].n_tokens == 1 and np.isfinite([r.score for r in rows.values()]).all()
    nothing = kneser_ney.train(docs.limit(0))
    assert {r.score for r in kneser_ney.score(odd, nothing).collect()} == {0.0}


def kneser_ney_by_hand(texts, scored):
    """Log probability of each text of ``scored``, from plain counts of the triples of ``texts``."""
    padded = lambda text: [kneser_ney.END] * 2 + kneser_ney.words(text)
    triples = lambda text: list(zip(own := padded(text), own[1:], own[2:]))
    levels = [Counter(t for text in texts for t in triples(text))]
    for _ in range(2):
        levels.append(Counter(sequence[1:] for sequence in levels[-1]))
    n_words = len(levels[-1])

    def probability(sequence, level=0):
        if not sequence:
            return 1 / (n_words + 1)
        counts = levels[level]
        off = kneser_ney.discounts([sum(n == i for n in counts.values()) for i in (1, 2, 3, 4)])
        after = [n for s, n in counts.items() if s[:-1] == sequence[:-1]]
        lower = probability(sequence[1:], level + 1)
        if not after:
            return lower
        n = counts[sequence]
        return (max(n - off[min(n, 3)], 0) + sum(off[min(m, 3)] for m in after) * lower) / sum(after)

    return [sum(np.log10(probability(t)) for t in triples(text)) for text in scored]


def test_word_model_uses_two_words_of_context(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(list("abcdefgh"), rng.integers(1, 12), p=np.arange(8, 0, -1) / 36)) for _ in range(60)]
    scored = ["a b c", "b b c", "h h h a", "new a b", "a new b", "", texts[0]]
    for train in (texts, [*texts, "", None]):
        model = kneser_ney.train(table(spark, train))
        found = {r.doc.doc_id: r.score for r in kneser_ney.score(table(spark, scored), model).collect()}
        assert [found[i] for i in range(1, len(scored) + 1)] == pytest.approx(kneser_ney_by_hand(train, scored))
    # The last word depends on the word two before it.
    model = kneser_ney.train(table(spark, ["x a y", "z a w"] * 20))
    right, wrong = (r.score for r in kneser_ney.score(table(spark, ["x a y", "x a w"]), model).orderBy("doc.doc_id").collect())
    assert right > wrong + 1


def test_pairs_of_whole_texts_are_looked_up_once(spark, monkeypatch):
    model = kneser_ney.train(table(spark, ["a b c a b", "b c", "", "c a b d"]))
    hashes, flat, sizes = next(kneser_ney._chunks(["a b c", None, "b", "new a b d", "c \x0b\tA\x0cb "]))
    assert list(sizes) == [4, 1, 2, 5, 4]
    before = kneser_ney._before(flat, sizes)
    context = before, kneser_ney._before(before, sizes, flat[-1])
    expected, wanted, find = model.probabilities(hashes, flat, *context), [], hash_arrays.HashArrays.find
    monkeypatch.setattr(hash_arrays.HashArrays, "find", lambda self, keys, *a: (
        wanted.append(len(keys)) if self is model.pairs else None, find(self, keys, *a))[1])
    assert list(model.probabilities(hashes, flat, *context, sizes)) == list(expected)
    assert len(wanted) == 1 and wanted[0] <= len(flat)


def test_words_end_at_ascii_white_space_only():
    text = "\x0b Ab\u00a0C\x1cd  \u00c4B\r\n\x0cx\x00 "
    assert kneser_ney.words(text) == ["ab\u00a0c\x1cd".encode(), "\u00c4b".encode(), b"x\x00", kneser_ney.END]
    assert kneser_ney.words(None) == kneser_ney.words(" \n") == [kneser_ney.END]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    docs = odd.unionByName(table(spark, ["no id", "a<|endoftext|>  b\n\n c "]).withColumn(
        "doc_id", F.when(F.col("doc_id") == 2, 50)))
    rows = tokens.read_token_files(spark, tokens.write_token_files(docs, path, end_id=2)).orderBy("start").collect()
    start, whole = 0, Tokenizer.from_file(path)
    for row, doc in zip(rows, docs.orderBy(F.asc_nulls_first("doc_id")).collect(), strict=True):
        ids = [*whole.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokens.read_token_files(spark, tokens.write_token_files(docs.limit(0), path, end_id=2)).count() == 0


def test_context_totals_match_cut_documents(spark, odd):
    path = tokenizer("byte_bpe_50k.json")
    lengths = np.array([len(tokens.encoder(path).encode(r.text)) // 2 for r in odd.collect()])
    for row in tokens.context_totals(tokens.token_lengths(odd, path)).collect():
        assert row.n_docs == (lengths == row.length).sum() and row.docs_at_least == (lengths >= row.length).sum()
        assert row.tokens_at_least == lengths[lengths >= row.length].sum()
        assert row.truncated_total == np.minimum(lengths, row.length).sum()
        assert row["quantile"] == pytest.approx((lengths <= row.length).mean())


def test_any_context_limit_has_totals(spark):
    lengths = np.array([0, 3, 3, 700, 2048, 5000])
    counts = spark.createDataFrame([(int(n), int((lengths == n).sum())) for n in np.unique(lengths)], "length long, n_docs long")
    limits = spark.createDataFrame([(n,) for n in (1, 3, 1024, 2048, 4096, 8192, 4096, None)], "context int")
    rows = tokens.limit_totals(counts, limits, "context").orderBy("length").collect()
    assert [r.length for r in rows] == [1, 3, 1024, 2048, 4096, 8192]
    for row in rows:
        assert row.n_docs == (lengths == row.length).sum() and row.docs_at_least == (lengths >= row.length).sum()
        assert row.tokens_at_least == lengths[lengths >= row.length].sum()
        assert row.truncated_total == np.minimum(lengths, row.length).sum()
        assert row["quantile"] == pytest.approx((lengths <= row.length).mean())
    nothing = tokens.limit_totals(counts.limit(0), limits, "context").collect()
    assert len(nothing) == 6 and {(r.truncated_total, r["quantile"]) for r in nothing} == {(0, None)}


def test_pieces_match_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    docs = odd.unionByName(table(spark, [" lead  \t\r\n x  ", "ab" * 500, "    return x;\r\n\r\n    }", "é𐍈 ﬁ"]))
    whole = SentencePieceProcessor(model_file=path)
    for row in pieces.encode(docs, path).collect():
        assert row.ids == whole.encode(row.doc.text or "") and row.decoded == (row.doc.text or "")


def test_languages_of_texts_kept_back(spark, odd):
    words = {"en": "the of and to in is was that for with".split(), "de": "der die und zu ist das mit für auf nicht".split(),
             "fr": "le la et les des un une est pour dans".split()}
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i in range(120) for lang in words]
    docs = spark.createDataFrame(rows + [(1, None, "en"), (2, "no label", None)], "id long, text string, lang string")
    model = language.train(docs.where("id < 80"))
    found = language.identify(docs.where("id >= 80"), model).collect()
    assert np.mean([r.lang_pred == r.doc.lang for r in found]) > 0.98 and all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred for r in language.identify(odd.where("doc_id < 4"), model).collect()] == ["und"] * 3
    assert language.known_language(odd, model).columns == odd.columns
    assert {r.lang_pred for r in language.identify(odd, language.train(docs.limit(0))).collect()} == {"und"}


def test_texts_in_unknown_languages_go_and_others_stay(spark):
    words = {"en": "the of and to in is was that for with", "de": "der die und zu ist das mit für auf nicht",
             "fr": "le la et les des un une est pour dans", "it": "il lo gli della che non per con sono anche",
             "pl": "nie jest się na do że przez był tylko może", "ru": "и в не на что он как это по но"}
    rng = np.random.default_rng(7)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang) for i in range(60) for lang in words]
    docs = spark.createDataFrame(rows, "id long, text string, lang string").cache()
    for known in (["en"], ["en", "de"], ["en", "de", "fr"]):
        model = language.train(docs.where(F.col("lang").isin(known) & (F.col("id") < 40)))
        kept = language.known_language(docs.where("id >= 40"), model).groupBy("lang").count().collect()
        found = dict(map(tuple, kept))
        assert set(found) == set(known) and min(found.values()) >= 19
        assert model.recognises("that of it", 0.4) and not model.recognises("nie jest się na do że przez", 0.4)


def test_words_put_together_are_the_text_and_keep_its_pieces():
    own = pieces.Pieces(tokenizer("piece_bpe_32k.model"))
    for text in ("a  b\n\nc", "￿￾x￿", "naïve 漢字 🙂", "one two, " * (pieces.BLOCK // 6)):
        assert "".join(own.words(text)) == own.model.normalize(text)
        assert own.encode(text).tolist() == own.model.encode(text)
    assert own.words(None) == own.words("") == []


@pytest.mark.parametrize("block", [1, 7, pieces.BLOCK])
def test_words_of_many_texts_are_looked_up_once_in_a_block(monkeypatch, block):
    monkeypatch.setattr(pieces, "BLOCK", block)
    own, asked = pieces.Pieces(tokenizer("piece_bpe_32k.model")), []
    look_up = own.of_words
    monkeypatch.setattr(own, "of_words", lambda words: asked.append(words.to_pylist()) or look_up(words))
    texts = [None, "red blue red  ", "  blue red", "", "é𐍈 ﬁ\n", "x" * 200, "red blue red  ", None]
    assert own.encode_all(texts).to_pylist() == [own.model.encode(t or "") for t in texts]
    assert all(len(words) == len(set(words)) for words in asked)
    assert block < 100 or len(asked) == 1
    assert own.encode_all([]).to_pylist() == []


@pytest.mark.parametrize("n_first, n_second", [(1, 1), (3, 5), (1000, 1000), (2**40, 2**24), (2**32, 2**32)])
def test_keys_of_couples_are_distinct_and_read_back(n_first, n_second):
    rng = np.random.default_rng(3)
    first = np.append(rng.integers(0, n_first, 2000), [0, n_first - 1])
    second = np.append(rng.integers(0, n_second, 2000), [0, n_second - 1])
    of = hash_arrays.Couples(n_first, n_second)
    keys = of.keys(first, second)
    assert [x.tolist() for x in of.numbers(keys)] == [first.tolist(), second.tolist()]
    assert len(np.unique(keys)) == len(set(zip(first.tolist(), second.tolist())))


def test_amounts_of_any_size_are_found(tmp_path):
    kind = np.dtype([("a", "<i8"), ("b", "<i8")])
    amounts = np.array([(0, 1), (254, 255), (256, 0), (3, 2**40), (7, 7)], kind)
    keys = np.array([1, 5, 9, 2**63, 2**64 - 1], np.uint64)
    arrays = hash_arrays.HashArrays(str(tmp_path), 1)
    for bucket, own in enumerate((slice(0, 3), slice(3, 5))):
        arrays.write(bucket, "keys", keys[own])
        arrays.write_amounts(bucket, "seen", amounts[own])
    wanted = np.array([2**63, 2, 9, 1, 5, 2**64 - 1], np.uint64)
    assert arrays.amounts(wanted, "seen", kind).tolist() == [(3, 2**40), (0, 0), (256, 0), (0, 1), (254, 255), (7, 7)]
