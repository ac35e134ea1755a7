"""Token alignment against a plain comparison of token ends, on made-up texts."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bizlens.llm import alignment
from bizlens.llm.storage import stored

TEXTS = ["The quick brown fox", "the quick  brown\tfox\n", None, "", " ", "naïve café 日本語 🙂", "ﬁne ½", "▁ mark", "<|endoftext|> </s> <s>",
         "The quick brown fox", "unbelievable " * 3000, "x", "\x00", "don't stop, it's 12345.67"]


def test_gallop_finds_what_binary_search_finds():
    rng = np.random.default_rng(2)
    values = np.unique(rng.integers(0, 5000, 900))
    wanted = rng.integers(0, values[-1] + 1, 4000)
    found = alignment.gallop(wanted, values, rng.integers(0, len(values), 4000))
    assert (found == np.searchsorted(values, wanted)).all()


def plain(own, text):
    """Ids of both tokenizers with the end of each token, from the libraries themselves."""
    if not text:
        return [], []
    sides = []
    ids = own.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids, own.b.encode(text)
    letters = {chr(b): b for b in range(33, 127)} | {"Ġ": 32, "Ċ": 10, "ĉ": 9, "Ā": 0}
    for side, found in enumerate(ids):
        end, ends, spelled = 0, [], b""
        for i in found:
            if side:
                name = own.b.id_to_piece(i)
                part = bytes([int(name[3:5], 16)]) if own.b.is_byte(i) else name.replace("▁", " ").encode()
            else:
                name = own.a.tokenizer.id_to_token(i)
                part = bytes(letters[c] for c in name) if set(name) <= letters.keys() else own.bytes[0].of(np.array([i])).tobytes()
            spelled += part
            end += len(part)
            ends.append((end, i))
        if spelled != f" {text}".encode():
            return [], []
        sides.append(ends)
    return sides


def test_groups_and_links_match_a_plain_comparison(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    own = alignment.tokenizers(*files)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, n_a int")
    aligned = alignment.align(docs, *files)
    assert aligned.schema["doc"].dataType.names == docs.columns
    aligned = stored(aligned.select(F.col("doc.doc_id").alias("id"), "n_a", "n_b", "groups", "links_a", "links_b"), "aligned")
    found = {r.id: r for r in alignment.usual_links(aligned).collect()}
    expected, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = plain(own, text)
        groups, links, start = [], [], 0
        for end in sorted({e for e, _ in a} & {e for e, _ in b}):
            parts = [[str(t) for e, t in side if start < e <= end] for side in (a, b)]
            groups.append("|".join(map(",".join, parts)))
            links.append(tuple(int(p[-1]) for p in parts))
            start = end
        counts.update(links)
        expected[i] = len(a), len(b), ";".join(groups), links
    assert sum(not groups for _, _, groups, _ in expected.values()) >= 3
    for i, (n_a, n_b, groups, links) in expected.items():
        r = found[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links))
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == max(n for (_, b), n in counts.items() if b == link[1]) for link in links)


def test_each_distinct_word_is_encoded_once_as_in_its_text():
    own = alignment.Tokenizers(*(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    # Made-up mixtures of words, kinds of white space and a mark that the piece model takes for a space.
    parts = ["a", "fox", "don't", ");\r", "\r", "\n", " ", "  ", "\t", "\u3000", "\xa0", "\x1c", "\x00", "é", "日本", "</s>", " the"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(parts + ["▁"] * (i % 9 == 0), i % 12)) for i in range(600)] + [None]
    whole, encoded = own.encode, []
    own.encode = lambda text: encoded.append(text) or whole(text)
    n_a, n_b, *_ = alignment.align_texts(own, texts)
    assert [(a, b) for a, b in zip(n_a, n_b)] == [tuple(map(len, whole(t))) for t in texts]
    encoded.clear()
    alignment.align_texts(own, ["many words that stand in each text " * 1000] * 20)
    assert sum(map(len, encoded)) < 100


def test_no_documents_have_no_links(spark):
    none = spark.createDataFrame([], "n_a long, links_a array<int>, links_b array<int>")
    assert alignment.usual_links(none).collect() == []
