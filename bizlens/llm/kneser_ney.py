"""Perplexity of texts under an interpolated modified Kneser-Ney model of three-word sequences.

A word's probability follows from the two words before it, backed off to the one before it and
then to the word alone. Spark counts words, pairs and triples of the training texts. What was
counted lies in sorted hash arrays in the shared folder, which the workers that score texts
memory-map; their size doesn't count against a worker's memory. Every text begins after two end
marks and finishes with one, which counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from bizlens.llm.hash_arrays import BLOCK, Couples, HashArrays, blocks, bucket_bits, merge
from bizlens.llm.rows import beside, gathered
from bizlens.llm.storage import new_mounted_folder, shuffles_removed

#: Cannot be a word, since words hold no white space.
END = b"\n"
#: Words that a task counts or scores at once; a longer text is still taken whole.
CHUNK = 1 << 21
#: Characters that are cut into words at a time.
PIECE = 1 << 20
_COUNT = np.dtype([("n", "<u4")])
_TOTAL = np.dtype([("n", "<i8")])
#: Of a word or pair: how much came after it, distinct words that did so once, twice and more often, and
#: distinct words that came before it. What came after a single word are not its occurrences but distinct triples.
_SEEN = np.dtype([(name, "<i8") for name in ("after", "once", "twice", "more", "before")])


def _words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` with A-Z lower-cased, and how many each text has; null is an empty text."""
    whole = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(pa.array(texts, pa.large_string()), "")))
    found = pc.ascii_split_whitespace(whole)
    empty = pc.equal(whole, "").to_numpy(zero_copy_only=False)  # is split into one empty word
    flat = found.flatten()
    sizes = np.diff(found.offsets.to_numpy()).astype(np.int64)
    return flat.filter(pc.not_equal(flat, "")) if empty.any() else flat, np.where(empty, 0, sizes)


def words(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z lower-cased, then the end mark; null is an empty text."""
    return [*_words([text])[0].cast(pa.large_binary()).to_pylist(), END]


def _chunks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashes of the distinct words, the words as numbers of those, and each text's length.

    Every text finishes with the end mark, which has the last number.
    """
    parts, lengths, filled = [], [], 0

    def chunk():
        coded = pa.concat_arrays(parts).dictionary_encode()
        distinct = [*coded.dictionary.cast(pa.large_binary()).to_pylist(), END]
        sizes = np.concatenate(lengths) + 1
        flat, word = np.full(sizes.sum(), len(distinct) - 1), np.ones(sizes.sum(), bool)
        word[np.cumsum(sizes) - 1] = False
        flat[word] = coded.indices.to_numpy()
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)), flat, sizes

    for some in gathered(texts, PIECE):
        found, sizes = _words(some)
        parts.append(found)
        lengths.append(sizes)
        filled += len(found) + len(sizes)
        if filled >= CHUNK:
            yield chunk()
            parts, lengths, filled = [], [], 0
    if parts:
        yield chunk()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[str | None]:
    for batch in batches:
        yield from (t.as_py() for t in batch.column(0))


def _before(flat: np.ndarray, sizes: np.ndarray, end: int | None = None) -> np.ndarray:
    """The word before each one; before a text's first, the end mark, which is the last of ``flat`` if not given."""
    before = np.roll(flat, 1)
    before[np.cumsum(sizes) - sizes] = flat[-1] if end is None else end
    return before


def discounts(of: list[int]) -> np.ndarray:
    """What to take off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Index 0 is for absent sequences. Too little text for an estimate gives 0.5, 1 and 1.5.
    """
    if min(of) == 0:
        return np.array([0, 0.5, 1, 1.5])
    n1, n2, n3, n4 = of
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return found if (found >= 0).all() else np.array([0, 0.5, 1, 1.5])


def _own(n: np.ndarray, after: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """Discounted share of what came ``n`` times among all that came ``after`` its context."""
    return np.maximum(n - discount[np.minimum(n, 3)], 0) / np.maximum(after, 1)


def _backoff(seen: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """Share that the discounts leave over after each context."""
    left = sum(discount[i] * seen[name] for i, name in enumerate(("once", "twice", "more"), 1))
    return np.where(seen["after"] > 0, left / np.maximum(seen["after"], 1), 1.0)


@dataclass
class Model:
    """A trained model: its arrays in the shared folder and a few totals."""

    words: HashArrays
    pairs: HashArrays
    triples: HashArrays
    pair_of: Couples
    triple_of: Couples
    n_tokens: int
    n_words: int
    n_pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_backoff: float

    def probabilities(self, hashes: np.ndarray, flat: np.ndarray, before: np.ndarray, earlier: np.ndarray,
                      sizes: np.ndarray | None = None) -> np.ndarray:
        """Probability of each word ``flat`` after the words ``earlier`` and ``before``, all numbers of ``hashes``.

        If the words make up whole texts of the given ``sizes``, each pair is looked up only once: as a word
        after another, and as what the next word comes after.
        """
        place, seen = self.words.find_amounts(hashes, "seen", _SEEN)
        # Of a word after anything: discounted number of distinct words before it, then an even share.
        n = seen["before"]
        single = np.maximum(n - self.word_discounts[np.minimum(n, 3)], 0) / max(self.n_pairs, 1) \
            + self.word_backoff / (self.n_words + 1)

        if sizes is None:
            last, word, context = np.append(before, earlier), np.append(flat, before), np.arange(len(flat)) + len(flat)
        else:  # two end marks, the last pair, stand before each text
            last, word = np.append(before, flat[-1]), np.append(flat, flat[-1])
            context = _before(np.arange(len(flat)), sizes, len(flat))
        last, word = place[last], place[word]
        keys, which = np.unique(self.pair_of.keys(np.maximum(last, 0), np.maximum(word, 0)), return_inverse=True)
        which[(last < 0) | (word < 0)] = len(keys)
        pair, pairs_seen = self.pairs.find_amounts(keys, "seen", _SEEN)
        pair, pairs_seen = np.append(pair, -1), np.append(pairs_seen, np.zeros(1, _SEEN))
        context, which = which[context], which[:len(flat)]
        lower = _own(pairs_seen["before"][which], seen["after"][before], self.pair_discounts) \
            + _backoff(seen, self.pair_discounts)[before] * single[flat]

        pair, after, together = pair[which], pairs_seen["after"][context], np.zeros(len(flat), np.int64)
        known = (pair >= 0) & (after > 0)
        first = place[earlier]
        together[known] = self.triples.amounts(self.triple_of.keys(pair[known], first[known]), "count", _TOTAL)["n"]
        return _own(together, after, self.triple_discounts) + _backoff(pairs_seen, self.triple_discounts)[context] * lower


def _tally(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _total(arrays: HashArrays) -> list[int]:
    """The tallies of all buckets, added up."""
    return list(sum((t for b in range(1 << arrays.bits) if len(t := arrays.part(b, "tally", np.int64))),
                    np.zeros(4, np.int64)))


def _combined(keys: np.ndarray, values: dict[str, np.ndarray], bits: int) -> pa.RecordBatch:
    """Blocks with the sums of ``values`` for each distinct key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.nonzero(np.append(True, keys[1:] != keys[:-1]))[0]
    seen = np.zeros(len(first), _SEEN)
    for name, value in values.items():
        seen[name] = np.add.reduceat(value[order], first, dtype=np.int64)
    return blocks(keys[first], seen, bits)


def _followed(n: np.ndarray) -> dict[str, np.ndarray]:
    """What sequences that count ``n`` add to the context of their last word."""
    return {"after": n, "once": n == 1, "twice": n == 2, "more": n > 2}


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count the words, pairs and triples of every row of ``docs`` and write the model.

    Null and empty texts count as a lone end mark; repeated rows count each time. Without
    rows, every word gets probability 1, as nothing tells words apart. Other columns are not
    read. At most 2^32 distinct words can be numbered, and distinct pairs times words up to 2^64.
    """
    with shuffles_removed(docs.sparkSession):
        return _train(docs, text_col)


def _train(docs: DataFrame, text_col: str) -> Model:
    spark, texts = docs.sparkSession, docs.select(F.col(f"`{text_col}`"))
    bits = bucket_bits(texts)
    vocabulary, pairs, triples = (HashArrays(new_mounted_folder(spark, f"lm-{kind}"), bits)
                                  for kind in ("words", "pairs", "triples"))

    def count_words(batches):
        for hashes, flat, _ in _chunks(_texts(batches)):
            order = np.argsort(hashes)
            yield blocks(hashes[order], np.bincount(flat).astype(_COUNT)[order], bits)

    def keep_words(bucket, keys, sums):
        vocabulary.write(bucket, "count", sums["n"])
        vocabulary.write(bucket, "keys", keys)
        return pa.table({"tokens": [int(sums["n"].sum())], "words": [len(keys)]})

    n_tokens, n_words = merge(texts.mapInArrow(count_words, BLOCK), _COUNT, keep_words, "tokens long, words long") \
        .agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    if n_words >= 1 << 32:
        raise ValueError(f"{n_words} distinct words; a word pair has room for 2^32")
    pair_of = Couples(n_words, n_words)

    def find_pairs(batches):
        known = HashArrays(vocabulary.folder, bits)
        for hashes, flat, sizes in _chunks(_texts(batches)):
            place = known.find(hashes)
            end = place[flat[-1:]]
            # Two end marks stand before every text, also where no text is empty.
            found = np.sort(np.append(pair_of.keys(place[_before(flat, sizes)], place[flat]), pair_of.keys(end, end)))
            found = found[np.append(True, found[1:] != found[:-1])]  # far faster than np.unique, which hashes
            yield blocks(found, np.zeros(len(found), _COUNT), bits)  # how often they occur is not needed

    def keep_pairs(bucket, keys, sums):
        pairs.write(bucket, "keys", keys)
        return pa.table({"pairs": [len(keys)]})

    places = merge(texts.mapInArrow(find_pairs, BLOCK), _COUNT, keep_pairs, "pairs long") \
        .agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    triple_of = Couples(places, n_words)

    def count_triples(batches):
        known, both = HashArrays(vocabulary.folder, bits), HashArrays(pairs.folder, bits)
        for hashes, flat, sizes in _chunks(_texts(batches)):
            place, before = known.find(hashes), _before(flat, sizes)
            keys, n = np.unique(triple_of.keys(both.find(pair_of.keys(place[before], place[flat])),
                                               place[_before(before, sizes, flat[-1])]), return_counts=True)
            yield blocks(keys, n.astype(_COUNT), bits)

    def keep_triples(bucket, keys, sums):
        triples.write_amounts(bucket, "count", sums)
        triples.write(bucket, "keys", keys)
        triples.write(bucket, "tally", _tally(sums["n"]))
        return pa.table({"found": [len(keys)]})

    def send_triples(bucket):
        keys = triples.part(bucket, "keys", np.uint64)
        if len(keys):
            pair, first = triple_of.numbers(keys)
            order = np.argsort(pair)
            n = triples.amounts_at(bucket, "count", _TOTAL, order)["n"]
            first, pair = first[order], HashArrays(pairs.folder, bits).key_at(pair[order].astype(np.int64))
            yield _combined(pair_of.keys(first, pair_of.numbers(pair)[0]), _followed(n), bits)
            yield _combined(pair, {"before": n > 0}, bits)

    def keep_pairs_seen(bucket, keys, sums):
        pairs.write_amounts(bucket, "seen", sums)
        pairs.write(bucket, "tally", _tally(sums["before"][sums["before"] > 0]))
        return pa.table({"found": [len(keys)]})

    def send_pairs(bucket):
        keys = pairs.part(bucket, "keys", np.uint64)
        n = pairs.amounts_at(bucket, "seen", _SEEN, np.arange(len(keys)))["before"]
        # Two end marks are no pair of the texts unless one is empty: nothing came before them then.
        there = n > 0
        if there.any():
            n, (first, second), known = n[there], pair_of.numbers(keys[there]), HashArrays(vocabulary.folder, bits)
            for word, values in ((first, _followed(n)), (second, {"before": n > 0})):
                order = np.argsort(word)
                yield _combined(known.key_at(word[order].astype(np.int64)),
                                {name: value[order] for name, value in values.items()}, bits)

    def keep_words_seen(bucket, keys, sums):
        vocabulary.write_amounts(bucket, "seen", sums)
        n = sums["before"]
        return pa.table({"n": [int(n.sum())], "more": [int((n > 2).sum())]} | {
            f"n{i}": [int(x)] for i, x in enumerate(_tally(n), 1)})

    # Each pass reads what the one before has stored, so that only one shuffle lies on disk at a time.
    merge(texts.mapInArrow(count_triples, BLOCK), _COUNT, keep_triples, "found long").agg(F.sum("found")).first()
    merge(triples.each_bucket(spark, send_triples), _SEEN, keep_pairs_seen, "found long").agg(F.sum("found")).first()
    sent = pairs.each_bucket(spark, send_pairs)
    columns = ["n", "more", "n1", "n2", "n3", "n4"]
    n_pairs, more, *of = merge(sent, _SEEN, keep_words_seen, ", ".join(f"{c} long" for c in columns)) \
        .agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in columns)).first()
    lower = discounts(of)
    backoff = float(lower[1:] @ [of[0], of[1], more]) / n_pairs if n_pairs else 1.0
    return Model(vocabulary, pairs, triples, pair_of, triple_of, n_tokens, n_words, n_pairs, discounts(_total(triples)),
                 discounts(_total(pairs)), lower, backoff)


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Log probabilities of every whole text of ``docs``.

    Returns ``doc`` (its ``keep`` columns, or all), ``n_tokens`` with the end mark, ``n_known``
    (tokens seen in training), ``base_score`` and ``score``: log10 probability of the text under
    add-one word counts and under the model. Perplexity is ``10 ** (-score / n_tokens)``.
    Null and empty texts are a lone end mark; every text gets a finite score.
    """
    def judge(texts: Iterator[str | None]) -> Iterator[tuple[int, list]]:
        for hashes, flat, sizes in _chunks(texts):
            counts = model.words.find(hashes, "count", np.int64, 0)
            base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
            before = _before(flat, sizes)
            own = np.log10(model.probabilities(hashes, flat, before, _before(before, sizes, flat[-1]), sizes))
            starts = np.cumsum(sizes) - sizes
            yield len(sizes), [sizes, np.add.reduceat((counts > 0)[flat], starts, dtype=np.int64),
                               np.add.reduceat(base[flat], starts), np.add.reduceat(own, starts)]

    return beside(docs, text_col, keep, judge, "n_tokens long, n_known long, base_score double, score double")
