"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its byte sequences of two to four bytes; a
linear layer turns it into a probability per language. Both are trained by stochastic
gradient descent on a bounded sample of labelled texts. Since everything before the
softmax is linear, workers only add up one number per sequence and language.

Probabilities add up to 1 over the known languages, so they cannot tell that a text is in none of
them. For that, a text's familiarity is the mean log frequency that its byte sequences have in the
known language where they are most frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bizlens.llm.rows import beside

#: Letters fold to lower case; what is neither a letter nor outside ASCII becomes a space.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
SIZES = (2, 3, 4)
#: log2 of the number of embeddings, which byte sequences share by their hash.
BUCKETS = 16
#: Bytes that are hashed at once; a longer text is added up in pieces.
CHUNK = 1 << 20
UNKNOWN = "und"


def _sequences(data: np.ndarray) -> Iterator[np.ndarray]:
    """Embedding number of the byte sequence of each size at every place; spaces follow the end."""
    padded = np.append(data, np.full(max(SIZES) - 1, 32, np.uint8)).astype(np.uint32)
    packed = np.full(len(data), 1, np.uint32)
    for size in range(1, max(SIZES) + 1):
        packed = packed * np.uint32(0x01000193) ^ padded[size - 1:size - 1 + len(data)]
        if size in SIZES:
            yield (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS)


def _bytes(text: str) -> np.ndarray:
    """Words of ``text`` with one space around each, so that digits, marks and white space weigh nothing."""
    words = text.encode("utf-8", "surrogatepass").translate(LETTER_BYTES).split()
    return np.frombuffer(b" %b " % b" ".join(words), np.uint8)


@dataclass
class LanguageModel:
    """Weight of every embedding for every language, and the temperature that calibrates scores.

    ``frequencies`` are the logarithms of how frequent each embedding's sequences are in each
    language, and ``familiar`` is the least familiarity of a long text in a known language. Short texts
    may fall below it by chance, by three times ``spread`` over the root of their length.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    frequencies: np.ndarray
    temperature: float = 1.0
    familiar: float = -np.inf
    spread: float = 0.0

    def _average(self, text: str, tables: Sequence[np.ndarray]) -> np.ndarray:
        """Mean over the sequences of ``text`` of their numbers in each table."""
        data, total = _bytes(text), np.zeros(len(tables))
        for at in range(0, len(data), CHUNK):
            # Sequences reach into the next piece, so that it doesn't matter where the text is cut.
            piece = data[at:at + CHUNK + max(SIZES) - 1]
            for numbers in _sequences(piece):
                total += [t[numbers[:CHUNK]].sum(dtype=np.float64) for t in tables]
        return total / max(1, len(data) * len(SIZES))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its calibrated probability; ``und`` and 0 without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = _softmax((self._average(text, self.weights) + self.bias) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])

    def recognises(self, text: str | None, sure: float) -> bool:
        """Whether ``text`` is familiar and its best language has at least the probability ``sure``."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return False
        logits, familiarity = np.split(self._average(text, [*self.weights, *self.frequencies]), 2)
        return bool(familiarity.max() >= self.familiar - 3 * self.spread / len(_bytes(text)) ** 0.5
                    and _softmax((logits + self.bias) / self.temperature).max() >= sure)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400,
          dimensions: int = 16, epochs: int = 8, seed: int = 1) -> LanguageModel:
    """Fit a model to a random sample of about ``per_language`` texts of every language of ``docs``.

    Rows without a language, or whose text is null or has no letter, teach nothing. A fifth of
    the sample is kept back to calibrate scores and familiarity. Without labelled rows the model knows no
    language and answers ``und``. The sample is the only part of the corpus that leaves Spark.
    """
    labelled = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text")) \
        .where("lang is not null and text is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    fractions = {lang: min(1.0, per_language / n) for lang, n in sizes.items()}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if any(map(str.isalpha, text)):
                    counts = sum(np.bincount(n, minlength=1 << BUCKETS) for n in _sequences(_bytes(text)))
                    used = np.nonzero(counts)[0]
                    yield pa.record_batch([pa.array([lang]), pa.array([used.astype(np.int32)]),
                                           pa.array([counts[used].astype(np.float32)])], ["lang", "used", "counts"])

    sample = labelled.sampleBy("lang", fractions, seed).limit(2 * per_language * max(1, len(sizes))) \
        .mapInArrow(features, "lang string, used array<int>, counts array<float>").toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    rng = np.random.default_rng(seed)
    texts = [(languages.index(lang.as_py()), used.values.to_numpy(), counts.values.to_numpy())
             for lang, used, counts in zip(sample["lang"], sample["used"], sample["counts"])]
    texts = [texts[i] for i in rng.permutation(len(texts))]
    held = texts[:len(texts) // 5]
    frequencies = _frequencies(texts[len(held):], len(languages))
    if len(languages) < 2:
        model = LanguageModel(languages, np.zeros_like(frequencies), np.zeros(len(languages)), frequencies)
    else:
        weights, bias = _descend(texts[len(held):], languages, dimensions, epochs, rng)
        model = _calibrated(LanguageModel(languages, weights, bias, frequencies), held, rng)
    model.familiar = _least_familiarity(frequencies, held)
    model.spread = _spread(frequencies)
    return model


def _frequencies(texts: list, n_languages: int) -> np.ndarray:
    """Log frequency of every embedding's sequences in each language; unseen ones count as half a sequence."""
    counts = np.full((n_languages, 1 << BUCKETS), 0.5)
    for lang, used, n in texts:
        counts[lang, used] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _spread(frequencies: np.ndarray) -> float:
    """Standard deviation of the log frequencies of a language's own sequences; the largest of all languages."""
    shares = np.exp(frequencies)
    mean = (shares * frequencies).sum(axis=1, keepdims=True)
    return float(np.sqrt((shares * (frequencies - mean) ** 2).sum(axis=1)).max(initial=0))


def _least_familiarity(frequencies: np.ndarray, held: list) -> float:
    """The familiarity that best parts texts in a known language from others.

    Each text kept back is judged twice: with all languages, and as a foreign one with its own left
    out. Of equally good limits, the one in the widest gap is taken. With a single language there are
    no foreign texts, and the least familiar text kept back is the limit.
    """
    found = [(lang, frequencies[:, used] @ (counts / counts.sum())) for lang, used, counts in held]
    own = np.sort([f.max() for _, f in found])
    if len(frequencies) < 2 or not found:
        return float(own[0]) if found else -np.inf
    foreign = np.sort([np.delete(f, lang).max() for lang, f in found])
    marks = np.unique(np.concatenate([own, foreign]))
    limits = np.append(marks[0], (marks[1:] + marks[:-1]) / 2)
    wrong = np.searchsorted(own, limits) + len(foreign) - np.searchsorted(foreign, limits)
    gaps = np.append(0, np.diff(marks))
    return float(limits[np.where(wrong == wrong.min(), gaps, -1).argmax()])


def _part(used: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Some of a text's sequences, from a few to all, so that short texts are learned as well; shares add up to 1."""
    some = rng.random(len(used)) < rng.choice([1.0, 0.3, 0.03])
    used, counts = (used[some], counts[some]) if some.any() else (used, counts)
    return used, counts / counts.sum()


def _descend(texts: list, languages: list[str], dimensions: int, epochs: int,
             rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by stochastic gradient descent on embeddings and linear layer, one text at a time."""
    embedding = rng.normal(0, 0.1, (1 << BUCKETS, dimensions)).astype(np.float32)
    layer = np.zeros((len(languages), dimensions), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for step in range(steps := epochs * len(texts)):
        lang, used, counts = texts[step % len(texts)]
        used, shares = _part(used, counts, rng)
        average = shares @ embedding[used]
        slope = _softmax(layer @ average + bias)
        slope[lang] -= 1
        rate = 1 - step / steps
        embedding[used] -= rate * shares[:, None] * (slope @ layer)
        layer -= 0.3 * rate * np.outer(slope, average)
        bias -= 0.01 * rate * slope
    return np.ascontiguousarray(layer @ embedding.T), bias.astype(np.float64)


def _calibrated(model: LanguageModel, held: list, rng: np.random.Generator) -> LanguageModel:
    """Choose the temperature under which texts kept back are most probable."""
    if held:
        rows = [(lang, model.weights[:, used] @ shares + model.bias) for lang, used, shares in
                ((lang, *_part(used, counts, rng)) for lang, used, counts in held * 3)]
        langs, logits = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        grid = np.geomspace(0.1, 100, 91)
        right = logits[np.arange(len(langs)), langs]
        top = logits.max(axis=1)
        losses = [(np.log(np.exp((logits - top[:, None]) / t).sum(axis=1)) + (top - right) / t).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(losses))])
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             keep: Sequence[str] | None = None) -> DataFrame:
    """Language of every whole text: ``doc`` (its ``keep`` columns, or all), ``lang_pred`` and ``score``.

    ``score`` is the calibrated probability that ``lang_pred`` is right. Texts that are null or
    have no letter are ``und`` with score 0.
    """
    def judge(texts: Iterable[str | None]) -> Iterator[tuple[int, list]]:
        texts = iter(texts)
        while some := [model.predict(t) for t in islice(texts, 1000)]:
            yield len(some), [[lang for lang, _ in some], [score for _, score in some]]

    return beside(docs, text_col, keep, judge, "lang_pred string, score double")


def known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", sure: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with their columns.

    Rejected are texts without a letter, those whose byte sequences are too rare in every known
    language, and those whose best language has a calibrated probability below ``sure``: they are
    in no known language, or torn between several.
    """
    def judge(texts: Iterable[str | None]) -> Iterator[tuple[int, list]]:
        texts = iter(texts)
        while some := [model.recognises(t, sure) for t in islice(texts, 1000)]:
            yield len(some), [some]

    return beside(docs, text_col, None, judge, "known boolean").where("known").select("doc.*")
