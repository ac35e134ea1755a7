"""SentencePiece encoding and decoding with a lattice of pieces for every distinct word.

Texts are cut into words wherever two characters meet that no piece has side by side, as no merge can reach over
such a place. Texts repeat their words, so Spark encodes each distinct word once: its substrings of bounded length are joined to the piece table, and the edges found are folded with
a higher-order aggregate. The public model merges pairs by rank, so the fold merges the best-ranked edge until
none is left; a Viterbi sum of scores would choose other pieces. Workers then map the encoded words into memory and
put the texts together.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from bizlens.llm.rows import beside, gathered, in_small_batches, release_memory
from bizlens.llm.storage import new_mounted_folder, write_whole

SPACE = "▁"
#: Longest word that the lattice takes; longer ones go to the library as they are.
LONGEST = 64
SEED = 42
#: Room for a rank or an id in a packed edge; vocabularies have fewer pieces.
FIELD_BITS = 20
FIELD = 1 << FIELD_BITS
#: Words whose pieces a worker remembers.
REMEMBERED = 1 << 17
#: Words that a task gathers before it passes on the distinct ones.
GATHERED = 1 << 19
#: Characters that are cut into words at a time.
BLOCK = 1 << 20


class Spelling:
    """Bytes that each id stands for, one behind the other, to be put together for many ids at once."""

    def __init__(self, parts: list[bytes]):
        self.sizes = np.array(list(map(len, parts)), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(parts), np.uint8)

    def of(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(len(shift) and sizes.sum())]


class Pieces(dict):
    """Piece model of a file: its table, how it cuts a text into words, and packed ids of words met so far."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        every = range(self.model.vocab_size())
        own = [i for i in every if not (self.model.is_byte(i) or self.model.is_control(i)
                                        or self.model.is_unknown(i) or self.model.is_unused(i))]
        #: piece, rank (equal scores share one; low merges first), id
        place = {score: n for n, score in enumerate(sorted({self.model.get_score(i) for i in own}, reverse=True))}
        self.table = [(self.model.id_to_piece(i), place[self.model.get_score(i)], i) for i in own]
        self.longest = max(len(p) for p, _, _ in self.table)
        # Characters of longer pieces are numbered from 1; all others are 0 and stand alone.
        pairs = {p[i:i + 2] for p, _, _ in self.table for i in range(len(p) - 1)}
        numbers = {c: n for n, c in enumerate(sorted({c for pair in pairs for c in pair}), 1)}
        self.numbers = np.zeros(max(map(ord, numbers), default=0) + 2, np.uint16)
        self.numbers[[ord(c) for c in numbers]] = list(numbers.values())
        self.apart = np.ones((len(numbers) + 1,) * 2, bool)
        for one, other in pairs:
            self.apart[numbers[one], numbers[other]] = False
        self.spelling = Spelling([
            bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else
            b"" if self.model.is_control(i) else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in every])
        self.before = len(self.model.encode("\n"))
        self.store: WordStore | None = None

    def cut(self, text: str, ends: np.ndarray) -> Iterator[tuple[pa.LargeStringArray, np.ndarray]]:
        """Words of normalised texts that stand one behind the other in ``text`` and stop at ``ends``.

        Gives them in blocks, each with the places where its words end.
        """
        start, size = 0, BLOCK
        while start < len(text):
            block = text[start:start + size]
            codes = np.frombuffer(block.encode("utf-32-le"), "<u4")
            numbers = self.numbers.take(codes, mode="clip").astype(np.int32)
            apart = np.append(self.apart.take(numbers[:-1] * len(self.apart) + numbers[1:]), start + size >= len(text))
            apart[ends[ends.searchsorted(start, "right"):ends.searchsorted(start + len(block))] - start - 1] = True
            cuts = np.flatnonzero(apart) + 1
            if not len(cuts):  # the word is longer than the block
                size *= 2
                continue
            data = block[:cuts[-1]].encode()
            # Bytes that don't go on with a character begin one.
            places = np.append(np.flatnonzero(np.frombuffer(data, np.int8) >= -64), len(data))
            offsets = np.concatenate([[0], places[cuts]])
            yield pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(data)), start + cuts
            start, size = start + int(cuts[-1]), BLOCK

    def normalized(self, texts: Iterable[str | None]) -> tuple[str, np.ndarray]:
        """Normalised texts one behind the other, and where each ends; null and empty texts have no characters."""
        parts = [self.model.normalize(t) if t else "" for t in texts]
        return "".join(parts), np.cumsum(list(map(len, parts)), dtype=np.int64)

    def words(self, text: str | None) -> list[str]:
        """Words of the normalised text, which put together are that text; null and empty texts have none."""
        return [word for words, _ in self.cut(*self.normalized([text])) for word in objects(words)]

    def __missing__(self, word: str) -> bytes:
        # After a line break, which no piece contains, a word gets the pieces that it has anywhere.
        ids = np.array(self.model.encode("\n" + word.replace(SPACE, " "))[self.before:], "<i4").tobytes()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def of_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Piece ids of distinct words: stored ones, or else those of the library."""
        if len(self) > REMEMBERED:
            self.clear()
        stored = self.store.ids(words) if self.store else pa.nulls(len(words), pa.large_list(pa.int32()))
        lacking = stored.is_null()
        others = lists(list(map(self.__getitem__, objects(words.filter(lacking)))))
        lacking = lacking.to_numpy(zero_copy_only=False)
        return pa.concat_arrays([stored, others]).take(pa.array(
            np.where(lacking, len(words) + np.cumsum(lacking) - 1, np.arange(len(words)))))

    def encode_all(self, texts: Iterable[str | None]) -> pa.ListArray:
        """Piece ids of each text; every word is looked up once in a block, however often it occurs there."""
        text, ends = self.normalized(texts)
        ids, sizes, places = [np.zeros(0, np.int32)], [[0]], [[0]]
        for words, at in self.cut(text, ends):
            words = words.dictionary_encode()
            found = self.of_words(words.dictionary).take(words.indices)
            ids.append(found.flatten().to_numpy())
            sizes.append(np.diff(found.offsets.to_numpy()))
            places.append(at)
        before = np.cumsum(np.concatenate(sizes))[np.concatenate(places).searchsorted(np.append(0, ends))]
        return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_all([text]).flatten().to_numpy()

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids; bytes that are no text become replacement characters."""
        text = self.spelling.of(ids).tobytes().decode("utf-8", "replace")
        return text.removeprefix(" ")


def objects(words: pa.Array) -> list:
    """Values of an array, which numpy turns into Python's far faster than Arrow."""
    return words.to_numpy(zero_copy_only=False).tolist()


def lists(packed: list[bytes]) -> pa.LargeListArray:
    """Packed ids as an array of lists."""
    return pa.LargeListArray.from_arrays(pa.array(np.cumsum([0, *map(len, packed)]) // 4, pa.int64()),
                                         pa.array(np.frombuffer(b"".join(packed), "<i4"), pa.int32()))


class WordStore:
    """Encoded words in files by hash, mapped into memory: sorted hashes, where their ids begin, and the ids."""

    def __init__(self, folder: str, buckets: int):
        self.folder, self.buckets = folder, buckets
        self.opened: dict[int, tuple[np.ndarray, pa.LargeListArray]] = {}

    def write(self, bucket: int, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Words of one bucket, sorted by hash."""
        write_whole(f"{self.folder}/{bucket}.ids", ids.astype("<i4"))
        write_whole(f"{self.folder}/{bucket}.starts", np.concatenate([[0], np.cumsum(sizes)]).astype("<i8"))
        write_whole(f"{self.folder}/{bucket}.hashes", hashes)

    def ids(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Piece ids of words, null for those that aren't stored."""
        keys = np.fromiter((xxhash.xxh64_intdigest(w, SEED) for w in objects(words.cast(pa.large_binary()))),
                           np.uint64, len(words)).view(np.int64)  # signed, as Spark's hashes are
        order = np.lexsort([keys, keys % self.buckets])
        keys, found = keys[order], [pa.array([], pa.large_list(pa.int32()))]
        for some in np.split(keys, np.flatnonzero(np.diff(keys % self.buckets)) + 1) if len(keys) else []:
            hashes, ids = self._bucket(int(some[0] % self.buckets))
            at = hashes.searchsorted(some)
            found.append(ids.take(pa.array(at, mask=at == hashes.searchsorted(some, "right"))))
        return pa.concat_arrays(found).take(pa.array(np.argsort(order)))

    def _bucket(self, bucket: int) -> tuple[np.ndarray, pa.LargeListArray]:
        """Hashes and ids of a bucket's words."""
        if bucket not in self.opened:
            hashes, starts, ids = (self._mapped(f"{self.folder}/{bucket}.{n}") for n in ("hashes", "starts", "ids"))
            hashes = np.frombuffer(hashes, "<i8")
            self.opened[bucket] = hashes, pa.LargeListArray.from_arrays(
                pa.array(np.frombuffer(starts or bytes(8), "<i8")), pa.array(np.frombuffer(ids, "<i4")))
        return self.opened[bucket]

    @staticmethod
    def _mapped(path: str) -> mmap.mmap | bytes:
        """A file in memory; nothing for one that is empty or was never written."""
        if not os.path.exists(path) or not os.path.getsize(path):
            return b""
        with open(path, "rb") as file:
            return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)


@lru_cache(maxsize=1)
def pieces(path: str, folder: str = "", buckets: int = 0) -> Pieces:
    """The worker's pieces for a model file and a store of words; they last from task to task."""
    found = Pieces(path)
    found.store = WordStore(folder, buckets) if folder else None
    return found


def distinct_words(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """Every distinct word of ``docs`` that the lattice takes, as ``word``."""
    def distinct(seen: list[pa.Array]) -> pa.RecordBatch:
        words = pa.concat_arrays([pa.array([], pa.large_string()), *seen]).unique()
        size = pc.utf8_length(words)
        return pa.record_batch([words.filter(pc.and_(pc.greater(size, 1), pc.less_equal(size, LONGEST)))
                                .cast(pa.string())], ["word"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = pieces(model), []
        for texts in gathered((text.as_py() for batch in batches for text in batch.column(0)), BLOCK):
            for words, _ in own.cut(*own.normalized(texts)):
                seen.append(words.unique())
                if sum(map(len, seen)) > GATHERED:
                    yield distinct(seen)
                    seen.clear()
        yield distinct(seen)
        release_memory()

    return in_small_batches(docs).select(F.col(f"`{text_col}`")).mapInArrow(run, "word string").distinct()


def encode_words(words: DataFrame, table: list[tuple[str, int, int]]) -> DataFrame:
    """Piece ids of each distinct ``word``, by merging the edges of its lattice: ``word, ids``.

    ``table`` has piece, rank and id. Words with a character that is no piece are left out.
    """
    spark, longest = words.sparkSession, max(len(p) for p, _, _ in table)
    known = spark.createDataFrame(table, "known string, rank int, id int").withColumn("hash", F.xxhash64("known"))
    size = F.length("word")
    edges = words.withColumn("start", F.explode(F.sequence(F.lit(1), size))) \
        .withColumn("end", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, size + 1)))) \
        .withColumn("piece", F.col("word").substr(F.col("start"), F.col("end") - F.col("start"))) \
        .withColumn("hash", F.xxhash64("piece")).join(F.broadcast(known), "hash") \
        .where("piece = known")  # hashes are looked up faster; the table is no longer than the model's vocabulary
    # An edge, its rank and its id travel as one number: lists of those are far cheaper to group than structs.
    packed = (_edge("start", "end").cast("long") * FIELD + F.col("rank")) * FIELD + F.col("id")
    lattice = edges.groupBy("word").agg(
        F.collect_list(packed).alias("edges"), F.count_if(F.col("end") == F.col("start") + 1).alias("characters")) \
        .where(F.col("characters") == size)
    by_edge = F.map_from_entries(F.transform("edges", lambda e: F.struct(
        F.shiftright(e, 2 * FIELD_BITS).cast("int"), e.bitwiseAND(FIELD * FIELD - 1))))

    def ids(edges: Column) -> Column:
        return _named(_merged(edges, size), lambda cuts: F.transform(
            F.sequence(F.lit(1), F.size(cuts) - 1), lambda i: F.element_at(
                edges, _edge(F.element_at(cuts, i), F.element_at(cuts, i + 1))).bitwiseAND(FIELD - 1).cast("int")))

    return lattice.select("word", _named(by_edge, ids).alias("ids"))


def _named(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often the expression refers to it."""
    return F.transform(F.array(value), use)[0]


def _edge(start, end) -> Column:
    """One number for the substring from ``start`` up to ``end``."""
    return (F.col(start) if isinstance(start, str) else start) * (2 * LONGEST) \
        + (F.col(end) if isinstance(end, str) else end)


def _merged(edges: Column, size: Column) -> Column:
    """Where the pieces of a word begin and end: from single characters on, the leftmost edge of the best rank merges."""
    def merge(cuts: Column, _: Column) -> Column:
        over = F.transform(F.sequence(F.lit(1), F.size(cuts) - 2), lambda i: F.shiftright(F.element_at(
            edges, _edge(F.element_at(cuts, i), F.element_at(cuts, i + 2))), FIELD_BITS))
        merged = _named(over, lambda found: _named(F.array_position(found, F.array_min(found)), lambda at: F.when(
            at.isNull(), F.concat(cuts, F.array(F.lit(0)))).otherwise(F.filter(cuts, lambda cut, i: i != at))))
        return F.when((F.size(cuts) > 2) & (F.element_at(cuts, -1) > 0), merged).otherwise(cuts)

    # A last 0 says that no edge is left to merge.
    return F.array_remove(F.aggregate(F.sequence(F.lit(2), size), F.sequence(F.lit(1), size + 1), merge), 0)


def store_words(encoded: DataFrame, buckets: int) -> str:
    """Write encoded words to files that workers can map; returns their folder."""
    folder = new_mounted_folder(encoded.sparkSession, "words")

    def write(group: pa.Table) -> pa.Table:
        group = group.sort_by("hash").combine_chunks()
        ids = group["ids"].chunk(0)
        WordStore(folder, buckets).write(group["bucket"][0].as_py(), group["hash"].to_numpy(),
                                         np.diff(ids.offsets.to_numpy()), ids.flatten().to_numpy())
        return pa.table({"words": [len(group)]})

    hashed = encoded.select(F.xxhash64("word").alias("hash"), "ids").withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    hashed.groupBy("bucket").applyInArrow(write, "words long").agg(F.sum("words")).collect()
    return folder


def encode(docs: DataFrame, model: str, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Encode every whole text of ``docs`` with the SentencePiece model file ``model``.

    Returns ``doc`` (its ``keep`` columns, or all), ``ids`` and ``decoded``, the text that the ids stand for. It equals
    the text but for the model's own space mark, which reads as a space. Null and empty texts have no ids.
    """
    buckets = 4 * max(1, docs.rdd.getNumPartitions())
    folder = store_words(encode_words(distinct_words(docs, model, text_col), pieces(model).table), buckets)

    def judge(texts: Iterable[str | None]) -> Iterator[tuple[int, list]]:
        own = pieces(model, folder, buckets)
        for some in gathered(texts, BLOCK):
            ids = own.encode_all(some)
            yield len(some), [ids, [own.decode(i.values.to_numpy()) for i in ids]]

    return beside(docs, text_col, keep, judge, "ids array<int>, decoded string")
