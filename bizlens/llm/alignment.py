"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and links between token ids.

Both tokenizers of a text give a sorted list of the byte offsets where their tokens end. The shorter list is looked up in
the longer one by galloping: from a first guess in steps that double until the offset is passed, then by binary search
in the last step. Offsets in both lists cut the text into groups; the differences between their successive positions
in each list say how many tokens a group has on either side. Tokens that end together are linked, and the links of the
whole corpus are counted in sorted hash arrays, so that each document can look up how usual its own are.

No token of either tokenizer reaches over the place where a word ends and white space begins. Texts repeat their words, so
each distinct word is encoded and aligned once, and texts are put together from the groups of their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from bizlens.llm.hash_arrays import BLOCK, HashArrays, blocks, bucket_bits, merge, mixed, unmixed
from bizlens.llm.pieces import SPACE, Spelling, objects, pieces
from bizlens.llm.rows import beside, gathered, in_small_batches, release_memory
from bizlens.llm.storage import new_mounted_folder
from bizlens.llm.tokens import PIECE, Encoder

#: Characters of texts that are aligned at a time; a longer text is the last of its block.
GATHERED = 1 << 20
#: Characters of new words that are encoded at a time.
RUN = 1 << 12
#: Characters of the words whose ids a worker remembers; it begins afresh beyond that.
REMEMBERED = 1 << 22
#: Distinct links that a task gathers before it passes them on.
LINKS = 1 << 19
_COUNT = np.dtype([("n", "<u4")])


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for their own code; the other bytes follow each other from 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """A byte-level tokenizer and a piece model; special tokens in a text are plain text to both."""

    def __init__(self, tokenizer: str, model: str):
        self.a, self.b = Encoder(tokenizer), pieces(model).model
        self.a.tokenizer.encode_special_tokens = True
        codes = byte_alphabet()
        names = map(self.a.tokenizer.id_to_token, range(self.a.tokenizer.get_vocab_size()))
        # The name of a special token may hold characters outside the alphabet; no text is cut into it.
        self.bytes = (Spelling([bytes(map(codes.get, n)) if n and set(n) <= codes.keys() else b"" for n in names]),
                      pieces(model).spelling)
        self.ids = max(len(b.sizes) for b in self.bytes)
        # Ids as they are written within a group, at the end of its first side and at its own end.
        self.written = Spelling([b"%d%b" % (i, mark) for mark in (b",", b"|", b";") for i in range(self.ids)])
        # Characters before which a word ends (1), and white space that some piece has behind other characters (2).
        self.white = np.zeros(0x3002, np.int8)  # no white space comes later
        if self.a.by_piece:
            self.white[[c for c in range(len(self.white)) if len(PIECE.findall("x" + chr(c))) > 1]] = 1
            self.white[[ord(part[0]) for name, *_ in pieces(model).table
                        for part in PIECE.findall(name.replace(SPACE, " "))[1:]]] = 2
        #: Packed ids of words met so far: those of the first tokenizer, then those of the second plus ``ids``.
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a space and ``text``; none if the tokens of either don't spell that."""
        if text:
            whole = f" {text}".encode()
            a = np.array(self.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids, np.int64)
            b = np.array(self.b.encode(text), np.int64)  # puts the space there by itself
            if self.bytes[0].of(a).tobytes() == whole and self.bytes[1].of(b).tobytes() == whole:
                return a, b
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, texts: Sequence[str | None]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Words of a space and each text, with the white space before them, and where the words of each text begin and end."""
        spaced = [f" {t}" if t else "" for t in texts]
        text, sizes = "".join(spaced), np.array(list(map(len, spaced)), np.int64)
        ends = np.cumsum(sizes)
        white = self.white.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")
        begins = np.append(white[:1] == 1, (white[1:] == 1) & (white[:-1] == 0))
        begins[(ends - sizes)[sizes > 0]] = True
        begins, data = np.flatnonzero(begins), text.encode()
        # Bytes that don't go on with a character begin one.
        places = np.flatnonzero(np.frombuffer(data, np.int8) >= -64)
        offsets = np.append(places[begins], len(data))
        return (pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data)),
                begins.searchsorted(np.append(0, ends)))

    def learn(self, words: Sequence[str]) -> None:
        """Remember the ids of words, encoded one behind the other; none for words that the tokens of either don't spell."""
        before = " a" if self.a.by_piece else ""  # then a run can begin with any white space
        a, b = self.encode((before + "".join(words))[1:])
        if not len(a) and len(words) > 1:
            self.learn(words[:len(words) // 2])
            self.learn(words[len(words) // 2:])
            return
        ends = np.cumsum([len(before), *(len(w.encode()) for w in words)])
        cuts = [(4 * np.cumsum(own.sizes[ids]).searchsorted(ends, "right")).tolist() for own, ids in zip(self.bytes, (a, b))]
        a, b = a.astype("<i4").tobytes(), (b + self.ids).astype("<i4").tobytes()
        for word, a_lo, a_hi, b_lo, b_hi in zip(words, cuts[0], cuts[0][1:], cuts[1], cuts[1][1:]):
            self.known[word] = a[a_lo:a_hi] + b[b_lo:b_hi]

    def of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words under both tokenizers, one word behind the other, and how many each word has."""
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        run, size = [], 0
        for word in words:
            if word in self.known:
                continue
            run.append(word)
            size += len(word)
            # White space at the end of a text would join that of the next word.
            if size > RUN or word[-1].isspace() or not self.a.by_piece:
                self.learn(run)
                self.remembered += size
                run, size = [], 0
        if run:
            self.learn(run)
            self.remembered += size
        found = [self.known[word] for word in words]
        ids = np.frombuffer(b"".join(found), "<i4").astype(np.int64)
        second = ids >= self.ids
        ends = np.cumsum([0, *map(len, found)]) // 4
        n_b = np.diff(np.append(0, np.cumsum(second))[ends])
        return ids[~second], ids[second] - self.ids, np.diff(ends) - n_b, n_b


@lru_cache(maxsize=1)
def tokenizers(tokenizer: str, model: str) -> Tokenizers:
    """The worker's tokenizers; they last from task to task."""
    return Tokenizers(tokenizer, model)


def gallop(wanted: np.ndarray, values: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """Position in sorted ``values`` of the first one not below each of ``wanted``, searched from ``guess`` on.

    Steps double away from the guess until they have passed the value; binary search halves the last one. No value
    may lie above the last of ``values``.
    """
    last = len(values) - 1
    up = values[guess] < wanted
    # The answer lies in (low, high]: what is at low is too small, what is at high is not.
    low, high = np.where(up, guess, -1), np.where(up, last, guess)
    open_, step = np.arange(len(wanted)), 1
    while len(open_):
        rises, own = up[open_], wanted[open_]
        at = np.where(rises, np.minimum(guess[open_] + step, last), np.maximum(guess[open_] - step, -1))
        below = (at < 0) | (values[at] < own)
        low[open_[below]], high[open_[~below]] = at[below], at[~below]
        open_ = open_[(below == rises) & (at >= 0)]
        step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = values[middle] < wanted[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the token ends that both have.

    ``a`` and ``b`` are the ends of several texts laid one behind the other, ``n_a`` and ``n_b`` of them for each text.
    In each text the side with fewer tokens is looked up in the other.
    """
    from_a = n_a <= n_b
    every = np.arange(len(n_a))
    ends, sizes, starts = (a, b), (n_a, n_b), (np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b)
    found = []
    for short, long, texts in ((0, 1, every[from_a]), (1, 0, every[~from_a])):
        n, m = sizes[short][texts], sizes[long][texts]
        text = np.repeat(texts, n)
        rank = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        own = starts[short][text] + rank
        if len(own):
            guess = starts[long][text] + rank * np.repeat(m, n) // np.repeat(n, n)
            other = gallop(ends[short][own], ends[long], guess)
            same = ends[long][other] == ends[short][own]
            found.append((own[same], other[same])[::1 if short == 0 else -1])
    at_a, at_b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return np.sort(at_a), np.sort(at_b)


def _aligned(own: Tokenizers, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[pa.LargeBinaryArray]:
    """Written groups of each word, with a mark behind the last, and packed ids of its links on both sides."""
    cut_a, cut_b = common_ends(*(np.cumsum(own.bytes[i].sizes[ids]) for i, ids in enumerate((a, b))), n_a, n_b)
    in_a, in_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)

    # Written groups: each token moves behind those of the other side that come before it.
    written, place_a = np.empty(len(a) + len(b), np.int64), np.arange(len(a)) + np.repeat(cut_b + 1 - in_b, in_a)
    place_b = np.arange(len(b)) + np.repeat(cut_a + 1, in_b)
    written[place_a], written[place_b] = a, b
    written[place_a[cut_a]] += own.ids
    written[place_b[cut_b]] += 2 * own.ids
    ends = np.append(0, np.cumsum(own.written.sizes[written]))[np.append(0, np.cumsum(n_a + n_b))]

    links = 4 * np.searchsorted(cut_a, np.append(0, np.cumsum(n_a)))
    return [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n_a), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            for offsets, data in ((ends, own.written.of(written)), *((links, i.astype("<i4")) for i in (a[cut_a], b[cut_b])))]


def align_texts(own: Tokenizers, texts: Sequence[str | None]) -> list:
    """Columns of :func:`align` for some texts, put together from those of their distinct words."""
    words, bounds = own.words(texts)
    words = words.dictionary_encode()
    a, b, n_a, n_b = own.of_words(objects(words.dictionary))
    at, sizes = words.indices.to_numpy(), np.diff(bounds)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[bounds])

    # A text has no tokens if one of its words has none.
    whole = sums(n_a == 0) == 0
    at, bounds = at[np.repeat(whole, sizes)], np.append(0, np.cumsum(sizes * whole))
    columns = []
    for column in _aligned(own, a, b, n_a, n_b):
        _, offsets, data = column.take(pa.array(at)).buffers()
        columns.append((np.frombuffer(offsets, np.int64)[bounds], data or pa.py_buffer(b"")))
    (ends, groups), *links = columns
    groups = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), groups)
    return [sums(n_a), sums(n_b), pc.ascii_rtrim(groups, ";").cast(pa.string()), *(
        pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), pa.array(np.frombuffer(ids, "<i4", ends[-1] // 4)))
        for ends, ids in links)]


def align(docs: DataFrame, tokenizer: str, model: str, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Align the tokens of every whole text of ``docs`` under a byte-level tokenizer file and a piece model.

    Both encode a space and the text. Returns ``doc`` (its ``keep`` columns, or all), ``n_a`` and ``n_b`` (tokens of
    either), ``groups`` (ids that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``) and, for the tokens that end each group,
    ``links_a`` and ``links_b``. Null and empty texts have no tokens, nor have texts that either tokenizer changes, such as
    ones with a character that the piece model normalises. Equal rows give equal results.
    """
    def judge(texts: Iterator[str | None]) -> Iterator[tuple[int, list]]:
        own = tokenizers(tokenizer, model)
        for some in gathered(texts, GATHERED):
            yield len(some), align_texts(own, some)

    return beside(docs, text_col, keep, judge,
                  "n_a long, n_b long, groups string, links_a array<int>, links_b array<int>")


def _keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the links in columns 0 and 1, and how many each row has."""
    a, b = (batch.column(i) for i in (0, 1))
    keys = a.flatten().to_numpy().astype(np.uint64) << np.uint64(32) | b.flatten().to_numpy().astype(np.uint64)
    return mixed(keys), a.value_lengths().to_numpy()


def link_counts(aligned: DataFrame) -> tuple[HashArrays, np.ndarray]:
    """Count how often each pair of ids is linked in all of ``aligned``, and the highest count of each second id.

    Equal links are added up within tasks before they travel. The counts lie in the shared folder; the second ids, no
    more than the model has pieces, come back as an array.
    """
    counts = HashArrays(new_mounted_folder(aligned.sparkSession, "links"), bucket_bits(aligned))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            more, times = np.unique(_keys(batch)[0], return_counts=True)
            keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, times]), len(keys)).astype(np.int64)
            if len(keys) > LINKS:
                yield blocks(keys, n.astype(_COUNT), counts.bits)
                keys, n = keys[:0], n[:0]
        yield blocks(keys, n.astype(_COUNT), counts.bits)
        release_memory()

    def keep(bucket: int, keys: np.ndarray, sums: np.ndarray) -> pa.Table:
        counts.write(bucket, "n", sums["n"])
        counts.write(bucket, "keys", keys)
        b = (unmixed(keys) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, b, sums["n"])
        return pa.table({"b": np.flatnonzero(most), "most": most[most > 0]})

    rows = merge(in_small_batches(aligned).select("links_a", "links_b").mapInArrow(count, BLOCK), _COUNT, keep, "b long, most long") \
        .groupBy("b").agg(F.max("most").alias("most")).collect()
    most = np.zeros(max((r.b for r in rows), default=0) + 1, np.int64)
    most[[r.b for r in rows]] = [r.most for r in rows]
    return counts, most


def usual_links(aligned: DataFrame) -> DataFrame:
    """Say how usual each document's links are in the corpus.

    ``aligned`` has the columns of :func:`align` and should be stored, as it is read twice. Its other columns come back
    with ``n_links``, ``n_best`` (links than which no other is more frequent for their second id) and ``count_sum`` (the
    corpus counts of all links, added up). Documents without links get zeros.
    """
    counts, most = link_counts(aligned)
    others = F.struct(*(c for c in aligned.columns if c not in ("links_a", "links_b"))).alias("row")
    rows = aligned.select("links_a", "links_b", others)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = _keys(batch)
            distinct, at = np.unique(keys, return_inverse=True)
            n = counts.find(distinct, "n", np.int64, 0)[at]
            best = n == most[batch.column(1).flatten().to_numpy()]
            ends = np.cumsum(sizes)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[np.concatenate([[0], ends])]) for x in (best, n)]
            yield pa.record_batch([batch.column(2), pa.array(sizes, pa.int64()), *map(pa.array, sums)],
                                  ["row", "n_links", "n_best", "count_sum"])
        release_memory()

    return rows.mapInArrow(judge, f"row {rows.schema['row'].dataType.simpleString()}, n_links long, n_best long, count_sum long") \
        .select("row.*", "n_links", "n_best", "count_sum")
