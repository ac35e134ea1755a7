"""Verbatim test passages in training documents, found with suffix arrays.

Each task numbers the words of its documents, sorts every word position by the words
that follow it (one suffix array per shard of a bounded number of words) and looks up
every suffix of every test item by binary search. Documents are judged where they lie:
only test items travel, as files in the shared folder that tasks read one by one.
"""

from __future__ import annotations

import glob
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, functions as F

from bizlens.llm.rows import beside, gathered
from bizlens.llm.storage import mounted, new_folder

#: Word characters are digits, letters and everything outside ASCII; A-Z fold to a-z, the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
#: Bits of a word position; rank, next rank and position together fill 63 bits of a sort key.
BITS = 21
#: Most words of one suffix array, with one end mark for each text. Ranks must fit ``BITS``.
SHARD = 1 << 19
#: Test items per file, the most that a task holds at once.
ITEMS = 5_000
#: Characters of texts that are gathered before they are judged; a longer text is judged alone.
GATHERED = 4 << 20
#: Pairs of windows and items that are sorted out at a time.
PAIRS = 1 << 20


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of ``text``; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``symbols`` in the order of the next ``depth`` symbols, by prefix doubling.

    Symbols are numbers up to ``SHARD``; what follows the last one counts as 0. Each pass
    doubles the sorted length, and only positions that are still tied take part.
    """
    n, mask, width = len(symbols), (1 << BITS) - 1, 1
    rank = np.zeros(n + 1, np.int64)
    rank[:n] = symbols
    order = np.arange(n)
    places = np.arange(n)
    while width < depth and len(places):
        tied = order[places]
        after = rank[np.minimum(tied + width, n)]
        key = np.sort(rank[tied] << 2 * BITS | after << BITS | tied)
        tied = order[places] = key & mask
        new = np.diff(key >> BITS, prepend=-1) != 0
        rank[tied] = places[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))] + 1
        places = places[~(new & np.append(new[1:], True))]
        width *= 2
    return order


def search(symbols: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of ``order`` whose suffixes begin with each row of ``wanted``, by binary search."""
    padded = np.append(symbols, np.zeros(wanted.shape[1], symbols.dtype))
    steps = np.arange(wanted.shape[1])

    def bound(past_equal: bool) -> np.ndarray:
        lo, hi = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
        while (open_ := lo < hi).any():
            mid = (lo + hi) // 2
            differs = padded[order[np.minimum(mid, len(order) - 1)][:, None] + steps] - wanted
            sign = differs[np.arange(len(wanted)), (differs != 0).argmax(axis=1)]
            below = (sign < 0) | (past_equal & (sign == 0))
            lo, hi = np.where(open_ & below, mid + 1, lo), np.where(open_ & ~below, mid, hi)
        return lo

    return bound(False), bound(True)


class Windows:
    """Distinct windows of one length in the items of a file, and where each first stands in every item that has it."""

    def __init__(self, flat: np.ndarray, at: np.ndarray, size: int):
        """``at`` are rows ``place in flat, item, word of the item``, one for each window."""
        number = flat[at[:, 0]]
        for step in range(1, size):
            number = np.unique(number * (flat.max() + 1) + flat[at[:, 0] + step], return_inverse=True)[1]
        _, first = np.unique(number * (at[:, 1].max() + 1) + at[:, 1], return_index=True)
        number, at = number[first], at[first]
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        self.size, self.place = size, at[starts, 0]
        self.items, self.starts = at[:, 1:], np.append(starts, len(number))


class Items:
    """Test items of one file: their distinct words and, by length, their distinct windows of words."""

    def __init__(self, ids: list, texts: list, window: int):
        number = defaultdict(count().__next__)
        flat, starts = [], defaultdict(list)
        self.ids = ids
        for item, text in enumerate(texts):
            own = [number[w] for w in words(text)]
            size = min(window, len(own))
            if own:
                starts[size] += [(len(flat) + at, item, at) for at in range(len(own) - size + 1)]
            flat += own
        self.words, self.flat = list(number), np.array(flat, np.int64)
        self.windows = [Windows(self.flat, np.array(at, np.int64), size) for size, at in starts.items()]

    def find(self, number: dict, symbols: np.ndarray, order: np.ndarray) -> Iterator[tuple[Windows, np.ndarray]]:
        """For each length, rows ``position, window`` of every occurrence in the shard: no more than it has words."""
        known = np.fromiter((number.get(w, 0) for w in self.words), np.int64, len(self.words))[self.flat]
        for windows in self.windows:
            wanted = known[windows.place[:, None] + np.arange(windows.size)]
            which = np.flatnonzero((wanted > 0).all(axis=1))
            if len(which):
                lo, hi = search(symbols, order, wanted[which])
                entry = np.arange((hi - lo).sum()) + np.repeat(hi - np.cumsum(hi - lo), hi - lo)
                yield windows, np.column_stack([order[entry], np.repeat(which, hi - lo)])


@lru_cache(maxsize=8)
def _items(path: str, window: int) -> Items:
    table = pq.read_table(path)
    return Items(table["item"].to_pylist(), table["text"].to_pylist(), window)


def _shards(texts: Iterable[str | None], sizes: list[int], overlap: int):
    """Yield ``number, symbols, spans`` for shards of the texts; appends each text's words to ``sizes``.

    ``spans`` are rows ``start in the shard, text, first word``. A text too long for a
    shard goes on in the next, repeating ``overlap`` words so that no window is lost.
    """
    number, parts, spans, filled = defaultdict(count(1).__next__), [], [], 0
    for text, own in enumerate(map(words, texts)):
        sizes.append(len(own))
        at = 0
        while at < len(own):
            room = SHARD - filled - 1
            if room < min(len(own) - at, SHARD // 2):
                yield number, np.concatenate(parts), np.array(spans)
                number, parts, spans, filled = defaultdict(count(1).__next__), [], [], 0
                continue
            piece = own[at:at + room]
            spans.append((filled, text, at))
            parts += [np.fromiter(map(number.__getitem__, piece), np.int64, len(piece)), np.zeros(1, np.int64)]
            filled += len(piece) + 1
            at = len(own) if at + len(piece) == len(own) else at + len(piece) - overlap
    if parts:
        yield number, np.concatenate(parts), np.array(spans)


def _first(rows: np.ndarray, by: int) -> np.ndarray:
    """Sorted rows, of which only the first stays for equal values in the first ``by`` columns."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.append(True, (np.diff(rows[:, :by], axis=0) != 0).any(axis=1))[:len(rows)]]


def _matches(found: np.ndarray, windows: Windows, before: int) -> Iterator[np.ndarray]:
    """Matches of the rows ``text, window, text word``, as rows ``text, item, shift, text word, words``.

    A window counts where it first stands in the text and in the item, and windows that follow each other in both
    join up. ``before`` is added to the items' numbers.
    """
    sizes = np.diff(windows.starts)[found[:, 1]]
    # Texts are dealt with one after the other, as many items can share what a text quotes.
    ends = np.flatnonzero(np.diff(found[:, 0], append=-1)) + 1
    total, lo = np.cumsum(sizes), 0
    while lo < len(found):
        done = total[lo] - sizes[lo]
        hi = ends[max(np.searchsorted(total[ends - 1], done + PAIRS, "right") - 1, np.searchsorted(ends, lo, "right"))]
        n = sizes[lo:hi]
        row = np.repeat(found[lo:hi], n, axis=0)
        own = windows.items[np.arange(len(row)) + np.repeat(windows.starts[found[lo:hi, 1]] - (np.cumsum(n) - n), n)]
        yield joined(np.column_stack([row[:, 0], own[:, 0] + before, row[:, 2] - own[:, 1], row[:, 2],
                                      np.full(len(row), windows.size)]))
        lo = hi


def joined(rows: np.ndarray) -> np.ndarray:
    """Join matches ``text, item, shift, text word, words`` that overlap or touch on the same shift."""
    rows = rows[np.lexsort(rows.T[3::-1])]
    ends = rows[:, 3] + rows[:, 4]
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows[:, :3], axis=0) != 0).any(axis=1) | (rows[1:, 3] > ends[:-1])
    last = np.append(new[1:], True)[:len(rows)]
    return np.column_stack([rows[new, :4], ends[last] - rows[new, 3]])


def _judge(texts: Iterable[str | None], paths: list[str], window: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words, hit words and longest matches of each text."""
    sizes: list[int] = []
    places, matches, names = [np.zeros((0, 3), np.int64)], [np.zeros((0, 5), np.int64)], []
    for number, symbols, spans in _shards(texts, sizes, window - 1):
        order, names = suffix_array(symbols, window), []
        for path in paths:
            items = _items(path, window)
            for windows, found in items.find(number, symbols, order):
                span = spans[np.searchsorted(spans[:, 0], found[:, 0], "right") - 1]
                word = found[:, 0] - span[:, 0] + span[:, 2]
                places.append(np.column_stack([span[:, 1], word, np.full(len(word), windows.size)]))
                matches += _matches(_first(np.column_stack([span[:, 1], found[:, 1], word]), 2), windows, len(names))
            names += items.ids

    # Hit words: windows laid on one line, each counted from where the ones before it end.
    hit = np.concatenate(places)
    begins = np.concatenate([[0], np.cumsum(sizes)])[hit[:, 0]] + hit[:, 1]
    by_place = np.argsort(begins, kind="stable")
    ends = np.maximum.accumulate((begins + hit[:, 2])[by_place])
    fresh = ends - np.maximum(begins[by_place], np.concatenate([[0], ends[:-1]])[:len(ends)])
    n_hit = np.bincount(hit[by_place, 0], fresh, len(sizes)).astype(np.int64)

    # A text that goes on in another shard has its matches in parts.
    hit = joined(np.concatenate(matches))
    offsets = np.searchsorted(hit[:, 0], np.arange(len(sizes) + 1))
    found = pa.StructArray.from_arrays(
        [pa.array([names[i] for i in hit[:, 1]], pa.string()), pa.array(hit[:, 3]),
         pa.array(hit[:, 3] - hit[:, 2]), pa.array(hit[:, 4])], ["item", "doc_word", "item_word", "n_words"])
    return np.array(sizes), n_hit, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)


def test_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None,
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Find verbatim passages of ``items`` in every row of ``docs``.

    A passage is any ``window`` consecutive words of an item, or all words of a shorter
    item. Returns, for each row of ``docs``: ``doc`` (its ``keep`` columns, or all), ``n_words``, ``n_hit``
    (words inside any passage) and ``matches``, the longest verbatim matches as ``item``
    (its id as text), ``doc_word`` and ``item_word`` (where they begin, from 0) and ``n_words``. What stands in a
    text or an item several times is matched where it stands first, so that repetitive texts have few matches.
    Null and empty texts have no words and match nothing, on either side; equal rows are
    judged alike; an item whose id is null still marks words.
    """
    folder = new_folder(docs.sparkSession, "test-items")
    (items.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
     .write.option("maxRecordsPerFile", ITEMS).parquet(folder))
    paths = sorted(glob.glob(f"{glob.escape(mounted(folder))}/*.parquet"))

    def judge(texts: Iterator[str | None]) -> Iterator[tuple[int, list]]:
        for some in gathered(texts, GATHERED):
            yield len(some), list(_judge(some, paths, window))

    return beside(docs, text_col, keep, judge, "n_words long, n_hit long, matches array<struct<item: string, "
                                               "doc_word: long, item_word: long, n_words: long>>")


def without_test_passages(docs: DataFrame, items: DataFrame, **columns) -> DataFrame:
    """The rows of ``docs``, with their columns, that hold no passage of ``items``.

    Takes the further arguments of :func:`test_passages` and treats odd rows as it does.
    """
    return test_passages(docs, items, **columns).where("n_hit = 0").select("doc.*")
