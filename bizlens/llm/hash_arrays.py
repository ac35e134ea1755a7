"""Sorted arrays of 64-bit hashes with values, built by Spark and memory-mapped by workers.

The highest bits of a hash name its bucket. Tasks sort and combine what they have and
send one block per bucket; one task merges a bucket's blocks and writes its arrays. As
hashes spread evenly and equal ones are combined before they travel, no bucket is
larger than others, however frequent a key is. Sorted keys travel as their differences.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from bizlens.llm.storage import write_whole

BLOCK = "bucket int, keys binary, payload binary"


def bucket_bits(df: DataFrame) -> int:
    """Bits so that a bucket holds no more than a partition of ``df`` sends out."""
    return max(2, df.rdd.getNumPartitions().bit_length() + 1)


_SPREAD = 0x9E3779B97F4A7C15
_GATHER = np.uint64(pow(_SPREAD, -1, 1 << 64))


def mixed(numbers: np.ndarray, width: int = 64) -> np.ndarray:
    """Spread unsigned numbers of ``width`` bits evenly over 64-bit keys; distinct ones stay distinct."""
    return (numbers ^ (numbers >> np.uint64((width + 1) // 2))) * np.uint64(_SPREAD) << np.uint64(64 - width)


def unmixed(keys: np.ndarray, width: int = 64) -> np.ndarray:
    """The numbers that :func:`mixed` has spread."""
    numbers = (keys >> np.uint64(64 - width)) * _GATHER & np.uint64((1 << width) - 1)
    return numbers ^ (numbers >> np.uint64((width + 1) // 2))


class Couples:
    """Keys for two numbers below ``n_first`` and ``n_second``, with no more distinct bits than these need."""

    def __init__(self, n_first: int, n_second: int):
        self.n_second = np.uint64(max(n_second, 1))
        self.width = max((n_first * n_second - 1).bit_length(), 1)
        if self.width > 64:
            raise ValueError(f"{n_first} times {n_second} couples; a key has room for 2^64")

    def keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return mixed(first.astype(np.uint64) * self.n_second + second.astype(np.uint64), self.width)

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and second numbers of ``keys``."""
        return np.divmod(unmixed(keys, self.width), self.n_second)


def _packed(values: np.ndarray) -> bytes:
    """Compressed values: first the lowest byte of all, then the next, as the higher ones are mostly zero."""
    places = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(places.tobytes(), 1)


def _unpacked(parts: pa.ChunkedArray, kind: np.dtype) -> list[np.ndarray]:
    raw = (np.frombuffer(zstandard.decompress(p), np.uint8) for p in parts.to_pylist())
    return [np.ascontiguousarray(r.reshape(kind.itemsize, -1).T).view(kind)[:, 0] for r in raw]


def blocks(keys: np.ndarray, payload: np.ndarray, bits: int) -> pa.RecordBatch:
    """One row per bucket for sorted ``keys`` and their rows of ``payload``."""
    edges = _edges(keys, bits)
    full = np.nonzero(np.diff(edges))[0]
    parts = [(_packed(np.diff(keys[edges[b]:edges[b + 1]], prepend=np.uint64(0))),
              _packed(payload[edges[b]:edges[b + 1]])) for b in full]
    return pa.record_batch([pa.array(full, pa.int32()), pa.array([k for k, _ in parts], pa.binary()),
                            pa.array([p for _, p in parts], pa.binary())], ["bucket", "keys", "payload"])


def _edges(keys: np.ndarray, bits: int) -> np.ndarray:
    starts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(keys, starts), [len(keys)]])


def merge(sent: DataFrame, payload: np.dtype, finish: Callable[[int, np.ndarray, np.ndarray], pa.Table],
          schema: str) -> DataFrame:
    """Add up the payload (a record of numbers) of equal keys and call ``finish`` for each bucket.

    ``finish(bucket, keys, sums)`` gets the bucket's sorted distinct keys; its tables make up the result.
    """
    def run(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(d, dtype=np.uint64) for d in _unpacked(group["keys"], np.dtype(np.uint64))])
        values = np.concatenate(_unpacked(group["payload"], payload))
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        first = np.nonzero(np.append(True, keys[1:] != keys[:-1]))[0]
        sums = np.zeros(len(first), [(n, np.int64) for n in payload.names])
        for name in payload.names:
            sums[name] = np.add.reduceat(values[name], first, dtype=np.int64)
        return finish(group["bucket"][0].as_py(), keys[first], sums)

    return sent.groupBy("bucket").applyInArrow(run, schema)


def _bytes_of(kind: np.dtype) -> np.dtype:
    return np.dtype([(field, np.uint8) for field in kind.names])


class HashArrays:
    """Reads what tasks wrote with :meth:`write`; opened files are mapped, not loaded."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits = folder, bits

    def __reduce__(self):
        return HashArrays, (self.folder, self.bits)

    def write(self, bucket: int, name: str, values: np.ndarray) -> None:
        write_whole(f"{self.folder}/{bucket}.{name}", np.ascontiguousarray(values))

    def write_amounts(self, bucket: int, name: str, amounts: np.ndarray) -> None:
        """Write a record of whole numbers for each key, one byte a number; records with larger ones follow whole."""
        small, large = np.zeros(len(amounts), _bytes_of(amounts.dtype)), np.zeros(len(amounts), bool)
        for field in amounts.dtype.names:
            small[field] = np.minimum(amounts[field], 255)
            large |= amounts[field] > 255
        self.write(bucket, name, small)
        self.write(bucket, f"{name}-places", np.nonzero(large)[0])
        self.write(bucket, f"{name}-large", amounts[large])

    def each_bucket(self, spark: SparkSession, send: Callable[[int], Iterator[pa.RecordBatch]]) -> DataFrame:
        """Blocks that ``send`` makes of each bucket's stored arrays, one task a bucket."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bucket in batch.column(0).to_pylist():
                    yield from send(bucket)

        return spark.range(0, 1 << self.bits, numPartitions=1 << self.bits).mapInArrow(run, BLOCK)

    def amounts_at(self, bucket: int, name: str, kind: np.dtype, at: np.ndarray) -> np.ndarray:
        """What :meth:`write_amounts` wrote at places ``at`` of a bucket."""
        found = self.part(bucket, name, _bytes_of(kind))[at].astype(kind)
        places = self.part(bucket, f"{name}-places", np.int64)
        if len(places):
            row = np.minimum(np.searchsorted(places, at), len(places) - 1)
            large = places[row] == at
            found[large] = self.part(bucket, f"{name}-large", kind)[row[large]]
        return found

    def part(self, bucket: int, name: str, kind) -> np.ndarray:
        """One bucket's array; empty if nothing was written."""
        path = f"{self.folder}/{bucket}.{name}"
        return np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.zeros(0, kind)

    @cached_property
    def keys(self) -> list[np.ndarray]:
        return [self.part(b, "keys", np.uint64) for b in range(1 << self.bits)]

    @cached_property
    def bases(self) -> np.ndarray:
        """Number of keys in the buckets before each one, then of all."""
        return np.concatenate([[0], np.cumsum([len(k) for k in self.keys])])

    def amounts(self, wanted: np.ndarray, name: str, kind: np.dtype) -> np.ndarray:
        """What :meth:`write_amounts` wrote for each wanted key; zeros for others."""
        return self.find(wanted, name, kind, np.zeros((), kind))

    def find_amounts(self, wanted: np.ndarray, name: str, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Place of each wanted key, and what :meth:`write_amounts` wrote for it; -1 and zeros for others."""
        places, found = self.find(wanted), np.zeros(len(wanted), kind)
        order = np.argsort(places)
        edges = np.searchsorted(places[order], self.bases)
        for bucket in np.nonzero(np.diff(edges))[0]:
            own = order[edges[bucket]:edges[bucket + 1]]
            found[own] = self.amounts_at(bucket, name, kind, places[own] - self.bases[bucket])
        return places, found

    def find(self, wanted: np.ndarray, name: str | None = None, kind=np.int64, absent=-1) -> np.ndarray:
        """Place among all sorted keys, or value under ``name``, of each wanted key; ``absent`` for others.

        Keys are looked up in their order, so that the files are read from front to back.
        """
        order = np.argsort(wanted)
        wanted, values = wanted[order], np.full(len(wanted), absent, kind)
        edges = _edges(wanted, self.bits)
        for bucket in np.nonzero(np.diff(edges))[0]:
            own, keys = slice(edges[bucket], edges[bucket + 1]), self.keys[bucket]
            if len(keys):
                at = np.minimum(np.searchsorted(keys, wanted[own]), len(keys) - 1)
                there = keys[at] == wanted[own]
                if name is None:
                    values[own][there] = at[there] + self.bases[bucket]
                elif np.dtype(kind).names:
                    values[own][there] = self.amounts_at(bucket, name, kind, at[there])
                else:
                    values[own][there] = self.part(bucket, name, kind)[at[there]]
        found = np.empty_like(values)
        found[order] = values
        return found

    def key_at(self, places: np.ndarray) -> np.ndarray:
        """Keys at sorted ``places``."""
        edges = np.searchsorted(places, self.bases)
        return np.concatenate([keys[places[lo:hi] - base] for keys, base, lo, hi in
                               zip(self.keys, self.bases, edges, edges[1:])])
