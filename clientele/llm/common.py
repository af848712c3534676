"""Helpers shared by the corpus operators: text buffers, stored tables, components."""

from __future__ import annotations

import ctypes
import functools
import os
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import clientele
from clientele.session import new_work_dir

#: Bytes of text that a task looks at together, few enough for the processor's cache; longer texts are taken alone.
CHUNK_BYTES = 1 << 20

#: Powers that a worker keeps at hand for hashing texts.
POWERS = 2 * CHUNK_BYTES

#: Of five rows, those with remainder 0 are held out from every fit.
FOLDS = 5


_shipped: set[str] = set()


def ship(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers of every executor."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        home = os.path.dirname(os.path.dirname(os.path.abspath(clientele.__file__)))
        name = os.path.join(tempfile.mkdtemp(prefix="clientele-code-"), "clientele")
        sc.addPyFile(shutil.make_archive(name, "zip", home, "clientele"))  # Spark hands it to the executors
        _shipped.add(sc.applicationId)


def map_batches(df: DataFrame, run, schema) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the workers."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        return_memory()

    ship(df.sparkSession)
    return df.mapInArrow(whole, schema)


def return_memory() -> None:
    """Gives freed memory back to the system: workers outlive their task, and the next one may run elsewhere."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before, and nothing is computed twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column) -> Column:
    """Remainder of the id's CRC-32 by which rows are held out (0) or learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def chunks(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts (one more entry at the end)."""
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or
                              pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends.astype(np.int64) - int(ends[0])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches of rows sorted by ``key``, regrouped so that no key is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            if last:
                held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``: long) as (``id``, ``component``).

    ``component`` is the smallest id reachable.  Ids without a link to another
    id are left out.  The method alternates large-star and small-star steps:
    each moves links to the smallest known neighbour until all components are
    stars.  Steps aggregate before they join, and each round is stored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "components")
    seen = None
    while True:
        both = edges.select(F.col("lo").alias("node"), F.col("lo").alias("other")).union(
            edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("root"))
        large = edges.join(least, F.col("lo") == F.col("node")).select("hi", F.col("root").alias("lo")).distinct()
        root = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))
        joined = large.join(root, F.col("hi") == F.col("node")).select(
            F.explode(F.array("hi", "lo")).alias("hi"), F.col("root").alias("lo"))
        edges = stored(joined.where("hi <> lo").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        seen = state


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that ``picked`` names, one after the other."""
    size = sizes[picked]
    at = np.repeat(starts[picked] - np.cumsum(size) + size, size)
    at += np.arange(len(at))
    return values[at]


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    each = [np.full(count, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    for e in each:
        e[:1] = 1
    return np.cumprod(each[0]), np.cumprod(each[1])


@functools.cache
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(POWERS)


def slice_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``; equal slices have equal hashes wherever they stand."""
    power, inverse = _chunk_powers() if len(data) < POWERS else _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    value = (sums[stops] - sums[starts]) * inverse[starts]
    return value ^ (value >> np.uint64(31))


def distinct_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers equal slices of ``data`` alike, by a 64-bit hash; also the first slice of each number."""
    code, _ = pd.factorize(slice_hashes(data, starts, stops))
    return code, np.flatnonzero(np.diff(np.maximum.accumulate(np.r_[-1, code])))


def byte_runs(data: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest runs of bytes marked ``inside`` start and stop; a run never reaches into the next text."""
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    after, before = np.r_[False, inside], np.r_[inside, False]  # whether the byte on the left, or here, is inside
    starts = np.flatnonzero(before & (border | ~after))
    stops = np.flatnonzero(after & (border | ~before))
    return starts, stops


class WordIds:
    """Ids of words, each word encoded once and remembered between batches, up to a number of words."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], dtype, limit: int = 400_000) -> None:
        self.encode, self.dtype, self.limit = encode, dtype, limit
        self.forget()

    def forget(self) -> None:
        self.words: dict[bytes, int] = {}
        self.flat, self.used = np.empty(4096, self.dtype), 0
        self.starts, self.sizes = np.empty(4096, np.int64), np.empty(4096, np.int64)

    def _learn(self, new: list[bytes]) -> None:
        """Appends the ids of new words; the arrays double when full, so growing them stays cheap."""
        before, words = len(self.words), self.words
        words.update(zip(new, range(before, before + len(new))))
        found = list(self.encode([w.decode() for w in new]))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = self.used + int(sizes.sum())
        while len(self.sizes) < len(words):
            self.starts, self.sizes = (np.r_[x, np.empty_like(x)] for x in (self.starts, self.sizes))
        while len(self.flat) < total:
            self.flat = np.r_[self.flat, np.empty_like(self.flat)]
        self.sizes[before:len(words)] = sizes
        self.starts[before:len(words)] = self.used + np.cumsum(sizes) - sizes
        self.flat[self.used:total] = np.fromiter(chain.from_iterable(found), self.dtype, total - self.used)
        self.used = total

    def __call__(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words of ``data`` in a row, and how many each word has."""
        if len(self.words) > self.limit:
            self.forget()
        code, first = distinct_slices(data, starts, stops)
        raw, words = data.tobytes(), self.words
        here = [raw[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
        self._learn(sorted(w for w in here if w not in words))
        word = np.fromiter(map(words.__getitem__, here), np.int64, len(here))[code]
        return gather(self.flat, self.starts, self.sizes, word), self.sizes[word]


@functools.cache
def random_odd(count: int, seed: int = 7) -> np.ndarray:
    """Fixed odd 64-bit multipliers for hashing."""
    return np.random.default_rng(seed).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Positions at which a run of equal neighbouring values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
