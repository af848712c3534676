"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits.

Two fingerprints that differ in ``max_bits`` bits differ in at most that many
of their eight bytes, so at least ``8 - max_bits`` bytes agree at the same
position.  The inverted index therefore lists each fingerprint under the
values it has at chosen byte positions.  Fingerprints that meet there are
tallied: those sharing enough positional bytes are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import chunks, components, map_batches, run_starts, stored, table, whole_groups

SEED = 42

#: Fingerprints of an index entry that are compared with each other; larger entries are split first.
SPLIT = 1024


def _fingerprint(text: bytes, words: int) -> int:
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = (map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words
                else [b" ".join(tokens)])
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):  # blocks bound the memory of very long texts
        bits = np.unpackbits(hashes[a:a + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and its 64-bit SimHash as a signed long ``fp``.

    Words are runs of anything but ASCII white space with A-Z lower-cased.
    Texts shorter than a shingle hash as one; texts without words get 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            fps = np.array([_fingerprint(t or b"", words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")), run, "doc_id long, fp long")


def _index_keys(max_bits: int) -> list[list[int]]:
    """Sets of byte positions such that any ``max_bits`` spoiled bytes leave one set whole.

    The eight bytes are cut into ``max_bits + 2`` parts and two of them make a
    key, which keeps keys selective however many fingerprints there are.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be between 0 and 6")
    parts = [part.tolist() for part in np.array_split(np.arange(8), max_bits + 2)]
    return [a + b for a, b in combinations(parts, 2)]


def close_pairs(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``max_bits`` differing bits.

    Within an index entry a fingerprint that is close to many others yields
    one link for each step of a spanning forest, not one for each pair.
    """
    keys = _index_keys(max_bits)
    masks = [sum(0xFF << 8 * i for i in key) for key in keys]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    indexed = fps.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("entry"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "entry"):
            entry = group.column("entry").to_numpy()
            fp = group.column("fp").to_numpy().view(np.uint64)
            starts = run_starts(entry)
            sizes = np.diff(np.r_[starts, len(entry)])
            for a, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                links = _entry_links(fp[a:a + n], max_bits)
                if len(links[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], ["a", "b"])

    return map_batches(indexed.repartition("entry").sortWithinPartitions("entry"), run, "a long, b long").distinct()


def _entry_links(fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints of one index entry, however many it has.

    A large entry is indexed again by the bits in which its fingerprints
    still differ: of ``max_bits + 2`` parts of these, a close pair shares two.
    Entries thus shrink until they are small, and their links are reduced to
    one for each fingerprint joined.
    """
    spread = int(np.bitwise_or.reduce(fp ^ fp[0]))
    free = [b for b in range(64) if spread >> b & 1]
    if len(fp) <= SPLIT or len(free) < max_bits + 2:
        return _forest(fp, max_bits)
    left, right = [], []
    for parts in combinations(np.array_split(free, max_bits + 2), 2):
        shared = fp & np.uint64(sum(1 << int(b) for b in np.concatenate(parts)))
        order = np.argsort(shared, kind="stable")
        starts = run_starts(shared[order])
        sizes = np.diff(np.r_[starts, len(fp)])
        for a, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            found = _entry_links(fp[order[a:a + n]], max_bits)
            left.append(found[0])
            right.append(found[1])
    return _spanning(np.concatenate([fp[:0], *left]), np.concatenate([fp[:0], *right]))


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few of the links as join the same fingerprints."""
    ids, ends = np.unique(np.r_[left, right], return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root, kept, todo = np.arange(len(ids)), [], np.arange(len(left))
    while len(todo):
        high, low = np.maximum(root[a[todo]], root[b[todo]]), np.minimum(root[a[todo]], root[b[todo]])
        joined, first = np.unique(high, return_index=True)  # each group joins one with a smaller root
        root[joined] = low[first]
        kept.append(todo[first])
        while (root != root[root]).any():
            root = root[root]
        todo = todo[root[a[todo]] != root[b[todo]]]
    picked = np.concatenate([todo[:0], *kept])
    return left[picked], right[picked]


def _forest(fp: np.ndarray, max_bits: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of one index entry that join all close ones."""
    todo, left, right = np.arange(len(fp)), [], []
    while len(todo):  # breadth first, a block of reached fingerprints against all not yet reached
        front, todo = todo[:1], todo[1:]
        while len(front) and len(todo):
            differ = fp[front[:block], None] ^ fp[None, todo]
            same_bytes = (differ[..., None].view(np.uint8) == 0).sum(-1)
            close = same_bytes >= 8 - max_bits
            close[close] = np.bitwise_count(differ[close]) <= max_bits
            hit = close.any(0)
            left.append(fp[front[:block]][close.argmax(0)[hit]])
            right.append(fp[todo[hit]])
            front, todo = np.r_[front[block:], todo[hit]], todo[~hit]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the smallest id reachable over close fingerprints.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts share fingerprint 0.  Rows with one id are one document
    with several fingerprints.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    pairs = close_pairs(distinct.select("fp"), max_bits)
    a, b = distinct.toDF("a", "first_a"), distinct.toDF("b", "first_b")
    links = pairs.join(a, "a").join(b, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    roots = components(links)
    classes = distinct.join(roots, F.col("first_id") == F.col("id"), "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicates(table(spark, tables_dir, "documents"), words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each near-duplicate group.

    Rows without an id cannot be named in a group and stay.
    """
    found = near_duplicates(docs.where("doc_id IS NOT NULL"), words, max_bits)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
