"""Ranked lexical search: the best documents for each item of a query set, over all documents.

Documents are cut down to the terms that the items hold.  Each task lays its
share of these vectors out as a frequent-pattern tree: terms stand in order of
document frequency, so documents with the same common terms share a path.  A
node knows the largest count of each term and the smallest length factor below
it, which bounds every score in its subtree.  The search for an item goes down
the most promising branch first and leaves out branches whose bound cannot
reach the best documents found so far, so its result is exact.

Scores are integers.  With ``N`` documents that hold a term, ``L`` terms in
all of them and ``n`` in one, a document's length factor is ``m = 25 + 75*n*N
div L``; a term in ``df`` documents weighs ``w = floor(1000 * ln((2N + 2) /
(2df + 1)))`` and adds ``w * (10**9 * tf div (1000 * tf + 8 * m))``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from clientele.llm.common import (byte_runs, chunks, gather, map_batches, run_starts, slice_hashes, stored, table,
                                   text_buffer)

#: Text of the items that one pass over the documents looks for; larger query sets take several passes.
BLOCK_BYTES = 1 << 19
#: Documents in one tree, and below which a branch is not split further.
TREE_DOCS, LEAF_DOCS = 1 << 13, 64
#: Documents listed for each item.
BEST = 10

VECTORS = "doc_id long, length long, terms array<int>, counts array<int>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of all texts in a row, and where each text starts (one more entry at the end).

    Terms are the longest runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.
    """
    data, ends = text_buffer(texts)
    data = _LOWER[data]
    starts, stops = byte_runs(data, ends, _INSIDE[data])
    return slice_hashes(data, starts, stops), np.searchsorted(starts, ends)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = run_starts(keys)
    return keys[first], np.diff(np.r_[first, len(keys)])


def restrict(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length of each document and its counts of the terms in ``vocabulary`` (sorted hashes)."""
    size = max(1, len(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 16, bool)  # most other terms fall out here, by the first bits of their hash
        known[vocabulary >> np.uint64(48)] = True
        for batch in chunks(batches, "text"):
            terms, starts = text_terms(batch.column("text"))
            maybe = np.flatnonzero(known[terms >> np.uint64(48)])
            at = np.minimum(np.searchsorted(vocabulary, terms[maybe]), size - 1)
            found = vocabulary[at] == terms[maybe] if len(maybe) else np.zeros(0, bool)
            doc = np.searchsorted(starts, maybe[found], "right") - 1
            keys, counts = _counted(doc * size + at[found])
            offsets = pa.array(np.searchsorted(keys, np.arange(len(starts)) * size), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(starts), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys % size, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                ["doc_id", "length", "terms", "counts"])

    return map_batches(docs.select("doc_id", "text"), run, VECTORS)


def gain(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each point of its weight; grows with the count, falls with the factor."""
    return 1_000_000_000 * counts // np.maximum(1000 * counts + 8 * factors, 1)


class TermTree:
    """Frequent-pattern tree over term vectors whose terms are numbered by falling document frequency.

    The vectors are sorted, so the documents below a node lie side by side.  A
    chain of nodes without a branch is one node, and so are neighbouring
    branches with few documents.
    """

    def __init__(self, doc_ids: np.ndarray, factors: np.ndarray, starts: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, vocabulary: int) -> None:
        raw, at = terms.astype(">u4").tobytes(), (4 * starts).tolist()
        paths = [raw[a:b] for a, b in zip(at, at[1:])]  # big-endian bytes sort as the lists of numbers do
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.paths = [paths[i] for i in order]
        self.doc_ids, sizes = doc_ids[order], np.diff(starts)
        picked = gather(np.arange(len(terms)), starts, sizes, np.array(order))
        self.terms, counts = terms[picked], counts[picked].astype(np.int64)
        self.starts, factors = np.r_[0, np.cumsum(sizes[order])], factors[order]
        self.gains = gain(counts, np.repeat(factors, sizes[order]))
        self.spans, self.children = self._branches()
        most, least = np.zeros((len(self.spans), vocabulary), np.int32), np.empty(len(self.spans), np.int64)
        for node in range(len(self.spans) - 1, -1, -1):  # children come after their parent
            a, b = self.spans[node]
            least[node] = factors[a:b].min()
            if self.children[node]:
                most[node] = most[self.children[node]].max(0)
            else:
                part = slice(self.starts[a], self.starts[b])
                np.maximum.at(most[node], self.terms[part], counts[part].astype(np.int32))
        #: The largest gain that any document below a node can have from each term.
        self.bounds = np.stack([gain(m.astype(np.int64), f) for m, f in zip(most, least)]).astype(np.int32)

    def _branches(self) -> tuple[list[tuple[int, int]], list[list[int]]]:
        spans, children, todo = [], [], [(0, len(self.paths), 0, None)]
        while todo:
            a, b, depth, siblings = todo.pop()
            if siblings is not None:
                siblings.append(len(spans))
            spans.append((a, b))
            children.append([])
            first, last = self.paths[a], self.paths[b - 1]
            if b - a <= LEAF_DOCS or first == last:
                continue
            while first[depth:depth + 4] == last[depth:depth + 4]:
                depth += 4
            heads = [p[depth:depth + 4] for p in self.paths[a:b]]
            cuts = [a + i for i in range(1, b - a) if heads[i] != heads[i - 1]] + [b]
            for end, after in zip(cuts, [*cuts[1:], None]):
                if after is None or after - a > LEAF_DOCS:
                    todo.append((a, end, depth, children[-1]))
                    a = end
        return spans, children

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], limit: int) -> None:
        """Adds to the heap ``best`` of (score, -doc_id) what belongs to the ``limit`` best documents."""
        bounds = (self.bounds[:, terms].astype(np.int64) @ weights).tolist()
        weight = np.zeros(self.bounds.shape[1], np.int64)
        weight[terms] = weights
        todo = [0]
        while todo:
            node = todo.pop()
            least = best[0][0] if len(best) == limit else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)  # the most promising is taken next
                continue
            a, b = self.spans[node]
            at = self.starts[a:b + 1]
            sums = np.r_[0, np.cumsum(weight[self.terms[at[0]:at[-1]]] * self.gains[at[0]:at[-1]])]
            scores = np.diff(sums[at - at[0]])
            good = np.flatnonzero(scores >= least)
            good = good[np.lexsort((self.doc_ids[a + good], -scores[good]))][:limit]
            for score, doc_id in zip(scores[good].tolist(), self.doc_ids[a + good].tolist()):
                if len(best) < limit:
                    heapq.heappush(best, (score, -doc_id))
                else:
                    heapq.heappushpop(best, (score, -doc_id))


def _search_block(docs: DataFrame, items: pa.Table, limit: int) -> DataFrame:
    """The best documents for each row of ``items``, which fit in memory."""
    hashes, starts = text_terms(items.column("text").combine_chunks())
    vocabulary = np.unique(hashes)
    vectors = stored(restrict(docs, vocabulary), "term-vectors")
    sizes = vectors.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    with_terms, all_terms = sizes
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row for each term
    df = np.zeros(len(vocabulary), np.int64)
    df[found.column("term").to_numpy()] = found.column("count").to_numpy()
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(vocabulary))
    queries = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        terms, times = _counted(np.searchsorted(vocabulary, hashes[a:b]))
        weight = [math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in df[terms].tolist()]
        queries.append((rank[terms], times * np.array(weight, np.int64)))
    ids = items.column("item_id").combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for rows in _tables(batches, TREE_DOCS):
            lists, counts = rows.column("terms").combine_chunks(), rows.column("counts").combine_chunks()
            size = lists.value_lengths().to_numpy()
            terms = rank[lists.flatten().to_numpy()]
            order = np.argsort(np.repeat(np.arange(len(size)), size) * len(rank) + terms)
            factors = 25 + 75 * rows.column("length").to_numpy() * with_terms // all_terms
            tree = TermTree(rows.column("doc_id").to_numpy(), factors, np.r_[0, np.cumsum(size)], terms[order],
                            counts.flatten().to_numpy()[order], len(rank))
            for (terms, weights), found in zip(queries, best):
                tree.search(terms, weights, found, limit)
        hits = [(i, -doc_id, score) for i, found in enumerate(best) for score, doc_id in found]
        item, doc_id, score = (np.array(x, np.int64) for x in zip(*hits)) if hits else [np.zeros(0, np.int64)] * 3
        yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(item)), pa.array(doc_id), pa.array(score)],
                                         ["item", "item_id", "doc_id", "score"])

    schema = (T.StructType().add("item", "long").add("item_id", from_arrow_type(ids.type))
              .add("doc_id", "long").add("score", "long"))
    hits = map_batches(vectors.where("doc_id IS NOT NULL AND size(terms) > 0"), run, schema)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("item_id", "rank", "doc_id", "score"))


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of at least ``rows`` rows, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def search(docs: DataFrame, items: DataFrame, limit: int = BEST) -> DataFrame:
    """The ``limit`` best documents of ``docs`` (``doc_id``, ``text``) for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, best
    first and equal scores by ascending ``doc_id``; documents without any term
    of an item are not listed.  Null texts have no terms.  Equal rows of
    ``items`` count once; rows that share an id but not a text are ranked
    apart.  Every row of ``docs`` counts as a document; those without an id
    count in the statistics but are not listed.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        hits = _search_block(docs, part, limit)
        found = hits if found is None else found.union(hits)
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
