"""How the sources of a language differ in the words they use.

For every source of a language the audit tells how far its word shares lie
from those of each other source, and which words it uses more than the
language as a whole does.  Words that occur equally often in the source and in
the language have the same value, so the work is done on cells: words are
grouped by their counts, each cell is valued once, cells are ranked by how
many words they hold, and only the cells that reach the report are turned back
into words.

A word's share is ``p = 1 + floor(10**9 * (count + 1) / (N + V))`` with ``V``
words in the language and ``N`` occurrences of them in the source (or in the
language, for ``q``); the difference is ``floor((p - q)**2 / q)``.  All
arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.llm.common import (byte_runs, chunks, map_batches, run_starts, slice_hashes, stored,
                                  table, text_buffer, whole_groups)

#: Documents of a language that must hold a word for it to count.
LEAST_DOCS = 3
#: Words listed for each source.
BEST = 200
#: Counts that a task adds up before it sends them on.
HELD = 1 << 20

COUNTS = "key long, place int, term string, n long, docs long"
WORDS = "lang int, term string, n long, counts array<struct<place: int, n: long>>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.zeros(256, bool)
_INSIDE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Sources:
    """All pairs of language and source in order; the place of a pair stands for it in the counts.

    The report has a row for every two sources of a language, so this list is
    never longer than the report.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.pairs = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
        self.place = {pair: i for i, pair in enumerate(self.pairs)}
        self.langs = sorted({lang for lang, _ in self.pairs})
        self.lang = np.array([self.langs.index(lang) for lang, _ in self.pairs], np.int64)

    def places(self, batch: pa.RecordBatch) -> np.ndarray:
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        width = max(1, len(source.dictionary))
        pair, row = np.unique(lang.indices.to_numpy().astype(np.int64) * width + source.indices.to_numpy(),
                              return_inverse=True)
        langs, sources = lang.dictionary.to_pylist(), source.dictionary.to_pylist()
        return np.array([self.place[langs[p // width], sources[p % width]] for p in pair.tolist()], np.int64)[row]


def _added(tables: Iterable[pa.Table]) -> pa.Table:
    """One row for each word and source, with the sums of the counts."""
    summed = pa.concat_tables(tables).group_by(["key", "place", "term"], use_threads=False).aggregate(
        [("n", "sum"), ("docs", "sum")])
    return summed.select(["key", "place", "term", "n_sum", "docs_sum"]).rename_columns(
        ["key", "place", "term", "n", "docs"])


def _together(tables: Iterable[pa.Table], rows: int) -> Iterator[list[pa.Table]]:
    """Lists of tables with about ``rows`` rows each."""
    held: list[pa.Table] = []
    for one in tables:
        held.append(one)
        if sum(t.num_rows for t in held) >= rows:
            yield held
            held = []
    if held:
        yield held


def _text_counts(batch: pa.RecordBatch, sources: Sources) -> pa.Table:
    data, ends = text_buffer(batch.column("text"))
    data = _LOWER[data]
    starts, stops = byte_runs(data, ends, _INSIDE[data])
    code, distinct = pd.factorize(slice_hashes(data, starts, stops))
    first = np.flatnonzero(np.diff(np.maximum.accumulate(np.r_[-1, code])))
    # words are sorted by document, then counted by source
    in_doc = np.sort(code * batch.num_rows + np.searchsorted(ends, starts, "right") - 1)
    at = run_starts(in_doc)
    word, doc = np.divmod(in_doc[at], batch.num_rows)
    key = word * len(sources.pairs) + sources.places(batch)[doc]
    order = np.argsort(key, kind="stable")
    times, key = np.diff(np.r_[at, len(in_doc)])[order], key[order]
    at = run_starts(key)
    word, place = np.divmod(key[at], len(sources.pairs))
    starts, stops = starts[first], stops[first]
    offsets = np.r_[0, np.cumsum(stops - starts)]
    letters = data[np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])]
    terms = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                            pa.py_buffer(letters)])
    return pa.table({"key": distinct.view(np.int64)[word], "place": place.astype(np.int32),
                     "term": terms.take(pa.array(word)), "n": np.add.reduceat(times, at) if len(at) else times,
                     "docs": np.diff(np.r_[at, len(key)])})


def count_words(docs: DataFrame, sources: Sources) -> DataFrame:
    """Occurrences of each word, and documents that hold it, by source; ``key`` is the word's hash.

    Words are the longest runs of letters A-Z and characters beyond ASCII; only A-Z are lower-cased.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _together((_text_counts(batch, sources) for batch in chunks(batches, "text")), HELD):
            yield from _added(held).to_batches()

    return map_batches(docs.where("text <> ''").select("lang", "source", "text"), run, COUNTS)


def common_words(counts: DataFrame, sources: Sources, least_docs: int) -> DataFrame:
    """Words in at least ``least_docs`` documents of a language, each with its count in every source that has it.

    Tasks read the counts in order of the words' hashes, so they hold few words at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _together(whole_groups(batches, "key"), HELD // 8):
            rows = _added(held)
            term = rows.column("term").combine_chunks().dictionary_encode()
            place = rows.column("place").to_numpy().astype(np.int64)
            key = term.indices.to_numpy().astype(np.int64) * len(sources.langs) + sources.lang[place]
            order = np.argsort(key * len(sources.pairs) + place)
            key, place = key[order], place[order]
            n, docs = (rows.column(c).to_numpy()[order] for c in ("n", "docs"))
            at = run_starts(key)
            size = np.diff(np.r_[at, len(key)])
            kept = np.add.reduceat(docs, at) >= least_docs
            entry = np.repeat(kept, size)
            word, lang = np.divmod(key[at[kept]], len(sources.langs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.int32()), term.dictionary.take(pa.array(word)), pa.array(np.add.reduceat(n, at)[kept]),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size[kept])], pa.int32()), pa.StructArray.from_arrays(
                     [pa.array(place[entry], pa.int32()), pa.array(n[entry])], ["place", "n"]))],
                ["lang", "term", "n", "counts"])

    return map_batches(counts.repartition("key").sortWithinPartitions("key"), run, WORDS)


def share(count: Column, total: Column, words: Column) -> Column:
    """Parts in 10**9 that a word has of all occurrences, each word counted once more; at least 1."""
    return F.call_function("div", (count + 1).cast("decimal(19,0)") * 1_000_000_000, total + words) + 1


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays, in three steps that stay within 64 bits."""
    parts, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        parts, rest = parts * 1000 + rest // totals, rest % totals
    return parts + 1


def _source_pairs(words: DataFrame, sources: Sources, totals: np.ndarray) -> DataFrame:
    """Difference of every source from each other source of its language, summed over all words.

    ``totals`` holds each source's occurrences and its language's words
    together.  Words with the same count in every source are one cell.
    """
    cells = words.groupBy("lang", "counts").agg(F.count("*").alias("n"))
    # every language has a cell, so languages without words list their sources too
    langs = words.sparkSession.range(len(sources.langs)).select(
        F.col("id").cast("int"), F.array().cast(words.schema["counts"].dataType), F.lit(0).cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for lang in np.unique(batch.column("lang").to_numpy()).tolist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                own = np.flatnonzero(sources.lang == lang)  # the places of a language lie side by side
                lists = rows.column("counts")
                entries, times = lists.flatten(), rows.column("n").to_numpy()
                counts = np.zeros((len(own), len(lists)), np.int64)
                word = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                counts[entries.field("place").to_numpy() - own[0], word] = entries.field("n").to_numpy()
                shares = _shares(counts, np.maximum(totals[own], 1)[:, None])
                found = sums.setdefault(lang, np.zeros((len(own), len(own)), np.int64))
                for sum_, p in zip(found, shares):
                    sum_ += ((p - shares) ** 2 // shares) @ times
        for lang, found in sums.items():
            first = int(np.searchsorted(sources.lang, lang))
            a, b = np.nonzero(~np.eye(len(found), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array(first + a, pa.int32()), pa.array(first + b, pa.int32()),
                                              pa.array(found[a, b])], ["place", "other", "value"])

    found = map_batches(cells.union(langs), run, "place int, other int, value long")
    return found.groupBy("place", "other").agg(F.sum("value").alias("value"))


def _best_words(words: DataFrame, totals: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` words of each source that stand out most from the language."""
    flat = words.select("term", "n", F.inline("counts").alias("place", "own"))
    p, q = share(F.col("own"), F.col("total"), F.col("words")), share(F.col("n"), F.col("all"), F.col("words"))
    cells = (flat.groupBy("place", "own", "n").agg(F.count("*").alias("held")).join(totals, "place")
             .withColumn("p", p).withColumn("q", q).where("p > q")
             .select("place", "own", "n", "held", F.expr("(p - q) * (p - q) div q").alias("value")))
    cells = stored(cells, "count-cells")
    # equal values are one step of the ranking; a step counts while fewer words than the limit stand before it
    falling = Window.partitionBy("place").orderBy(F.desc("value"))
    steps = (cells.groupBy("place", "value").agg(F.sum("held").alias("held"))
             .withColumn("step", F.row_number().over(falling)).where(F.col("step") <= limit)
             .withColumn("before", F.sum("held").over(falling) - F.col("held")).where(F.col("before") < limit))
    chosen = cells.drop("held").join(steps.select("place", "value"), ["place", "value"])
    # Spark compares strings by their UTF-8 bytes
    ranked = Window.partitionBy("place").orderBy(F.desc("value"), "item")
    return (flat.join(chosen, ["place", "own", "n"]).select("place", F.col("term").alias("item"), "value")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= limit))


def audit(docs: DataFrame, least_docs: int = LEAST_DOCS, limit: int = BEST) -> DataFrame:
    """Differences between the sources of each language in ``docs`` (``text``, ``lang``, ``source``).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, largest value first, then ``item`` in UTF-8 order).  In part
    ``pair`` an item is another source of the language; in part ``term`` it is
    a word that the source uses more than the language does, up to ``limit``
    of them.  Words in fewer than ``least_docs`` documents of their language
    do not count.  Null texts, languages and sources count as empty.  Each row
    of ``docs`` is a document, also where rows repeat.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources = Sources(docs)
    words = stored(common_words(count_words(docs, sources), sources, least_docs), "words")
    total = np.zeros(len(sources.pairs), np.int64)
    for place, n in words.select(F.inline("counts")).groupBy("place").agg(F.sum("n")).collect():  # a row for each source
        total[place] = n
    kept = np.zeros(len(sources.langs), np.int64)
    for lang, n in words.groupBy("lang").count().collect():
        kept[lang] = n
    everywhere = np.zeros(len(kept), np.int64)
    np.add.at(everywhere, sources.lang, total)
    names = spark.createDataFrame(
        [(i, lang, source, *map(int, (total[i], everywhere[k], kept[k])))
         for i, ((lang, source), k) in enumerate(zip(sources.pairs, sources.lang))],
        "place int, lang string, source string, total long, all long, words long")
    order = Window.partitionBy("place").orderBy(F.desc("value"), "item")
    pairs = (_source_pairs(words, sources, total + kept[sources.lang])
             .join(names.select(F.col("place").alias("other"), F.col("source").alias("item")), "other")
             .withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")))
    best = _best_words(words, names.drop("lang", "source"), limit).withColumn("part", F.lit("term"))
    return (pairs.drop("other").unionByName(best).join(names.select("place", "lang", "source"), "place")
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the documents differ, language by language."""
    return audit(table(spark, tables_dir, "documents"))
