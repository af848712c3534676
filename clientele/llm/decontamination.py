"""Benchmark items found in documents, also with other numbers, names or units.

Texts become templates: numbers and units give way to placeholders.  Windows
of five template words are looked up in a hash table of the benchmark's
windows.  Only the item tells which of its words are names: its windows
are kept as they are, and also with the names left open for other names.
Where a document holds most windows of an item, the values behind the
placeholders are compared: a re-parameterised question swaps each value for
one other, everywhere it stands.  A document may hold several variants of an
item; one that agrees in itself is enough.

An item with too few plain words says little without its values, so these must
then be the same.  One shorter than a window could stand anywhere by chance;
it is found only where it is the whole text.
"""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm.common import WordIds, chunks, map_batches, random_odd, run_starts, stored, table, text_buffer

WINDOW = 5
#: Share of an item's windows, and of its placeholders, that must agree.
LEAST = 0.8
#: Bytes of benchmark text that are looked up together; more of it is taken in further blocks.
BLOCK_BYTES = 8 << 20

UNITS = frozenset("""
    mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms pound pounds ounce
    ounces ton tons l ml litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours
    day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees
    """.split())
NUMBER, NAME, UNIT = 4, 8, 12  # placeholders, names in items only; ids of plain words are hashes above these
# Numbers written as words, with their values; "one" is mostly no number.
NUMBER_WORDS = dict(zip("""two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand""".split(),
    [*range(2, 20), *range(20, 101, 10), 1000]))
_MEASURE = re.compile(r"([+-]?[\d.,]*\d)([a-z]+)")
_OWNED = re.compile(r"['\u2019]s$")
_NUMBER = re.compile(r"[+-]?[\d.,]*\d[\d.,]*(st|nd|rd|th|%)?")
_FOUND = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("share", T.DoubleType())]))


def _value(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 3 << 2


def _word(word: str) -> list[int]:
    """Template id and value of a word; the two lowest bits say whether it is capitalised and ends a sentence.

    A name has one value with and without its genitive, a number in digits and
    in letters.  A number with a unit attached is two words.
    """
    core = word.strip("\"'()[]{}<>.,;:!?*|$%&#").lower() or word.strip("\"'()[]{}<>.,;:!?*|")
    if not core:
        return []
    ends = (word[-1] in ".!?:") << 1
    measure = _MEASURE.fullmatch(core)
    if measure and measure[2] in UNITS:
        return [NUMBER, _value(measure[1]), UNIT | ends, _value(measure[2])]
    core = str(NUMBER_WORDS.get(core, core))
    kind = NUMBER if _NUMBER.fullmatch(core) else UNIT if core in UNITS else max(_value(core), 16)
    letters = word.lstrip("\"'([{<*|")
    return [kind | (letters[:1].isupper() and letters[1:2].islower()) | ends, _value(_OWNED.sub("", core))]


@functools.cache
def _words() -> WordIds:
    return WordIds(lambda words: map(_word, words), np.int64)


def templates(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Template ids and values of all words in a row, whether each is capitalised and opens a sentence or line,
    and where each text starts."""
    data, ends = text_buffer(texts)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    starts = np.flatnonzero(~blank & (border[:-1] | np.r_[True, blank[:-1]][:len(data)]))
    stops = np.flatnonzero(~blank & (border[1:] | np.r_[blank[1:], True][:len(data)])) + 1
    ids, sizes = _words()(data, starts, stops)
    ids, ends_ = ids.reshape(-1, 2), np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, ends)] // 2
    kind, flags = ids[:, 0] & ~np.int64(3), ids[:, 0] & 3
    opens = np.r_[True, (flags[:-1] & 2) > 0][:len(flags)]
    opens[ends_[:-1][np.diff(ends_) > 0]] = True
    lines = np.searchsorted(np.flatnonzero(data == 10), np.repeat(starts, sizes // 2))
    opens[1:] |= lines[1:] != lines[:-1]
    return kind, ids[:, 1], flags & 1 > 0, opens, ends_


def _windows(ids: np.ndarray, size: int, at: np.ndarray | slice, names: int = 0) -> np.ndarray:
    """Hashes of the windows that start at ``at``; the bits of ``names`` say which of their words are left open."""
    total = np.zeros(len(ids[at]), np.uint64)
    for i, factor in enumerate(random_odd(WINDOW)[:size]):
        total += np.array([NAME], np.uint64) * factor if names >> i & 1 else ids[i:][at].astype(np.uint64) * factor
        total ^= total >> np.uint64(32)
    return total


class Benchmark:
    """Template windows of a block of benchmark items, by hash."""

    def __init__(self, item_ids: list[int], texts: pa.Array) -> None:
        ids, self.values, capital, opens, self.starts = templates(texts)
        words = np.diff(self.starts)
        self.item_ids = item_ids
        self.size = np.minimum(words, WINDOW)
        self.count = np.where(words > 0, words - self.size + 1, 0)
        item = np.repeat(np.arange(len(words)), words)
        # a capital inside a sentence marks a name, which then is one at the start of the item's sentences too
        capital &= ids > UNIT
        own = self.values.astype(np.uint64) * random_odd(1)[0] + item.astype(np.uint64)
        name = capital & np.isin(own, own[capital & ~opens])
        self.ids = np.where(name, NAME, ids)
        self.verbatim = np.bincount(item[self.ids > UNIT], minlength=len(words)) < WINDOW
        self.tables = {}
        for size in np.unique(self.size[words > 0]).tolist():
            at = np.flatnonzero((self.size[item] == size) & (np.arange(len(ids)) + size <= self.starts[item + 1]))
            open_ = sum(name[at + i].astype(np.int64) << i for i in range(size))
            for names in {0, *np.unique(open_).tolist()}:
                places = at[open_ == names] if names else at
                key = _windows(ids, size, places, names)
                order = np.argsort(key, kind="stable")
                # most windows of a text are in no item: their leading bits tell, without a search
                bits = len(key).bit_length() + 3
                leading = np.zeros(1 << bits, bool)
                leading[key >> np.uint64(64 - bits)] = True
                self.tables[size, names] = key[order], places[order], leading, np.uint64(64 - bits)
        self.item = item

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Items that each text holds, with the share of their windows."""
        ids, values, capital, _, starts = templates(texts)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        capitals = np.r_[0, np.cumsum(capital)][starts]
        # a text all in small or all in large letters does not show its names
        hidden = np.repeat(capitals[1:] == capitals[:-1], np.diff(starts))
        hits, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for (size, names), (keys, at, leading, shift) in self.tables.items():
            windows = max(0, len(ids) - size + 1)
            start: np.ndarray | slice = slice(windows)
            if names:
                which = [i for i in range(size) if names >> i & 1]
                start = np.logical_and.reduce([capital[i:i + windows] for i in which])
                if 2 * len(which) < size:  # with more words open, any text would fit
                    start |= hidden[:windows]
                start = np.flatnonzero(start)
            here = _windows(ids, size, start, names) if windows else np.zeros(0, np.uint64)
            hit = np.flatnonzero(leading[here >> shift])
            here, hit = here[hit], start[hit] if names else hit
            first = np.searchsorted(keys, here, "left")
            count = np.searchsorted(keys, here, "right") - first
            text = np.searchsorted(starts, hit, "right")
            count[hit + size > starts[text]] = 0  # runs into the next text
            if size < WINDOW:
                count[starts[text] - starts[text - 1] != size] = 0  # not the whole text
            places.append(at[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())])
            hits.append(np.repeat(hit, count))
        hit, place = np.concatenate(hits), np.concatenate(places)
        text, item = np.searchsorted(starts, hit, "right") - 1, self.item[place]
        order = np.lexsort((place, item, text))
        hit, text, place, item = hit[order], text[order], place[order], item[order]
        heads = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (item[1:] != item[:-1])][:len(text)])
        for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(text)]):
            share = len(np.unique(place[a:b])) / self.count[item[a]]
            if share >= LEAST and any(self._consistent(p, h, values, item[a]) for p, h in
                                      self._occurrences(place[a:b], hit[a:b], self.count[item[a]])):
                found[text[a]].append({"item_id": self.item_ids[item[a]], "share": float(share)})
        return found

    @staticmethod
    def _occurrences(places: np.ndarray, hits: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The hits of the whole text, then those of each stretch that holds enough windows by itself.

        A text may hold several variants of an item, each with its own values.  Hits of one variant lie equally far
        from their places in the item, but for a few words put in or left out.
        """
        yield places, hits
        offset = hits - places
        order = np.argsort(offset, kind="stable")
        places, hits, offset = places[order], hits[order], offset[order]
        firsts = run_starts(offset)
        for slack in {0, int(count * (1 - LEAST))}:
            for a, b in zip(firsts.tolist(), np.searchsorted(offset, offset[firsts] + slack, "right").tolist()):
                if b - a >= LEAST * count and len(np.unique(places[a:b])) >= LEAST * count:
                    yield places[a:b], hits[a:b]

    def _consistent(self, places: np.ndarray, hits: np.ndarray, values: np.ndarray, item: int) -> bool:
        """Whether each value of the item stands for one value of the text, but for a few places."""
        pairs = defaultdict(Counter)
        for place, hit in {(p + i, h + i) for p, h in zip(places.tolist(), hits.tolist()) for i in range(self.size[item])}:
            if self.ids[place] <= UNIT:
                pairs[self.values[place]][values[hit]] += 1
        total = sum(sum(c.values()) for c in pairs.values())
        if self.verbatim[item]:
            return sum(c[value] for value, c in pairs.items()) >= LEAST * total
        return sum(max(c.values()) for c in pairs.values()) >= LEAST * total


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    ids, texts, size = [], [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield Benchmark(ids, pa.array(texts))
            ids, texts, size = [], [], 0
    if ids:
        yield Benchmark(ids, pa.array(texts))


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks`` beside their columns, in place of any before: the items of ``benchmark`` that each text holds.

    An item counts as held where the text has at least ``LEAST`` of its
    template windows.  Null and empty texts hold nothing, null and empty items
    are held by nothing.  The benchmark is sent to the executors in blocks of
    bounded size, and each document meets one block after the other.
    """
    sc = docs.sparkSession.sparkContext
    marked, before = docs.withColumn("leaks", F.lit(None).cast(_FOUND)), None
    for block in map(sc.broadcast, _blocks(benchmark)):
        if before is not None:
            marked = stored(marked, "leaks")  # done with the block before, so executors hold one at a time
            before.unpersist()
        before = block

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in chunks(batches, "text"):
                found = block.value.search(batch.column("text"))
                leaks = batch.column("leaks").to_pylist()
                both = pa.array([(b or []) + f for b, f in zip(leaks, found)], batch.schema.field("leaks").type)
                yield batch.set_column(batch.schema.get_field_index("leaks"), "leaks", both)
            _words().forget()

        marked = map_batches(marked, run, marked.schema)
    return marked


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item that stands in a document, with the share of its windows found there."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, as they came."""
    texts = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return mark_leaks(texts, benchmark).where(F.coalesce(F.size("leaks"), F.lit(0)) <= 0).select("row.*")
