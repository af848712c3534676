"""Language of each word, and of each text, by a conditional random field.

Words are scored by the letters at their ends (affixes), the letter groups
inside them (n-grams) and as a whole (lexicon); learned transitions carry the
language from word to word, so texts that switch language are labelled word
by word.  A text's language is the one with most letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm import crf
from clientele.llm.common import chunks, fold, map_batches, random_odd, table, text_buffer

#: Documents of each language that the fit reads.
SAMPLE = 150
#: Words in one chain; longer lines go on in the next one.
CHAIN = 256
#: Bits of the hash table that holds the weights.
BITS = 15

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of lower-cased texts: first byte, size, and number of words in each chain and text."""
    inside = _LETTER[data]
    border = np.zeros(len(data) + 1, bool)
    border[ends] = True
    starts = np.flatnonzero(inside & (border[:-1] | np.r_[True, ~inside[:-1]][:len(data)]))
    stops = np.flatnonzero(inside & (border[1:] | np.r_[~inside[1:], True][:len(data)])) + 1
    text = np.searchsorted(starts, ends)
    border[:-1] |= data == 10
    line = np.unique(np.searchsorted(starts, np.flatnonzero(border)))
    size = np.diff(line)
    parts = -(-size // CHAIN)
    chains = np.full(parts.sum(), CHAIN)
    chains[np.cumsum(parts) - 1] = size - (parts - 1) * CHAIN
    return starts, stops - starts, chains, np.diff(text)


def features(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the weight table for each word in a row, and where each word's begin.

    Two slots stand for each letter: the group of three around it and the
    group of five; at the ends of a word these hold its borders.  One more
    stands for the whole word.
    """
    odd, shift = random_odd(64), np.uint64(64 - BITS)
    begin = np.cumsum(sizes) - sizes
    at = np.repeat(starts - begin, sizes) + np.arange(sizes.sum())
    place = at - np.repeat(starts, sizes)
    left = np.repeat(sizes, sizes) - 1 - place
    letter = data[at].astype(np.uint64)

    def near(step: int) -> np.ndarray:
        moved = np.roll(letter, -step)
        moved[(left < step) if step > 0 else (place < -step)] = 32
        return moved

    three = near(-1) << np.uint64(16) | letter << np.uint64(8) | near(1)
    five = three | near(-2) << np.uint64(24) | near(2) << np.uint64(32)
    whole = np.add.reduceat(letter * odd[place & 63], begin) if len(begin) else np.zeros(0, np.uint64)
    slots = np.empty(2 * len(at) + len(sizes), np.int32)
    first = 2 * begin + np.arange(len(sizes))
    slots[first] = (whole * odd[5]) >> shift
    rest = np.repeat(first - 2 * begin + 1, sizes) + 2 * np.arange(len(at))
    slots[rest] = (three * odd[6]) >> shift
    slots[rest + 1] = (five * odd[7]) >> shift
    return slots, first


def _word_scores(weights: np.ndarray, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[slots], first, axis=0)


class LanguageModel:
    """Weights of letter groups and words for each language, and transitions between languages."""

    def __init__(self, languages: list[str], weights: np.ndarray, transitions: np.ndarray) -> None:
        self.languages, self.weights, self.transitions = languages, weights, transitions

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of each language for each word, size of each word, and words of each text; lower-case texts."""
        data, ends = text_buffer(texts)
        starts, sizes, chains, count = words(data, ends)
        if not len(starts):
            return np.zeros((0, len(self.languages))), sizes, count
        found = _word_scores(self.weights, *features(data, starts, sizes))
        return crf.marginals(found, chains, self.transitions), sizes, count

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language with most letters in each text (-1: no word), and its share of them."""
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        chance, sizes, count = self.label(texts)
        text = np.repeat(np.arange(len(count)), count)
        total = np.stack([np.bincount(text, sizes * c, minlength=len(count)) for c in chance.T], 1)
        all_ = total.sum(1)
        return np.where(all_ > 0, total.argmax(1), -1), total.max(1) / np.maximum(all_, 1e-9)


def fit(docs: DataFrame, sample: int = SAMPLE, rounds: int = 25) -> LanguageModel:
    """Learns from up to ``sample`` documents of each language in ``lang``; held-out ids are never read.

    Lines of different documents are dealt into one chain after the other, so
    chains switch language as mixed texts do.  Where no document has a
    language, the model knows none and finds none.
    """
    known = docs.where((fold(F.col("doc_id")) != 0) & F.col("lang").isNotNull() & (F.col("text") != ""))
    names = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0)))
    picked = None
    for name in names:
        some = (known.where(F.col("lang") == name).select("doc_id", "lang")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        picked = some if picked is None else picked.union(some)
    rows = docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(picked), "doc_id").toArrow()
    data, ends = text_buffer(rows.column("text").combine_chunks())
    starts, sizes, chains, count = words(data, ends)
    label = np.repeat(pc.index_in(rows.column("lang"), pa.array(names)).to_numpy().astype(np.int64), count)
    # chains in random order, joined by fours
    order = np.random.default_rng(0).permutation(len(chains))
    begin = np.cumsum(chains) - chains
    at = np.concatenate([np.arange(begin[i], begin[i] + chains[i]) for i in order.tolist()])
    joined = np.add.reduceat(chains[order], np.arange(0, len(order), 4))
    slots, first = features(data, starts[at], sizes[at])
    size, width = np.diff(np.r_[first, len(slots)]), 1 << BITS

    def gradient(errors: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(slots, np.repeat(e, size), width) for e in errors.T], 1).astype(np.float32)

    weights, transitions = crf.fit(lambda w: _word_scores(w, slots, first), gradient,
                                   np.zeros((width, len(names)), np.float32), label[at], joined, rounds,
                                   rate=0.2, decay=1e-6)
    return LanguageModel(names, weights, transitions)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the language's share of the letters) beside their columns.

    Texts that are null or hold no letter are ``und`` with score 0.  Columns of
    these names that ``docs`` has already are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    own = "_lower"
    while own in docs.columns:
        own += "_"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, own):
            best, share = model.texts(batch.column(own))
            rest = batch.drop_columns([own])
            names = pa.array(model.languages, pa.string()).take(pa.array(best, mask=best < 0)).fill_null("und")
            yield pa.RecordBatch.from_arrays([*rest.columns, names, pa.array(np.where(best < 0, 0.0, share))],
                                             [*rest.schema.names, "lang_pred", "score"])

    # texts without any letter are blanked: bytes alone do not tell letters from signs beyond ASCII
    lower = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).otherwise("")
    return map_batches(docs.withColumn(own, lower), run, T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, with a mark on those held out from the fit."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")
