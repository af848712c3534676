"""Document quality from line labels: a conditional random field over the lines of a text.

Each line is good or bad given its own make-up and that of its neighbours,
and learned transitions carry the verdict from line to line.  The mean chance
of a good line, weighted by the length of the lines, is the document's mark; a
logistic curve learned from labelled documents turns it into a quality score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.llm import crf
from clientele.llm.common import chunks, distinct_slices, fold, map_batches, table, text_buffer

#: Labelled documents of each class that the fit reads.
SAMPLE = 1500
#: Documents scoring below this are rejected.
KEEP = 0.3
#: Lines longer than this many bytes are judged in parts of that length.
LINE = 400

_CLASSES = np.zeros(256, np.int64)  # of bytes: 0 other symbols, then as numbered here
for number, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t\r\n", b".,;:'\"-()?", range(128, 256)), 1):
    _CLASSES[list(members)] = number
_COUNT = 7


def line_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, length of each line in bytes, and number of lines of each text."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.union1d(ends[:-1][np.diff(ends) > 0], breaks[~np.isin(breaks, ends)])
    sizes = np.diff(np.r_[starts, len(data)])
    extra = (sizes - 1) // LINE
    starts = np.repeat(starts, extra + 1) + LINE * (np.arange(len(sizes) + extra.sum())
                                                     - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1))
    sizes = np.diff(np.r_[starts, len(data)])
    lines = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        return np.zeros((0, 3 * (_COUNT + 5) + 1)), sizes, lines
    kind = _CLASSES[data]
    share = np.stack([np.add.reduceat((kind == k).astype(np.int32), starts) for k in range(_COUNT)], 1)
    space = kind == 4
    word = np.flatnonzero(~space & np.r_[True, space[:-1]])
    stop = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    code, _ = distinct_slices(data, word, stop)
    line = np.searchsorted(starts, word, "right") - 1
    words = np.bincount(line, minlength=len(starts))
    again = np.bincount(line[1:][code[1:] == code[:-1]], minlength=len(starts))
    # symbols and capitals at both ends of words tell decorated words from punctuation
    odd = np.bincount(line[kind[stop - 1] == 0], minlength=len(starts))
    loud = np.bincount(line[(kind[word] == 2) & (kind[np.minimum(word + 1, len(data) - 1)] == 2)],
                       minlength=len(starts))
    many = np.maximum(words, 1)[:, None]
    own = np.c_[share / sizes[:, None], again[:, None] / many, odd[:, None] / many, loud[:, None] / many,
                np.minimum(sizes[:, None] / many / 20, 2), np.log1p(words)[:, None] / 5]
    # neighbours in the same text; a line at the border counts as its own neighbour
    text = np.repeat(np.arange(len(lines)), lines)
    row = np.arange(len(own))
    above = np.where(np.r_[False, text[1:] == text[:-1]], row - 1, row)
    below = np.where(np.r_[text[1:] == text[:-1], False], row + 1, row)
    return np.c_[own, own[above], own[below], np.ones(len(own))], sizes, lines


class QualityModel(NamedTuple):
    """Weights of line features, transitions between lines, and slope and offset of the score."""

    weights: np.ndarray
    transitions: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)


def _marks(features: np.ndarray, sizes: np.ndarray, lines: np.ndarray, weights: np.ndarray,
           transitions: np.ndarray) -> np.ndarray:
    """Share of each text that stands in good lines; texts without a line have no bad one."""
    good = crf.marginals(features @ weights, lines, transitions)[:, 1] if len(features) else np.zeros(0)
    text = np.repeat(np.arange(len(lines)), lines)
    total = np.bincount(text, sizes, minlength=len(lines))
    return np.where(total > 0, np.bincount(text, sizes * good, minlength=len(lines)) / np.maximum(total, 1), 1.0)


def scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Quality of each text, 0 to 1."""
    marks = _marks(*line_features(*text_buffer(texts)), model.weights, model.transitions)
    return 1 / (1 + np.exp(-(model.curve[0] * marks + model.curve[1])))


def _logistic(marks: np.ndarray, quality: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Slope and offset of the curve from mark to chance of good quality, by Newton's method."""
    x, w = np.c_[marks, np.ones(len(marks))], np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (quality - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = 150) -> QualityModel:
    """A model learned from up to ``sample`` labelled documents of each class.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); held-out ids
    are never read.  Every line takes the label of its document.  Where no text
    is labelled, the model knows nothing and scores every text 0.5.
    """
    known = labels.where((fold(F.col("doc_id")) != 0) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    picked = None
    for quality in (0, 1):
        some = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        picked = some if picked is None else picked.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text <> ''").toArrow()
    if not rows.num_rows:
        width = line_features(*text_buffer(pa.array([], pa.string())))[0].shape[1]
        return QualityModel(np.zeros((width, 2)), np.zeros((2, 2)), (0.0, 0.0))
    parts = [line_features(*text_buffer(b.column("text"))) for b in chunks(iter(rows.to_batches()), "text")]
    features, sizes, lines = map(np.concatenate, zip(*parts))
    quality = rows.column("quality").to_numpy().astype(np.int64)
    model = crf.fit(lambda w: features @ w, lambda e: features.T @ e, np.zeros((features.shape[1], 2)),
                    np.repeat(quality, lines), lines, rounds)
    return QualityModel(*model, _logistic(_marks(features, sizes, lines, *model), quality))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) beside their columns, from the text alone.

    Null and empty texts score as those without any bad line.  A column
    ``score`` that ``docs`` has already is replaced.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = pa.array(scores(batch.column("text"), model))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "score"])

    return map_batches(docs, run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, with a mark on those held out from the fit."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, fit(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``KEEP``, as they came."""
    model = fit(docs, labels)
    texts = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_documents(texts, model).where(F.col("score") >= KEEP).select("row.*")
