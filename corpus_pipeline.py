"""Prepares a document table for training a language model, one stage after the other.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is
written and becomes the next stage's ``docs``, so a stage judges exactly what
its predecessor kept, and a lost executor never reaches back beyond one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import decontamination, pieces, quality, repeats, simhash
from clientele.llm.common import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents of poor quality."""
    return quality.drop_poor(docs, table(spark, tables_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def keep_new_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document already has; ``n_chars`` follows the text."""
    # other columns travel as one, so none of them can clash with those of the operator
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    done = repeats.remove_repeats(docs.select("doc_id", "text", others), width=50, whole_characters=True)
    done = done.select("others.*", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turns texts into piece ids, with the text they decode to."""
    return pieces.encode_and_decode(docs.select("doc_id", "text"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", keep_new_text),
    ("benchmark leaks", keep_unseen),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded documents that are left."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
