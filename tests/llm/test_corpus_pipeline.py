"""The stages that prepare a document table for training, with odd rows among real ones."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from clientele.llm.common import table
from tests.conftest import sf_dir


def test_each_stage_keeps_the_columns_and_odd_rows_do_no_harm(spark):
    tables = sf_dir("sf0.001")
    docs = table(spark, tables, "documents").withColumn("row", F.lit("own")).withColumn("kept", F.lit(1))
    few = docs.limit(3)
    odd = (few.withColumn("text", F.lit(None).cast("string"))
           .union(few.withColumn("text", F.lit("")))
           .union(few.withColumn("doc_id", F.lit(None).cast("long")))
           .union(few.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])))
    now = docs.union(odd)
    before = None
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, tables).checkpoint()
        count = now.count()
        assert 0 < count <= (before or count), name
        before = count
        if name != corpus_pipeline.STAGES[-1][0]:
            assert now.columns == docs.columns, name
    assert now.where("doc_id IS NOT NULL AND decoded IS NULL AND piece_ids IS NOT NULL").count() == 0


def test_stages_take_an_empty_table(spark):
    tables = sf_dir("sf0.001")
    none = table(spark, tables, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0, name
