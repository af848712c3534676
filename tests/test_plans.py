"""Physical plan checks: pushdown, pruning, join kinds and where Python runs."""

from __future__ import annotations

import pytest

from clientele.plans import audit, dedup, enrich, results, scoring

from .conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILTIN_ONLY = [scoring.scoring_results, scoring.link_counts, scoring.customer_label,
                audit.audit_suggestions, audit.unused_features, audit.collection_counts,
                dedup.merge_groups, dedup.duplicate_members,
                results.result_detail, results.unread_counts, enrich.company_pages]


@pytest.mark.parametrize("query", BUILTIN_ONLY, ids=[q.__name__ for q in BUILTIN_ONLY])
def test_no_python_and_no_cartesian(spark, query):
    folder = sf_dir("sf0.01")
    df = query(spark, folder)
    plan = plan_of(df)
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_html_is_parsed_once_per_page(spark):
    plan = plan_of(enrich.enrichment_results(spark, sf_dir("sf0.01")))
    assert plan.count("ArrowEvalPython") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scoring_scans_are_pruned_and_filtered(spark):
    plan = plan_of(scoring.scoring_results(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(mainType), EqualTo(mainType,customer)" in plan or \
        "EqualTo(mainType,customer)" in plan
    assert "Or(IsNull(profileScore),GreaterThan(profileScore,0))" in plan
    assert "relTypeId" not in plan  # never read


def test_brands_check_is_an_anti_join(spark):
    plan = plan_of(audit.brands_without_integration(spark, sf_dir("sf0.01")))
    assert "LeftAnti" in plan and "LeftSemi" in plan


def _exchange_inputs(df) -> list[str]:
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = text.split("\n\n")
    return [b for b in blocks if ") Exchange" in b or ") BroadcastExchange" in b]


def test_dedup_moves_fingerprints_not_pixels(spark):
    df = dedup.merge_groups(spark, sf_dir("sf0.01"))
    exchanges = _exchange_inputs(df)
    assert exchanges
    for block in exchanges:
        assert "data#" not in block, block


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_hot_avatar_join_is_split_at_run_time(spark):
    """One avatar shared by a third of all candidates: the sort-merge join splits it."""
    from pyspark.sql import functions as F

    from clientele import schemas
    from clientele.operators import dedup as ops

    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        n = 120000
        cands = spark.range(n).select(
            F.format_string("c%07d", "id").alias("_id"), F.lit("").alias("firstName"),
            F.lit("").alias("lastName"),
            F.when(F.col("id") % 3 == 0, F.lit("default"))
            .otherwise(F.format_string("u%d", F.col("id") % 20000)).alias("avatar"),
            F.lit("Active").alias("status"))
        imgs = spark.range(20000).select(
            F.format_string("u%d", "id").alias("origin"), F.lit(1).alias("height"),
            F.lit(1).alias("width"), F.lit(3).alias("nChannels"), F.lit(16).alias("mode"),
            F.unhex(F.lit("0A0B0C")).alias("data")).unionByName(
            spark.createDataFrame([("default", 1, 1, 3, 16, bytes([1, 2, 3]))], schemas.IMAGES))
        df = ops.customer_avatars(ops.merge_candidates(cands), imgs)
        qe = df._jdf.queryExecution()
        assert qe.toRdd().count() == n
        assert "SortMergeJoin(skew=true)" in qe.executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
