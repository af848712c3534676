"""Reports and data checks agree with DuckDB, and hold at the borders of their rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientele import schemas
from clientele.operators import accounts, export
from clientele.operators.history import next_run
from clientele.plans import checks, identity, reports
from clientele.session import new_work_dir

from .conftest import rows_of_duckdb, rows_of_spark, sf_dir

CASES = [
    (checks.broken_references, checks.BROKEN_REFERENCES_SQL), (checks.fetch_list, checks.FETCH_LIST_SQL),
    (identity.merge_conflicts, identity.MERGE_CONFLICTS_SQL), (reports.score_backfill, reports.SCORE_BACKFILL_SQL),
    (reports.results_export, reports.RESULTS_EXPORT_SQL)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, query, sql, sf):
    found = rows_of_spark(query(spark, sf_dir(sf)))
    assert found and found == rows_of_duckdb(sql, sf_dir(sf))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_account_activity_is_close(spark, sf):
    found = {r[0]: r[1:] for r in rows_of_spark(reports.account_activity(spark, sf_dir(sf)))}
    want = {r[0]: r[1:] for r in rows_of_duckdb(reports.ACCOUNT_ACTIVITY_SQL, sf_dir(sf))}
    assert found.keys() == want.keys() and any(r[1] for r in want.values())
    for key, (customers, *counts) in want.items():
        assert found[key][0] == customers
        assert all(abs(a - b) <= 0.1 * b for a, b in zip(found[key][1:], counts))


def test_shared_deals_of_many_customers_count_once(spark):
    ids = spark.range(400).select(F.concat(F.lit("p"), "id").alias("_id"))
    deals = spark.range(400 * 100).select(
        F.lit("l").alias("_id"), F.lit("customer").alias("mainType"), F.concat(F.lit("p"), F.col("id") % 400).alias("mainTypeId"),
        F.lit("deal").alias("relType"), F.concat(F.lit("d"), F.col("id") % 30011).alias("relTypeId"))
    members = ids.select(F.lit("m").alias("_id"), F.lit("company").alias("mainType"), F.lit("c").alias("mainTypeId"),
                         F.lit("customer").alias("relType"), F.col("_id").alias("relTypeId"))
    companies = spark.createDataFrame([("c",), ("empty",)], "_id string")
    rows = {r._id: r for r in accounts.account_activity(companies, ids, deals.unionByName(members)).collect()}
    assert rows["c"].customers == 400 and abs(rows["c"].deals - 30011) < 0.1 * 30011 and rows["c"].tickets == 0
    assert tuple(rows["empty"]) == ("empty", 0, 0, 0, 0)


def test_next_run_is_the_first_at_or_after(spark):
    runs = [t for d in range(800) if (t := dt.datetime(2023, 12, 1, 6) + dt.timedelta(days=d)).day % 3 == 1]
    step = dt.timedelta(microseconds=1)
    times = [t + s for t in runs[:-9] for s in (-step, 0 * step, step, dt.timedelta(hours=18))]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select("t", next_run(F.col("t")).alias("run")).collect()
    assert [r.run for r in rows] == [min(x for x in runs if x >= r.t) for r in rows]


def test_export_sets_aside_what_it_cannot_read(spark):
    at = dt.datetime(2024, 1, 1)
    # made-up results, some of them deliberately broken
    rows = [("r", None, "customerScoring", '{"count": 3}', True, at), ("r1", "r", "customerScoring", '{"_id": "a", "score": 7}', None, at),
            ("r2", "r", "customerScoring", '{"_id": 5, "score": "7"}', None, at), ("r3", "gone", "mergeCustomers", '{"name": " N "}', None, at),
            ("r4", "r", "customerScoring", "[1]", None, at), ("r5", "r", "customerScoring", "{", None, at),
            ("s", None, "suggestion", '{"message": "m", "channelIds": ["x", "x", 1, null], "brandIds": "no"}', False, at),
            ("t", None, "suggestion", '{"message": "n", "brandIds": []}', True, at)]
    ledger = spark.createDataFrame(rows, schemas.LEDGER)
    found = export.typed_results(ledger).select("result_id", "run_id", "is_read", "record_id", "message", "name", "score")
    assert rows_of_spark(found) == sorted([
        ("r1", "r", True, "a", None, None, 7), ("r2", "r", True, None, None, None, None), ("r3", "gone", None, None, None, " N ", None),
        ("s", None, False, "x", "m", None, None), ("t", None, True, None, "n", None, None)], key=repr)
    assert sorted(r._id for r in export.rejected_results(ledger).collect()) == ["r4", "r5"]
    assert rows_of_spark(export.miscounted_runs(ledger)) == sorted(
        [("r", "customerScoring", 3, 4), ("gone", "mergeCustomers", None, 1)], key=repr)


def test_export_is_a_table_by_type(spark):
    folder = new_work_dir(spark, "export")
    rows = reports.run_results_export(spark, sf_dir("sf0.001"), folder)
    merges = rows.where("type = 'mergeCustomers'")
    assert "PartitionFilters: [isnotnull(type" in merges._jdf.queryExecution().toString()
    assert spark.read.parquet(f"{folder}/miscounted").columns == ["run_id", "type", "stated", "results"]
