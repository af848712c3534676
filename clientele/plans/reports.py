"""Reports over customers, companies and recorded results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clientele import schemas
from clientele.operators import accounts, export, history
from clientele.plans.common import ledger, tables
from clientele.session import new_work_dir
from clientele.sources.collections import ensure_apart


def score_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores that each past run of the schedule would have reported."""
    source = tables(spark, tables_dir)
    customers = source.read("customers", T.StructType([*schemas.CUSTOMER_SCORING.fields, schemas.DATED["createdAt"]]))
    return history.score_backfill(customers, source.read("conformities", schemas.CONFORMITIES), {
        kind: source.read(f"{kind}s", schemas.DATED) for kind in ("deal", "ticket", "task")})


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each company, and the deals, tickets and tasks linked to it or to any of them."""
    source = tables(spark, tables_dir)
    return accounts.account_activity(source.read("companies", schemas.ID_ONLY), source.read("customers", schemas.ID_ONLY),
                                     source.read("conformities", schemas.CONFORMITIES))


def run_results_export(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Writes the ledger's results as a table for reports to the new folder ``folder``, and reads them back.

    ``results`` holds the typed rows in a folder for each type, ``rejected`` the
    ledger rows whose data is not a JSON object, and ``miscounted`` the runs
    that state another count than they have results.
    """
    ensure_apart(tables_dir, folder)
    rows = ledger(spark, tables_dir)
    typed = export.typed_results(rows)
    typed.write.partitionBy("type").mode("errorifexists").parquet(f"{folder}/results")
    export.rejected_results(rows).write.mode("errorifexists").parquet(f"{folder}/rejected")
    export.miscounted_runs(rows).write.mode("errorifexists").parquet(f"{folder}/miscounted")
    return spark.read.schema(typed.schema).parquet(f"{folder}/results").select(*typed.columns)


def results_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All results of all runs as typed rows, also written as a table by type."""
    return run_results_export(spark, tables_dir, new_work_dir(spark, "results_export"))


# DuckDB SQL stating the results (for tests).
SCORE_BACKFILL_SQL = """
WITH runs AS (
  SELECT d + INTERVAL 6 HOURS AS run_at
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2060-01-01', INTERVAL 1 DAY) g(d) WHERE day(d) % 3 = 1),
people AS (
  SELECT _id, createdAt, (coalesce(cardinality(visitorContactInfo), 0) > 0)::INT + 5 * (
    (coalesce(firstName, '') <> '')::INT + (coalesce(lastName, '') <> '')::INT
    + (coalesce(primaryEmail, '') <> '')::INT + (coalesce(primaryPhone, '') <> '')::INT) AS points FROM customers),
records AS (
  SELECT 'deal' AS kind, _id AS record, createdAt, 50 AS points FROM deals
  UNION ALL SELECT 'ticket', _id, createdAt, 30 FROM tickets
  UNION ALL SELECT 'task', _id, createdAt, 20 FROM tasks),
gains AS (
  SELECT _id, createdAt AS since, points FROM people
  UNION ALL
  SELECT p._id, greatest(p.createdAt, r.createdAt), r.points
  FROM conformities c JOIN people p ON p._id = c.mainTypeId
  JOIN records r ON r.kind = c.relType AND r.record = c.relTypeId
  WHERE c.mainType = 'customer' AND r.createdAt IS NOT NULL),
scores AS (
  SELECT _id, run_at, sum(sum(points)) OVER (PARTITION BY _id ORDER BY run_at)::BIGINT AS score
  FROM gains ASOF JOIN runs ON since <= run_at GROUP BY _id, run_at),
changes AS (SELECT *, lag(score) OVER (PARTITION BY _id ORDER BY run_at) AS previous_score FROM scores WHERE score > 0)
SELECT * FROM changes WHERE score IS DISTINCT FROM previous_score"""

_LINKED = "SELECT owner, relType, relTypeId FROM sources JOIN conformities USING (mainType, mainTypeId)"

#: Exact numbers; the report's may differ by the error of its sketches.
ACCOUNT_ACTIVITY_SQL = f"""
WITH members AS (
  SELECT mainTypeId AS owner, relTypeId AS person FROM conformities WHERE mainType = 'company' AND relType = 'customer'
  UNION SELECT relTypeId, mainTypeId FROM conformities WHERE mainType = 'customer' AND relType = 'company'),
own AS (SELECT owner, person FROM members JOIN customers ON person = _id),
sources AS (
  SELECT _id AS owner, 'company' AS mainType, _id AS mainTypeId FROM companies
  UNION ALL SELECT owner, 'customer', person FROM own),
linked AS ({_LINKED})
SELECT _id, (SELECT count(*) FROM own WHERE owner = _id) AS customers,
       count(DISTINCT relTypeId) FILTER (relType = 'deal')::DOUBLE AS deals,
       count(DISTINCT relTypeId) FILTER (relType = 'ticket')::DOUBLE AS tickets,
       count(DISTINCT relTypeId) FILTER (relType = 'task')::DOUBLE AS tasks
FROM companies LEFT JOIN linked ON owner = _id GROUP BY _id"""


def _text(path: str) -> str:
    return f"CASE WHEN json_type(data, '{path}') = 'VARCHAR' THEN data->>'{path}' END"


def _texts(path: str) -> str:
    return (f"list_transform(list_filter(coalesce(TRY_CAST(json_extract(data, '{path}') AS JSON[]), []), "
            "lambda v: json_type(v) = 'VARCHAR'), lambda v: v->>'$')")


RESULTS_EXPORT_SQL = f"""
WITH objects AS (
  SELECT * FROM job_results WHERE CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END),
records AS (
  SELECT *, {_text('$._id')} AS record_id FROM objects
  WHERE type IN ('customerScoring', 'mergeCustomers', 'fillCompanyInfo') AND parent_id IS NOT NULL
  UNION ALL
  SELECT s.*, unnest(CASE WHEN len(ids) = 0 THEN [NULL] ELSE ids END) FROM (
    SELECT * FROM objects WHERE type = 'suggestion' AND parent_id IS NULL) s,
    LATERAL (SELECT list_distinct({_texts('$.channelIds')} || {_texts('$.brandIds')}) AS ids) i)
SELECT _id AS result_id, parent_id AS run_id, type, created_at,
       CASE WHEN type = 'suggestion' THEN is_notified
            ELSE (SELECT is_notified FROM job_results p WHERE p._id = r.parent_id) END AS is_read,
       record_id, {_text('$.message')} AS message, {_text('$.name')} AS name,
       CASE WHEN json_type(data, '$.score') IN ('BIGINT', 'UBIGINT') THEN (data->>'$.score')::BIGINT END AS score,
       {_text('$.website')} AS website,
       CASE WHEN type = 'fillCompanyInfo' THEN {_text('$.modifier.avatar')} ELSE {_text('$.avatar')} END AS avatar,
       CASE WHEN type = 'fillCompanyInfo' THEN {_text('$.modifier.description')} ELSE {_text('$.description')} END AS description
FROM records r"""
