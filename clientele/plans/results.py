"""The results view: badge counts, result lists, details and read marks.

These are the questions the results view asks of the ledger, answered as
Spark queries over the ledger table.  Reading a detail marks the shown
results as read, which writes the next ledger as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import ledger as ops
from clientele.plans.common import Outputs, ledger, tables
from clientele.sources.ledger import read_ledger, write_snapshot


def _ids(spark: SparkSession, ids: list[str] | None, fallback: DataFrame) -> DataFrame:
    if ids is None:
        return fallback.select("_id")
    return spark.createDataFrame([(i,) for i in ids], "_id string")


def unread_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unread_counts(ledger(spark, tables_dir), spark)


def score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded score with the customer's score before it."""
    return ops.score_history(ledger(spark, tables_dir))


def result_roots(spark: SparkSession, tables_dir: str, *, job_type: str = ops.MERGE,
                 is_notified: bool | None = None) -> DataFrame:
    return ops.result_roots(ledger(spark, tables_dir), job_type, is_notified)


def result_list(spark: SparkSession, tables_dir: str, *, job_type: str = ops.SCORING,
                is_notified: bool | None = None, limit: int = 10) -> DataFrame:
    return ops.result_list(ledger(spark, tables_dir), job_type, is_notified, limit)


def result_children(spark: SparkSession, tables_dir: str, *, parent_ids: list[str] | None = None,
                    cap: int = ops.CHILD_CAP) -> DataFrame:
    led = ledger(spark, tables_dir)
    parents = None if parent_ids is None else _ids(spark, parent_ids, led)
    return ops.result_children(led, parents, cap)


def _source(spark: SparkSession, tables_dir: str, ledger_path: str | None) -> str:
    return ledger_path or tables(spark, tables_dir).path("job_results")


def run_result_detail(spark: SparkSession, tables_dir: str, snapshot: str,
                      ids: list[str] | None = None, cap: int = ops.CHILD_CAP,
                      ledger_path: str | None = None) -> DataFrame:
    """Details of the listed results (default: every root), then mark them read.

    The detail is checkpointed before the ledger is rewritten, so it shows
    the state the reader saw.  The ledger is ``ledger_path`` if given, else
    the ``job_results`` table among the collections.
    """
    source = _source(spark, tables_dir, ledger_path)
    led = read_ledger(spark, source)
    wanted = _ids(spark, ids, led.where(F.col("parent_id").isNull()))
    detail = ops.result_detail(led, wanted, cap).checkpoint(eager=True)
    write_snapshot(ops.mark_notified(led, wanted), snapshot, source=source)
    return detail


def result_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_result_detail(spark, tables_dir, Outputs.fresh(spark, "result_detail").ledger)


def run_mark_notified(spark: SparkSession, tables_dir: str, snapshot: str,
                      ids: list[str] | None = None, ledger_path: str | None = None) -> DataFrame:
    """Write the next ledger with the listed rows read (default: merge roots)."""
    source = _source(spark, tables_dir, ledger_path)
    led = read_ledger(spark, source)
    wanted = _ids(spark, ids, ops.result_roots(led, ops.MERGE))
    write_snapshot(ops.mark_notified(led, wanted), snapshot, source=source)
    return read_ledger(spark, snapshot)


def mark_notified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_mark_notified(spark, tables_dir, Outputs.fresh(spark, "mark_notified").ledger)


def run_unread_results(spark: SparkSession, tables_dir: str, snapshot: str, *,
                       ledger_path: str | None = None) -> DataFrame:
    """All unread results with their children; the next ledger, in which they are read, goes to ``snapshot``."""
    source = _source(spark, tables_dir, ledger_path)
    led = read_ledger(spark, source)
    shown = ops.unread_results(led).checkpoint(eager=True)
    write_snapshot(ops.mark_notified(led, shown.select(F.col("result_id").alias("_id"))), snapshot, source=source)
    return shown


def unread_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_unread_results(spark, tables_dir, Outputs.fresh(spark, "unread_results").ledger)


# DuckDB SQL stating the results (for tests).
UNREAD_RESULTS_SQL = """
SELECT r._id AS result_id, r.type, r.data AS result_data, c._id AS child_id, c.data AS child_data
FROM job_results r LEFT JOIN job_results c ON c.parent_id = r._id
WHERE r.parent_id IS NULL AND r.is_notified = false
  AND r.type IN ('mergeCustomers', 'fillCompanyInfo', 'customerScoring', 'suggestion')"""

UNREAD_COUNTS_SQL = """
SELECT t.name, count(j._id) AS notificationsCount
FROM (VALUES ('mergeCustomers'), ('fillCompanyInfo'), ('customerScoring'), ('suggestion')) t(name)
LEFT JOIN job_results j ON j.type = t.name AND j.parent_id IS NULL AND j.is_notified = false
GROUP BY t.name"""

RESULT_ROOTS_SQL = """
SELECT * FROM job_results WHERE parent_id IS NULL AND type = 'mergeCustomers'"""

RESULT_LIST_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, _id, isNotified, data FROM (
  SELECT row_number() OVER (ORDER BY created_at, _id) AS rank, _id, is_notified AS isNotified, data
  FROM job_results WHERE parent_id IS NULL AND type = 'customerScoring')
WHERE rank <= 10"""

RESULT_CHILDREN_SQL = """
SELECT parent_id, _id, data, CAST(rank AS INTEGER) AS rank FROM (
  SELECT parent_id, _id, data,
         row_number() OVER (PARTITION BY parent_id ORDER BY created_at, _id) AS rank
  FROM job_results WHERE parent_id IS NOT NULL)
WHERE rank <= 1000"""

RESULT_DETAIL_SQL = f"""
SELECT r._id, r.type, r.data,
       coalesce((SELECT list(c.data ORDER BY c.rank) FROM ({RESULT_CHILDREN_SQL}) c
                 WHERE c.parent_id = r._id), CAST([] AS VARCHAR[])) AS subs
FROM job_results r WHERE r.parent_id IS NULL"""

MARK_NOTIFIED_SQL = """
SELECT _id, parent_id, type, data,
       CASE WHEN parent_id IS NULL AND type = 'mergeCustomers' THEN true ELSE is_notified END
         AS is_notified,
       created_at
FROM job_results"""

SCORE_HISTORY_SQL = """
WITH results AS (
  SELECT _id AS result_id, data->>'$._id' AS customer_id, created_at, (data->>'$.score')::BIGINT AS score
  FROM job_results
  WHERE type = 'customerScoring' AND parent_id IS NOT NULL AND json_valid(data)
    AND json_type(data, '$._id') = 'VARCHAR' AND json_type(data, '$.score') IN ('BIGINT', 'UBIGINT'))
SELECT result_id, customer_id, created_at, score, lag(score) OVER w AS previous_score,
       score - lag(score) OVER w AS change
FROM results WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, result_id)"""
