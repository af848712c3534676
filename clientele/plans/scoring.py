"""Customer scoring: who is complete and active, and whose score changed.

``run_customer_scoring`` is the scheduled job: it scores every scorable
customer, records changed scores in the ledger (an unread parent plus one
child per customer) and queues score-map messages.  The other functions
expose each step over a folder of tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import schemas
from clientele.functions import profile
from clientele.operators import ledger as ledger_ops
from clientele.operators import outbox as outbox_ops
from clientele.operators import scoring as ops
from clientele.plans.common import Outputs, tables
from clientele.sources.ledger import append_ledger_rows, append_outbox, read_ledger, read_outbox


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).read("customers", schemas.CUSTOMER_SCORING)


def _conformities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).read("conformities", schemas.CONFORMITIES)


def collection_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers under the scoring schema, also exposed to SQL as ``customers``."""
    return tables(spark, tables_dir).read("customers", schemas.CUSTOMER_SCORING, view=True)


def scorable_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.scorable_customers(_customers(spark, tables_dir))


def customer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_links(_conformities(spark, tables_dir))


def link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.link_counts(_conformities(spark, tables_dir))


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    act = ops.customer_activity(_customers(spark, tables_dir), _conformities(spark, tables_dir))
    return act.select("_id", "profileScore", "totalDeals", "totalTickets", "totalTasks")


def profile_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select("_id", profile.profile_points().alias("points"))


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_activity(_customers(spark, tables_dir), _conformities(spark, tables_dir))


def total_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity(spark, tables_dir).select("_id", profile.total_score().alias("score"))


def score_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _activity(spark, tables_dir).select(
        "_id", profile.score_explanation().alias("explanation"))


def score_explanation_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy explanations: the deals entry shows fifty points per ticket."""
    return _activity(spark, tables_dir).select(
        "_id", profile.score_explanation(legacy=True).alias("explanation"))


def customer_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers(spark, tables_dir).select("_id", profile.customer_label().alias("label"))


def changed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scorable = ops.scorable_customers(_customers(spark, tables_dir))
    activity = ops.customer_activity(scorable, _conformities(spark, tables_dir))
    scored = activity.select("_id", "profileScore", profile.total_score().alias("score"))
    return ops.changed_scores(scored)


def scoring_results(spark: SparkSession, tables_dir: str, *, legacy: bool = False) -> DataFrame:
    """The job's result rows, ``(_id, name, score, explanation)``, not yet recorded."""
    return ops.score_customers(_customers(spark, tables_dir), _conformities(spark, tables_dir),
                               legacy=legacy)


def run_customer_scoring(spark: SparkSession, tables_dir: str, outputs: Outputs, run_id: str, *,
                         now: _dt.datetime | None = None, legacy: bool = False,
                         per_message: int = outbox_ops.MAX_PER_MESSAGE) -> DataFrame:
    """Score customers, record changed scores in the ledger and queue messages.

    The results are checkpointed once and feed both writes.  With no
    changed score nothing is written.  A rerun with the same ``run_id``
    adds no ledger rows and no messages.
    """
    results = scoring_results(spark, tables_dir, legacy=legacy).checkpoint(eager=True)
    rows = ledger_ops.result_rows(results, ledger_ops.SCORING, run_id,
                                  payload=F.struct("_id", "name", "score", "explanation"),
                                  key=F.col("_id"), now=now)
    append_ledger_rows(spark, rows, outputs.ledger,
                       [ledger_ops.run_parent_id(run_id, ledger_ops.SCORING)], ledger_ops.SCORING)
    append_outbox(spark, outbox_ops.scoring_messages(results, run_id, per_message),
                  outputs.outbox, run_id)
    return results


def customer_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scoring job into fresh output folders; return the changed scores."""
    return run_customer_scoring(spark, tables_dir, Outputs.fresh(spark, "customer_scoring"),
                                run_id="customer_scoring")


def customer_scoring_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring job with the legacy deals explanation (fifty per ticket)."""
    return run_customer_scoring(spark, tables_dir,
                                Outputs.fresh(spark, "customer_scoring_legacy"),
                                run_id="customer_scoring_legacy", legacy=True)


def results_append(spark: SparkSession, tables_dir: str, *, run_id: str = "results_append",
                   now: _dt.datetime | None = None) -> DataFrame:
    """Append one scoring run to a fresh ledger and return the rows it holds."""
    outputs = Outputs.fresh(spark, "results_append")
    results = scoring_results(spark, tables_dir).checkpoint(eager=True)
    rows = ledger_ops.result_rows(results, ledger_ops.SCORING, run_id,
                                  payload=F.struct("_id", "name", "score", "explanation"),
                                  key=F.col("_id"), now=now)
    append_ledger_rows(spark, rows, outputs.ledger,
                       [ledger_ops.run_parent_id(run_id, ledger_ops.SCORING)], ledger_ops.SCORING)
    return read_ledger(spark, outputs.ledger)


def scoring_outbox(spark: SparkSession, tables_dir: str, *, run_id: str = "scoring_outbox",
                   per_message: int = outbox_ops.MAX_PER_MESSAGE) -> DataFrame:
    """Score-map messages of one scoring run, ``ceil(n / m)`` of them, as stored.

    The results are final (checkpointed) before any message is appended.
    """
    outbox = Outputs.fresh(spark, "scoring_outbox").outbox
    results = scoring_results(spark, tables_dir).checkpoint(eager=True)
    append_outbox(spark, outbox_ops.scoring_messages(results, run_id, per_message), outbox, run_id)
    return read_outbox(spark, outbox)


# DuckDB SQL stating the flat scoring results (for tests).
_PRESENT = {
    "v": "coalesce(cardinality(visitorContactInfo) > 0, false)",
    "f": "coalesce(length(firstName) > 0, false)",
    "l": "coalesce(length(lastName) > 0, false)",
    "e": "coalesce(length(primaryEmail) > 0, false)",
    "p": "coalesce(length(primaryPhone) > 0, false)",
}
_POINTS = ("(CASE WHEN {v} THEN 1 ELSE 0 END + CASE WHEN {f} THEN 5 ELSE 0 END"
           " + CASE WHEN {l} THEN 5 ELSE 0 END + CASE WHEN {e} THEN 5 ELSE 0 END"
           " + CASE WHEN {p} THEN 5 ELSE 0 END)").format(**_PRESENT)
_COUNTS = """
  SELECT mainTypeId AS cid,
         count(*) FILTER (WHERE relType = 'deal') AS d,
         count(*) FILTER (WHERE relType = 'ticket') AS t,
         count(*) FILTER (WHERE relType = 'task') AS k
  FROM conformities WHERE mainType = 'customer' GROUP BY mainTypeId"""
_SCORED = f"""
  SELECT c._id, c.profileScore,
         CAST({_POINTS} AS BIGINT) + 50 * coalesce(n.d, 0) + 30 * coalesce(n.t, 0)
           + 20 * coalesce(n.k, 0) AS score
  FROM customers c LEFT JOIN ({_COUNTS}) n ON n.cid = c._id"""

SCORABLE_CUSTOMERS_SQL = """
SELECT _id, profileScore, firstName, lastName, primaryPhone, primaryEmail, visitorContactInfo
FROM customers WHERE profileScore IS NULL OR profileScore > 0"""

CUSTOMER_LINKS_SQL = """
SELECT _id, mainTypeId,
       CASE WHEN relType = 'deal' THEN 1 END AS deal,
       CASE WHEN relType = 'ticket' THEN 1 END AS ticket,
       CASE WHEN relType = 'task' THEN 1 END AS task
FROM conformities WHERE mainType = 'customer'"""

LINK_COUNTS_SQL = """
SELECT mainTypeId AS customerId,
       count(*) FILTER (WHERE relType = 'deal') AS totalDeals,
       count(*) FILTER (WHERE relType = 'ticket') AS totalTickets,
       count(*) FILTER (WHERE relType = 'task') AS totalTasks
FROM conformities WHERE mainType = 'customer' GROUP BY mainTypeId"""

CUSTOMER_ACTIVITY_SQL = f"""
SELECT c._id, c.profileScore, coalesce(n.d, 0) AS totalDeals, coalesce(n.t, 0) AS totalTickets,
       coalesce(n.k, 0) AS totalTasks
FROM customers c LEFT JOIN ({_COUNTS}) n ON n.cid = c._id"""

PROFILE_POINTS_SQL = f"SELECT _id, CAST({_POINTS} AS INTEGER) AS points FROM customers"

TOTAL_SCORE_SQL = f"SELECT _id, score FROM ({_SCORED})"

CHANGED_SCORES_SQL = f"""
SELECT _id, profileScore, score FROM ({_SCORED})
WHERE (profileScore IS NULL OR profileScore > 0) AND score > 0
  AND profileScore IS DISTINCT FROM score"""

CHANGED_SCORES_STREAM_SQL = f"SELECT _id, score FROM ({CHANGED_SCORES_SQL})"

CUSTOMER_LABEL_SQL = """
SELECT _id, concat_ws('',
  CASE WHEN coalesce(cardinality(visitorContactInfo) > 0, false) THEN 'Visitor contact info: '
       || CAST(to_json(map_from_entries(list_sort(map_entries(visitorContactInfo)))) AS VARCHAR) END,
  CASE WHEN length(firstName) > 0 THEN 'First name: ' || firstName END,
  CASE WHEN length(lastName) > 0 THEN 'Last name: ' || lastName END,
  CASE WHEN length(primaryEmail) > 0 THEN 'Primary email: ' || primaryEmail END,
  CASE WHEN length(primaryPhone) > 0 THEN 'Primary phone: ' || primaryPhone END) AS label
FROM customers"""

COLLECTION_SCAN_SQL = """
SELECT _id, profileScore, firstName, lastName, primaryPhone, primaryEmail, visitorContactInfo
FROM customers"""
