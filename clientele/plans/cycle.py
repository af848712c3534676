"""The three-day cycle: enrichment, scoring and duplicate detection into one ledger.

The jobs run in their scheduled order and append to the same ledger; the
result is the badge count of unread results per type on the ledger they
leave behind.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import ledger as ledger_ops
from clientele.plans.common import Outputs, tables
from clientele.plans.dedup import run_merge_customers
from clientele.plans.enrich import run_fill_company_info
from clientele.plans.scoring import run_customer_scoring
from clientele.sources.ledger import copy_ledger, read_ledger


def run_job_cycle(spark: SparkSession, tables_dir: str, outputs: Outputs, cycle_id: str, *,
                  now: _dt.datetime | None = None) -> DataFrame:
    """Run the three jobs into ``outputs`` and return unread counts of its ledger.

    Run ids derive from ``cycle_id``, so rerunning a cycle adds nothing.
    """
    run_fill_company_info(spark, tables_dir, outputs, f"{cycle_id}/fillCompanyInfo", now=now)
    run_customer_scoring(spark, tables_dir, outputs, f"{cycle_id}/customerScoring", now=now)
    run_merge_customers(spark, tables_dir, outputs, f"{cycle_id}/mergeCustomers", now=now)
    return ledger_ops.unread_counts(read_ledger(spark, outputs.ledger), spark)


def job_cycle_unread_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the given ledger to fresh folders, run one cycle on it, count unread results."""
    outputs = Outputs.fresh(spark, "job_cycle")
    copy_ledger(spark, tables(spark, tables_dir).path("job_results"), outputs.ledger)
    return run_job_cycle(spark, tables_dir, outputs, "job_cycle")

