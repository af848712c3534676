"""Shared plumbing for the jobs: reading inputs and picking output folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clientele import schemas
from clientele.session import checkpoint_root, new_work_dir
from clientele.sources.collections import Tables


@dataclass(frozen=True)
class Outputs:
    """Where a job writes: the ledger folder and the outbox folder."""

    ledger: str
    outbox: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Outputs":
        """New output folders below the session's checkpoint root."""
        base = new_work_dir(spark, purpose)
        return cls(ledger=f"{base}/job_results", outbox=f"{base}/outbox")


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    checkpoint_root(spark)  # make sure checkpoint() has a folder
    return Tables(spark, tables_dir)


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).read("job_results", schemas.LEDGER)
