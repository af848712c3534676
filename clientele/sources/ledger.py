"""Ledger and outbox storage on Parquet folders.

Rows are written in order of result type, so questions about one type (badge
counts, result lists) skip most of a file by its statistics.  Appends are idempotent: rows
carry deterministic ids, and an append skips ids the target already holds
(looking only at the ids of the same run).
Parent and children of a run go out in one write, so readers see both or
neither.  Updates never rewrite the folder being read: the next ledger is
written as a new snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele import schemas
from clientele.session import read_if_exists
from clientele.sources.collections import ensure_apart

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]
OUTBOX_COLUMNS = [f.name for f in schemas.OUTBOX.fields]
# Queue that consumers of job notifications listen on.
QUEUE = "sparkNotification"
OUTBOX_WITH_RUN = T.StructType(schemas.OUTBOX.fields + [T.StructField("run", T.StringType())])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path`` under its declared schema, columns in declared order."""
    return spark.read.schema(schemas.LEDGER).parquet(path).select(*LEDGER_COLUMNS)


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    return read_if_exists(spark, path, schema)


def append_ledger_rows(spark: SparkSession, rows: DataFrame, path: str,
                       parent_ids: list[str], job_type: str) -> DataFrame:
    """Append rows of runs of one type to the ledger at ``path``, skipping ids it has.

    ``parent_ids`` names the runs' parent rows.  The id check looks only for
    those parents and their children.  Rows are stored in order of type, so it
    skips most of what other jobs wrote.
    """
    rows = rows.select(*LEDGER_COLUMNS)
    existing = _existing(spark, path, schemas.LEDGER)
    if existing is not None:
        mine = existing.where((F.col("type") == job_type) & (F.col("_id").isin(*parent_ids)
                                                             | F.col("parent_id").isin(*parent_ids))).select("_id")
        rows = rows.join(mine, "_id", "left_anti").select(*LEDGER_COLUMNS)
    rows.write.mode("append").parquet(path)
    return rows


def write_snapshot(df: DataFrame, path: str, *, source: str | None = None) -> None:
    """Write a complete next ledger to a new folder, never over ``source``.

    Nothing is ever replaced: an existing target is refused, so a retried
    job writes its snapshot to a fresh folder.
    """
    if source is not None:
        ensure_apart(source, path)
    df.select(*LEDGER_COLUMNS).sortWithinPartitions("type").write.mode("errorifexists").parquet(path)


def copy_ledger(spark: SparkSession, source: str, target: str) -> None:
    """Copy a ledger into a new folder ``target``."""
    write_snapshot(read_ledger(spark, source), target, source=source)


def append_outbox(spark: SparkSession, messages: DataFrame, path: str, run_id: str) -> DataFrame:
    """Append queue messages to the outbox, partitioned by run.

    A retried run finds its partition and drops messages whose id is
    already there, so each message is stored once.
    """
    run_key = F.sha2(F.lit(run_id), 256).substr(1, 16)
    out = messages.select(*OUTBOX_COLUMNS, run_key.alias("run"))
    existing = read_if_exists(spark, path, OUTBOX_WITH_RUN)
    if existing is not None:
        have = existing.where(F.col("run") == run_key).select("message_id")
        out = out.join(have, "message_id", "left_anti").select(*OUTBOX_COLUMNS, "run")
    out.withColumn("written_at", F.current_timestamp()).write.mode("append").partitionBy("run").parquet(path)
    return out.drop("run")


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*OUTBOX_COLUMNS)
