"""Changelog tables written by streams, one folder per micro-batch.

From time to time ``compact`` folds the finished batches into a snapshot, so
readers of a long-running stream read one folder and the few newer batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
#: Folder of the snapshots; readers of the whole changelog pass over names that begin so.
SNAPSHOTS = "_snapshots"


def stream_files(spark: SparkSession, source_dir: str, schema: T.StructType, *,
                 file_glob: str | None = None, max_files_per_batch: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """A stream of rows from files arriving in ``source_dir``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.load(source_dir)


def table_source(spark: SparkSession, tables_dir: str, name: str,
                 fmt: str = "parquet") -> tuple[str, str | None]:
    """Where to stream collection ``name`` of a folder of tables from.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is picked out of the tables folder by name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.{fmt}"
    files = spark.read.format(fmt).load(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.{fmt}")
    return (tables_dir, f"{name}.{fmt}") if single else (path, None)


def batch_writer(result_dir: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to ``<result_dir>/batch_id=<n>``.

    Nothing is replaced.  A batch replayed after a failure recomputes the
    same rows from the same state and input and appends them again; the
    readers keep one row per key, so the copy changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("append").parquet(f"{result_dir}/{BATCH}={batch_id}")
    return write


def _folders(spark: SparkSession, path: str, *, finished: bool = False) -> list[str]:
    """Names of the folders in ``path``, or only of those whose writing has ended; any store that Spark reads."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    store = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(hadoop(path)):
        return []
    names = [f.getPath().getName() for f in store.listStatus(hadoop(path)) if f.isDirectory()]
    return [n for n in names if not finished or store.exists(hadoop(f"{path}/{n}/_SUCCESS"))]


def _batches(names: list[str]) -> list[int]:
    return sorted(int(n.removeprefix(f"{BATCH}=")) for n in names if n.startswith(f"{BATCH}="))


def newest_snapshot(spark: SparkSession, result_dir: str) -> tuple[str | None, int]:
    """The newest finished snapshot of a changelog and the last batch in it (-1 without one)."""
    names = _folders(spark, f"{result_dir}/{SNAPSHOTS}", finished=True)
    return (f"{result_dir}/{SNAPSHOTS}/{max(names)}", int(max(names).split("-")[0])) if names else (None, -1)


def latest_rows(spark: SparkSession, result_dir: str, schema: T.StructType, keys: list[str],
                order: str = BATCH, *, until: int | None = None) -> DataFrame:
    """The newest changelog row per key, newest by ``order`` (batch id by default).

    Reads the newest snapshot and the batches after it, up to batch ``until``.
    ``max_by`` combines map-side, so a key updated in many batches costs one
    partial row per task.
    """
    snapshot, last = newest_snapshot(spark, result_dir)
    newer = [b for b in _batches(_folders(spark, result_dir)) if b > last and (until is None or b <= until)]
    log = spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("bigint"))
    if snapshot:
        log = spark.read.schema(schema).parquet(snapshot).withColumn(BATCH, F.lit(last).cast("bigint"))
    if newer:
        reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
        log = log.unionByName(reader.option("basePath", result_dir).parquet(
            *[f"{result_dir}/{BATCH}={b}" for b in newer]))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(order)).alias("__v")))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, result_dir: str, schema: T.StructType, keys: list[str],
            order: str = BATCH) -> int | None:
    """Folds the finished batches of a changelog into a new snapshot; returns the last batch in it.

    The stream may run on meanwhile.  Readers take a snapshot only once it is
    complete, so one that stops halfway is never seen, and a folded batch that
    the stream repeats after a failure is not read again.  Nothing is deleted:
    ``folded`` lists what readers need no longer.
    """
    finished = _batches(_folders(spark, result_dir, finished=True))
    if not finished or finished[-1] <= newest_snapshot(spark, result_dir)[1]:
        return None
    last = finished[-1]  # batches run one after the other, so all before it have ended too
    latest_rows(spark, result_dir, schema, keys, order, until=last).write.parquet(
        f"{result_dir}/{SNAPSHOTS}/{last:012d}-{uuid.uuid4().hex[:8]}")
    return last


def folded(spark: SparkSession, result_dir: str) -> list[str]:
    """Folders of a changelog that new readers no longer use: folded batches and older snapshots."""
    snapshot, last = newest_snapshot(spark, result_dir)
    older = [f"{result_dir}/{SNAPSHOTS}/{n}" for n in _folders(spark, f"{result_dir}/{SNAPSHOTS}", finished=True)]
    return sorted([f"{result_dir}/{BATCH}={b}" for b in _batches(_folders(spark, result_dir)) if b <= last]
                  + [path for path in older if path != snapshot])
