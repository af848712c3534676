"""Session helpers: a tuned builder for local runs and the shared work folder.

Jobs that write (ledger snapshots, outbox messages, stream checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage; only a local-mode
session without it gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# splits skewed partitions at run time; UTC keeps naive timestamps stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # crawled pages run up to ~40 KB; smaller Arrow batches bound UDF memory
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # and smaller Parquet column batches bound a scan task's html buffer (~40 MB, not ~160 MB)
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.ui.enabled": "false",
    # checkpoint files of results that are no longer referenced are removed
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state (counts per customer, per type) lives in RocksDB, not the heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "clientele", memory: str = "4g") -> SparkSession:
    """Build (or reuse) a local session configured like the jobs expect.

    In local mode every task runs in the driver JVM, so ``memory`` is the
    heap all tasks share.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", memory))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions",
                             str(shuffle_partitions or cores))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh private folder, which is
    then registered as its checkpoint folder; any other session must be
    configured with shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = sc.getCheckpointDir() or root
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so "
            "jobs can write checkpoints and snapshots")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clientele-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def read_if_exists(spark: SparkSession, path: str, schema, fmt: str = "parquet"):
    """``spark.read`` of ``path`` under ``schema``, or None when nothing is there yet.

    Only a missing path counts as absent; any other read error is raised.
    """
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as err:
        cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass")
        if cond() == "PATH_NOT_FOUND":
            return None
        raise


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used by local tools."""
    if path.startswith("file://"):
        return path[7:]
    return path[5:] if path.startswith("file:") else path


__all__ = ["DEFAULT_CONF", "local_session", "checkpoint_root", "new_work_dir",
           "read_if_exists", "local_path"]
