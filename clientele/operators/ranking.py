"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here each partition counts its rows in one small job, the counts (one number
per partition, never per row) become offsets, and every row's position is
its partition's offset plus its index inside the partition -- the method of
``RDD.zipWithIndex``.  The input must be stably partitioned between the two
passes, so callers pass a checkpointed frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = (1 << 33) - 1  # low bits of monotonically_increasing_id: index in partition


def with_global_index(df: DataFrame, name: str = "position") -> DataFrame:
    """Add a 0-based, gap-free position following partition order then row order.

    The offsets table has one row per input partition, so broadcasting it
    is bounded by the partition count, not by the data.
    """
    tagged = df.select("*", F.spark_partition_id().alias("__pid"),
                       (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
                       .alias("__local"))
    sizes = sorted((r["__pid"], r["__n"]) for r in
                   tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n")).collect())
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    table = df.sparkSession.createDataFrame(offsets, "__pid int, __offset long")
    return (tagged.join(F.broadcast(table), "__pid")
            .withColumn(name, F.col("__offset") + F.col("__local"))
            .drop("__pid", "__local", "__offset"))


def sorted_positions(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Sort ``df`` (range-partitioned, in parallel), cut lineage, and number it.

    The checkpoint fixes the partition layout so both passes of
    ``with_global_index`` see the same rows in the same order.
    """
    ordered = df.sort(*order_cols).checkpoint(eager=True)
    return with_global_index(ordered, name)
