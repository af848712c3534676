"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are sorted by the cells of a grid on their leading
principal dimensions; neighbours in that order lie close together.  The
sequence is cut into intervals of intervals, each with the box its vectors
span.  The join starts from the whole sequence and goes down pair by pair,
dropping every pair of intervals whose boxes are further apart than linked
vectors can be; only pairs of lowest intervals are compared vector by vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import components, map_batches, stored, table

#: Principal dimensions that make up the grid and the boxes.
GRID = 8
#: Vectors of a lowest interval, and intervals below one on the next level.
BLOCK, FANOUT = 1024, 8
#: Vectors that the principal dimensions are learned from; they speed the join up and don't change its result.
SAMPLE = 2000


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision with a key that equal vectors share; null where nothing may link."""
    for batch in batches:
        units, keys = [], []
        for label, vector in zip(batch.column("label"), batch.column("embedding").to_pylist()):
            x = np.array(vector if vector and label.is_valid else [], np.float64)  # None becomes nan
            norm = np.linalg.norm(x / np.abs(x).max()) * np.abs(x).max() if x.size and np.isfinite(x).all() and x.any() else 0
            units.append((x / norm).tobytes() if norm else None)
            keys.append(hashlib.blake2b((x + 0.0).tobytes(), digest_size=16).digest() if norm else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary()),
                                          pa.array(keys, pa.binary())], ["vec_id", "label", "unit", "key"])


def _directions(units: DataFrame) -> np.ndarray:
    """Leading principal dimensions of a bounded sample of the commonest vector size."""
    some = [np.frombuffer(r.unit) for r in units.select("unit").limit(SAMPLE).collect()]
    sizes, counts = np.unique([len(x) for x in some], return_counts=True)
    x = np.stack([x for x in some if len(x) == sizes[counts.argmax()]])
    return np.linalg.svd(x - x.mean(0), full_matrices=False)[2][:GRID].T


def _project(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Coordinates that never lie further apart than the vectors do."""
    part = x @ directions if x.shape[1] == len(directions) else x[:, :GRID]
    return np.pad(part, ((0, 0), (0, GRID - part.shape[1])))


def _blocks(directions: np.ndarray):
    """Lowest intervals of a sorted partition: one label and vector size, a box, and the vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            x = np.stack([np.frombuffer(r["unit"]) for r in held])
            spot = _project(x, directions)
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "label": held[0]["label"], "size": x.shape[1],
                "low": spot.min(0).tolist(), "high": spot.max(0).tolist(), "vectors": x.tobytes(),
                "ids": np.array([r["first_id"] for r in held]).tobytes(),
                "copies": np.array([r["copies"] for r in held]).tobytes()}])

        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == BLOCK or row["label"] != held[0]["label"]
                             or len(row["unit"]) != len(held[0]["unit"])):
                    yield block()
                    number, held = number + 1, []
                held.append(row)
        if held:
            yield block()
    return run


def _compare(least: float):
    """Links between the vectors of two lowest intervals: how many each has, and a forest that joins them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[s + "_vectors"]).reshape(-1, row["size"]) for s in "ab")
                (ids, others), (copies, others_copies) = (
                    [np.frombuffer(row[s + "_" + c], np.int64) for s in "ab"] for c in ("ids", "copies"))
                close, same = a @ b.T >= least, row["a"] == row["b"]
                if same:
                    np.fill_diagonal(close, False)
                if not close.any():
                    continue
                links = [close @ others_copies] + ([] if same else [close.T @ copies])
                names = [ids] + ([] if same else [others])
                # every vector takes the smallest id it can reach, until nothing changes
                root, far = ids.copy(), others.copy()
                top = np.iinfo(np.int64).max
                while True:
                    new_far = np.minimum(far, np.where(close, root[:, None], top).min(0))
                    new = np.minimum(root, np.where(close, new_far, top).min(1))
                    if (new == root).all() and (new_far == far).all():
                        break
                    root, far = new, new_far
                for name, count, to in zip(names, links, (root, far)):
                    hit = count > 0
                    yield pa.RecordBatch.from_arrays([pa.array(name[hit]), pa.array(count[hit]), pa.array(to[hit])],
                                                     ["id", "links", "root"])
    return run


def _interval_pairs(leaves: DataFrame, count: int, reach: float) -> DataFrame:
    """Pairs (``a``, ``b``) of lowest intervals that may hold linked vectors."""
    levels = 0
    while FANOUT**levels < count:
        levels += 1
    pairs = None
    for level in range(levels, -1, -1):
        node = F.floor(F.col("seq") / FANOUT**level)
        boxes = leaves.groupBy(node.alias("node")).agg(
            F.min(F.struct("label", "size")).alias("first"), F.max(F.struct("label", "size")).alias("last"),
            *[F.min(F.col("low")[i]).alias(f"low{i}") for i in range(GRID)],
            *[F.max(F.col("high")[i]).alias(f"high{i}") for i in range(GRID)])
        boxes = boxes.withColumn("parent", F.floor(F.col("node") / FANOUT))
        a, b = (boxes.select([F.col(c).alias(f"{s}_{c}") for c in boxes.columns]) for s in "ab")
        if pairs is None:
            both = a.join(b, F.col("a_node") == F.col("b_node"))  # the whole sequence with itself
        else:
            both = pairs.join(a, F.col("a") == F.col("a_parent")).join(b, F.col("b") == F.col("b_parent"))
        gaps = [F.greatest(F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"), F.lit(0.0))
                for i in range(GRID)]
        near = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= reach
        pairs = stored(both.where((F.col("a_node") <= F.col("b_node")) & (F.col("a_first") <= F.col("b_last"))
                                  & (F.col("b_first") <= F.col("a_last")) & near)
                       .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), "interval-pairs")
    return pairs


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``least`` (0 < least < 1).

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``.  Returns a row
    for each vector: ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is its own).  Null labels, and vectors that are null, empty, zero or
    hold null or non-finite numbers, link with nothing; neither do vectors of
    different size.  Equal vectors are compared once for all of them.
    """
    keyed = stored(map_batches(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"),
                               _keyed, "vec_id long, label string, unit binary, key binary"), "unit-vectors")
    classes = stored(keyed.where("key IS NOT NULL").groupBy("label", "key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "vector-classes")
    if classes.isEmpty():
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    directions, reach = _directions(classes), 2 - 2 * least + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = [np.floor(_project(np.frombuffer(u)[None], directions)[0] / np.sqrt(reach)).astype(int).tolist()
                    for u in batch.column("unit").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "cell"])

    order = ["label", "size", "cell", "first_id"]
    sequence = stored(map_batches(classes, cells, "label string, key binary, first_id long, copies long, unit binary,"
                                                  " cell array<int>"), "grid-cells").withColumn("size", F.length("unit"))
    blocks = stored(map_batches(
        sequence.repartitionByRange(*order).sortWithinPartitions(*order), _blocks(directions),
        "part long, number long, label string, size long, low array<double>, high array<double>, vectors binary,"
        " ids binary, copies binary"), "intervals")
    counts = sorted(blocks.groupBy("part").count().collect())  # a row for each partition
    bases = _bases(blocks, zip((c[0] for c in counts), accumulate((c[1] for c in counts), initial=0)))
    leaves = stored(blocks.join(F.broadcast(bases), "part").withColumn("seq", F.col("base") + F.col("number")), "intervals")
    pairs = _interval_pairs(leaves.drop("vectors", "ids", "copies"), sum(c[1] for c in counts), reach)
    held = ["seq", "vectors", "ids", "copies"]
    a = leaves.select("size", *[F.col(c).alias("a_" + c) for c in held])
    b = leaves.select(*[F.col(c).alias("b_" + c) for c in held])
    both = (pairs.repartition("a", "b").join(a, F.col("a") == F.col("a_seq")).join(b, F.col("b") == F.col("b_seq")))
    found = stored(map_batches(both.drop("a_seq", "b_seq"), _compare(least), "id long, links long, root long"),
                   "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "node")
    linked = (classes.join(links, F.col("first_id") == F.col("id"), "left")
              .join(roots, F.col("first_id") == F.col("node"), "left")
              .select(F.col("label").alias("_label"), F.col("key").alias("_key"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component")))
    return keyed.join(linked, (F.col("label") == F.col("_label")) & (F.col("key") == F.col("_key")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def _bases(like: DataFrame, rows) -> DataFrame:
    """Number of the first interval of each partition."""
    return like.sparkSession.createDataFrame(list(rows), "part long, base long")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.93 or more inside its label."""
    return near_vectors(table(spark, tables_dir, "embeddings"), least=0.93)
