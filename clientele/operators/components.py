"""Connected components of links between records, for ids of any type that can be ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id it can reach: ``(_id, root)``.

    ``links`` holds pairs ``a``, ``b``; NULLs and links of an id to itself
    count for nothing.  Every round points each id, and those above it, at the
    smallest neighbour, until nothing moves; chains shorten by a factor in
    each round, so the number of rounds grows with the logarithm of the
    longest chain.  Neighbours are reduced to their minimum before they are
    joined, so a record with very many links is never gathered in one task.
    Rounds are checkpointed: a lost executor repeats one round at most.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint(eager=True))
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = _lower(_raise(edges)).checkpoint(eager=True)
    return edges.select(F.col("high").alias("_id"), F.col("low").alias("root")).unionByName(
        edges.select(F.col("low").alias("_id"), F.col("low").alias("root")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _raise(edges: DataFrame) -> DataFrame:
    """Links each id's larger neighbours to its smallest neighbour."""
    smallest = edges.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("to"))
    return (edges.join(smallest, F.col("low") == F.col("at"), "left")
            .select("high", F.coalesce("to", "low").alias("low")).distinct())


def _lower(edges: DataFrame) -> DataFrame:
    """Links each id, and its smaller neighbours, to the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("to"))
    moved = edges.join(smallest, F.col("high") == F.col("at")).where(F.col("low") > F.col("to"))
    return smallest.toDF("high", "low").unionByName(moved.select(F.col("low").alias("high"), F.col("to").alias("low"))).distinct()
