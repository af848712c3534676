"""Scores that past runs of the scoring schedule would have reported."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.profile import ACTIVITY_WEIGHTS, profile_points

#: The schedule: at this hour (UTC) of every third day of a month, from the first on.
RUN_HOUR, RUN_DAYS = 6, 3


def next_run(time: Column) -> Column:
    """The first scheduled run at or after ``time``."""
    day = F.date_add(F.to_date(time - F.expr(f"INTERVAL {RUN_HOUR} HOURS 1 MICROSECOND")), 1)
    run_day = F.date_add(day, F.pmod(1 - F.dayofmonth(day), F.lit(RUN_DAYS)).cast("int"))
    # beyond the end of the month the schedule starts again on the first
    within = F.when(F.month(run_day) == F.month(day), run_day).otherwise(F.date_add(F.last_day(day), 1))
    return within.cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")


def score_backfill(customers: DataFrame, conformities: DataFrame, activities: Mapping[str, DataFrame]) -> DataFrame:
    """Each change of score with the run that reports it: ``(_id, run_at, score, previous_score)``.

    ``activities`` gives the ``deal``, ``ticket`` and ``task`` collections, with
    ``_id`` and ``createdAt``.  A customer counts with today's profile from its
    creation on, a linked record from its own; a link to a missing or undated
    record never counts.  Points are summed per customer and run before they
    are put in order, so a customer costs one row per run, not one per link.
    """
    points = {name.removeprefix("total").removesuffix("s").lower(): weight for name, _, weight in ACTIVITY_WEIGHTS}
    dated = reduce(DataFrame.unionByName, [
        df.where(F.col("createdAt").isNotNull()).select(
            F.lit(kind).alias("relType"), F.col("_id").alias("relTypeId"), next_run(F.col("createdAt")).alias("run_at"),
            F.lit(points[kind]).cast("bigint").alias("points")) for kind, df in activities.items()])
    linked = (conformities.where(F.col("mainType") == "customer").join(dated, ["relType", "relTypeId"])
              .groupBy(F.col("mainTypeId").alias("_id"), "run_at").agg(F.sum("points").alias("points")))
    people = customers.select("_id", next_run(F.col("createdAt")).alias("first_run"),
                              profile_points().cast("bigint").alias("profile"))
    gains = (people.select("_id", F.col("first_run").alias("run_at"), F.col("profile").alias("points"))
             .unionByName(linked.join(people, "_id").select("_id", F.greatest("run_at", "first_run").alias("run_at"), "points"))
             .groupBy("_id", "run_at").agg(F.sum("points").alias("points")).where("points > 0"))
    score = F.sum("points").over(Window.partitionBy("_id").orderBy("run_at"))
    return gains.withColumn("score", score).select(
        "_id", "run_at", "score", F.nullif(F.col("score") - F.col("points"), F.lit(0)).alias("previous_score"))
