"""Results ledger operators.

The ledger holds three kinds of rows: standalone suggestions, run parents
(roots with ``{"count": n}``) and their children (one result each).  A root
is a row whose ``parent_id`` is NULL.  Everything here computes a frame;
writing is left to ``clientele.sources.ledger``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.functions.ids import stable_id, stable_id_value
from clientele.operators.ranking import sorted_positions

SCORING, MERGE, ENRICH, SUGGESTION = ("customerScoring", "mergeCustomers",
                                      "fillCompanyInfo", "suggestion")
# Result types shown in the results view, in the order it lists them.
RESULT_TYPES = (MERGE, ENRICH, SCORING, SUGGESTION)
CHILD_CAP = 1000


def utc_now() -> _dt.datetime:
    """Current UTC time as a naive timestamp, the ledger's convention."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _ts(now: _dt.datetime | None) -> Column:
    # via text, so neither the Python nor the session time zone shifts the wall time
    value = (now or utc_now()).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def run_parent_id(run_id: str, job_type: str) -> str:
    """The ``_id`` of a run's parent row, derived from the run id and type."""
    return stable_id_value(run_id, job_type, "parent")


def result_rows(results: DataFrame, job_type: str, run_id: str, payload: Column,
                key: Column, now: _dt.datetime | None = None) -> DataFrame:
    """Ledger rows for one run: an unread parent with the count, one child per result.

    No rows at all when ``results`` is empty.  Ids derive from the run id,
    the type and each result's key, so the same run yields the same ids.
    """
    created = _ts(now)
    parent_id = F.lit(run_parent_id(run_id, job_type))
    parent = (results.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
              .select(parent_id.alias("_id"), F.lit(None).cast("string").alias("parent_id"),
                      F.lit(job_type).alias("type"),
                      F.to_json(F.struct(F.col("n").alias("count"))).alias("data"),
                      F.lit(False).alias("is_notified"), created.alias("created_at")))
    children = results.select(
        stable_id(F.lit(run_id), F.lit(job_type), key).alias("_id"),
        parent_id.alias("parent_id"), F.lit(job_type).alias("type"),
        F.to_json(payload).alias("data"),
        F.lit(None).cast("boolean").alias("is_notified"), created.alias("created_at"))
    return parent.unionByName(children)


def suggestion_message() -> Column:
    """``data.message`` of suggestion rows; NULL (and no JSON parsing) for other rows."""
    return F.when(F.col("type") == SUGGESTION, F.get_json_object(F.col("data"), "$.message"))


def upsert_suggestions(ledger: DataFrame, suggestions: DataFrame, *,
                       now: _dt.datetime | None = None, keep_data: bool = False) -> DataFrame:
    """The next ledger after saving ``suggestions`` (columns ``message``, ``data``).

    Every existing suggestion whose ``data.message`` equals a new message
    becomes unread and, unless ``keep_data`` or the new data is the message
    alone, takes the new data; its ``_id``
    and ``created_at`` stay.  A message not yet in the ledger is inserted as
    an unread root stamped ``now``.  Nothing is removed, and applying the
    same suggestions again gives the same ledger.  Suggestions are few, but
    their data lists every offending id and grows with the tables, so Spark
    chooses the join by its size; rows of other types take no part in it.
    """
    new = suggestions.select(F.col("message").alias("__msg"), F.col("data").alias("__data"))
    is_sugg = F.coalesce(F.col("type") == SUGGESTION, F.lit(False))
    matched = ledger.where(is_sugg).join(new, suggestion_message() == F.col("__msg"), "left")
    hit = F.col("__msg").isNotNull()
    bare = F.col("__data") == F.to_json(F.struct(F.col("__msg").alias("message")))
    updated = matched.select(
        "_id", "parent_id", "type",
        (F.col("data") if keep_data else F.when(hit & ~bare, F.col("__data")).otherwise(F.col("data")))
        .alias("data"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_notified")).alias("is_notified"),
        "created_at")
    existing = (ledger.where(is_sugg).select(suggestion_message().alias("message"))
                .where(F.col("message").isNotNull()).distinct())
    inserted = (suggestions.join(existing, "message", "left_anti")
                .select(stable_id(F.lit(SUGGESTION), F.col("message")).alias("_id"),
                        F.lit(None).cast("string").alias("parent_id"),
                        F.lit(SUGGESTION).alias("type"), F.col("data"),
                        F.lit(False).alias("is_notified"), _ts(now).alias("created_at")))
    return ledger.where(~is_sugg).select(*updated.columns).unionByName(updated).unionByName(inserted)


def mark_notified(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """The next ledger with ``is_notified`` true on every row whose ``_id`` is in ``ids``."""
    marks = ids.select(F.col("_id").alias("__mark")).where(F.col("__mark").isNotNull()).distinct()
    joined = ledger.join(marks, ledger["_id"] == marks["__mark"], "left")
    return joined.select(
        "_id", "parent_id", "type", "data",
        F.when(F.col("__mark").isNotNull(), F.lit(True)).otherwise(F.col("is_notified"))
        .alias("is_notified"),
        "created_at")


def result_roots(ledger: DataFrame, job_type: str, is_notified: bool | None = None) -> DataFrame:
    """Roots of one type, optionally only read (True) or unread (False) ones."""
    cond = F.col("parent_id").isNull() & (F.col("type") == job_type)
    if is_notified is not None:
        cond = cond & (F.col("is_notified") == F.lit(is_notified))
    return ledger.where(cond)


def unread_counts(ledger: DataFrame, spark: SparkSession,
                  types: tuple[str, ...] = RESULT_TYPES) -> DataFrame:
    """Unread roots per result type, zeros included, one row per type."""
    counts = (ledger.where(F.col("parent_id").isNull() & (F.col("is_notified") == F.lit(False)))
              .groupBy("type").agg(F.count(F.lit(1)).alias("n")))
    names = spark.createDataFrame([(t, i) for i, t in enumerate(types)], "name string, ord int")
    return (names.join(counts, names["name"] == counts["type"], "left")
            .select("name", F.coalesce("n", F.lit(0)).cast("bigint").alias("notificationsCount")))


def result_list(ledger: DataFrame, job_type: str = SCORING, is_notified: bool | None = None,
                limit: int = 10) -> DataFrame:
    """The oldest ``limit`` roots of a type (0 means all), with their 1-based rank."""
    roots = result_roots(ledger, job_type, is_notified).select(
        "_id", F.col("is_notified").alias("isNotified"), "data", "created_at")
    order = [F.col("created_at").asc(), F.col("_id").asc()]
    if limit and limit > 0:
        top = roots.orderBy(*order).limit(limit)  # distributed top-k
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = sorted_positions(roots, order).withColumn("rank", F.col("position") + 1)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "_id", "isNotified", "data")


def result_children(ledger: DataFrame, parent_ids: DataFrame | None = None,
                    cap: int = CHILD_CAP) -> DataFrame:
    """Children of the given parents, oldest first, at most ``cap`` per parent.

    The rank filter lets Spark cut each parent's rows to ``cap`` inside every
    map task before the shuffle, so a parent with millions of children
    costs no more than one with ``cap``.
    """
    children = ledger.where(F.col("parent_id").isNotNull())
    if parent_ids is not None:
        keep = parent_ids.select(F.col("_id").alias("parent_id")).distinct()
        children = children.join(keep, "parent_id", "left_semi")
    w = Window.partitionBy("parent_id").orderBy(F.col("created_at").asc(), F.col("_id").asc())
    return (children.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cap)
            .select("parent_id", "_id", "data", F.col("rank").cast("int").alias("rank")))


def result_detail(ledger: DataFrame, ids: DataFrame, cap: int = CHILD_CAP) -> DataFrame:
    """Each listed id that exists, with its type, data and up to ``cap`` child payloads."""
    wanted = ids.select("_id").where(F.col("_id").isNotNull()).distinct()
    rows = ledger.join(wanted, "_id", "left_semi").select("_id", "type", "data")
    kids = (result_children(ledger, wanted, cap)
            .groupBy("parent_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "data"))).alias("__kids")))
    joined = rows.join(kids, rows["_id"] == kids["parent_id"], "left")
    subs = F.coalesce(F.transform("__kids", lambda k: k["data"]),
                      F.array().cast("array<string>"))
    return joined.select("_id", "type", "data", subs.alias("subs"))


def unread_results(ledger: DataFrame, types: tuple[str, ...] = RESULT_TYPES) -> DataFrame:
    """Every unread result with each of its children, one row per child.

    Results without children have one row with NULL child columns.  Rows, not
    lists, so a result may have any number of children.
    """
    roots = ledger.where(F.col("parent_id").isNull() & (F.col("is_notified") == F.lit(False)) & F.col("type").isin(*types))
    roots = roots.select(F.col("_id").alias("result_id"), "type", F.col("data").alias("result_data"))
    children = ledger.where(F.col("parent_id").isNotNull()).select(
        "parent_id", F.col("_id").alias("child_id"), F.col("data").alias("child_data"))
    return (roots.join(children, F.col("result_id") == F.col("parent_id"), "left")
            .select("result_id", "type", "result_data", "child_id", "child_data"))


def score_history(ledger: DataFrame) -> DataFrame:
    """How each customer's recorded score moved from one scoring result to the next.

    One row per child of a scoring run whose data is a JSON object with a
    string ``_id`` and an integer ``score``.  A customer's results stand in
    order of time, those of the same time in order of their ids; the first has
    no ``previous_score`` and no ``change``.
    """
    data = F.try_parse_json("data")
    parts = ledger.where((F.col("type") == SCORING) & F.col("parent_id").isNotNull()).select(
        F.col("_id").alias("result_id"), "created_at", *[
            F.try_variant_get(data, f"$.{field}", "variant").alias(field) for field in ("_id", "score")])
    results = (parts.where((F.schema_of_variant("_id") == "STRING") & (F.schema_of_variant("score") == "BIGINT"))
               .select("result_id", F.try_variant_get("_id", "$", "string").alias("customer_id"), "created_at",
                       F.try_variant_get("score", "$", "bigint").alias("score")))
    previous = F.lag("score").over(Window.partitionBy("customer_id").orderBy("created_at", "result_id"))
    return (results.withColumn("previous_score", previous)
            .withColumn("change", F.col("score") - F.col("previous_score")))
