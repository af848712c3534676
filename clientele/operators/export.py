"""The results ledger as typed rows for reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.operators.ledger import ENRICH, MERGE, SCORING, SUGGESTION

RUN_TYPES = (SCORING, MERGE, ENRICH)


def _parsed(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("parsed", F.try_parse_json("data"))


def _part(path: str, json_type: str, sql_type: str) -> Column:
    """The value at ``path`` of the parsed data, or NULL if it is not of ``json_type``."""
    found = F.try_variant_get("parsed", path, "variant")
    return F.when(F.schema_of_variant(found) == json_type, F.try_variant_get("parsed", path, sql_type))


def _text(path: str) -> Column:
    return _part(path, "STRING", "string")


def _texts(path: str) -> Column:
    """The texts in the list at ``path``; anything else there is passed over."""
    items = F.coalesce(F.try_variant_get("parsed", path, "array<variant>"), F.array().cast("array<variant>"))
    texts = F.transform(items, lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")))
    return F.filter(texts, lambda t: t.isNotNull())


def results(ledger: DataFrame) -> DataFrame:
    """The rows that state a result: children of runs, and suggestions."""
    child = F.col("type").isin(*RUN_TYPES) & F.col("parent_id").isNotNull()
    return ledger.where(child | ((F.col("type") == SUGGESTION) & F.col("parent_id").isNull()))


def _is_object() -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant("parsed"), F.lit("OBJECT")), F.lit(False))


def rejected_results(ledger: DataFrame) -> DataFrame:
    """Ledger rows that should state a result but whose data is not a JSON object."""
    return _parsed(results(ledger)).where(~_is_object()).select(*ledger.columns)


def typed_results(ledger: DataFrame) -> DataFrame:
    """One typed row per result whose data is a JSON object.

    A suggestion has a row for each channel or brand it names, or one without
    ``record_id`` if it names none.  A run's result is read when its run is.
    Fields that are absent or of another type are NULL.
    """
    suggested = F.col("type") == SUGGESTION
    records = F.when(suggested, F.array_distinct(F.concat(_texts("$.channelIds"), _texts("$.brandIds")))).otherwise(
        F.array(_text("$._id")))
    modifier = F.col("type") == ENRICH

    def field(name: str) -> Column:
        return F.when(modifier, _text(f"$.modifier.{name}")).otherwise(_text(f"$.{name}")).alias(name)

    found = _parsed(results(ledger)).where(_is_object())
    # runs are few beside their results
    runs = (ledger.join(found.select(F.col("parent_id").alias("_id")).distinct(), "_id", "left_semi")
            .select(F.col("_id").alias("run"), F.col("is_notified").alias("run_read")))
    rows = found.select(
        F.col("_id").alias("result_id"), F.col("parent_id").alias("run_id"), "type", "created_at", "is_notified",
        F.explode_outer(records).alias("record_id"), _text("$.message").alias("message"), _text("$.name").alias("name"),
        _part("$.score", "BIGINT", "bigint").alias("score"), _text("$.website").alias("website"),
        field("avatar"), field("description"))
    return rows.join(runs, F.col("run_id") == F.col("run"), "left").select(
        "result_id", "run_id", "type", "created_at",
        F.when(suggested, F.col("is_notified")).otherwise(F.col("run_read")).alias("is_read"),
        "record_id", "message", "name", "score", "website", "avatar", "description")


def miscounted_runs(ledger: DataFrame) -> DataFrame:
    """Runs whose stated count is not the number of their results: ``(run_id, type, stated, results)``.

    Results whose run is missing are listed under its id, with ``stated`` NULL.
    """
    runs = ledger.where(F.col("type").isin(*RUN_TYPES))
    stated = _parsed(runs.where(F.col("parent_id").isNull())).select(
        F.col("_id").alias("run_id"), "type", _part("$.count", "BIGINT", "bigint").alias("stated"))
    counted = runs.where(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("run_id"), "type").agg(
        F.count(F.lit(1)).alias("results"))
    return (stated.join(counted, ["run_id", "type"], "full")
            .select("run_id", "type", "stated", F.coalesce("results", F.lit(0)).alias("results"))
            .where(~F.col("stated").eqNullSafe(F.col("results"))))
