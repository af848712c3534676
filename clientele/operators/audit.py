"""Configuration audit and feature adoption checks.

The audit flags channels without integrations or members and brands that
no integration points to; the feature check reports product features whose
collection holds no records.  Both end as suggestion rows in the ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources.collections import Catalog, Tables

# Audit checks: suggestion message, payload field naming the offending ids.
CHANNELS_WITHOUT_INTEGRATION = "channelsWithoutIntegration"
CHANNELS_WITHOUT_MEMBERS = "channelsWithoutMembers"
BRANDS_WITHOUT_INTEGRATION = "brandsWithoutIntegration"
AUDIT_CHECKS = (
    (CHANNELS_WITHOUT_INTEGRATION, "channelIds"),
    (CHANNELS_WITHOUT_MEMBERS, "channelIds"),
    (BRANDS_WITHOUT_INTEGRATION, "brandIds"),
)

# Feature rules: collection that must hold records, message when it is empty.
FEATURE_RULES = (
    ("channels", "notUsingChannels"),
    ("integrations", "notUsingIntegrations"),
    ("brands", "notUsingBrands"),
    ("engage_messages", "notUsingEngages"),
    ("deals", "notUsingDeals"),
    ("tasks", "notUsingTasks"),
    ("tickets", "notUsingTickets"),
    ("knowledgebase_article", "notUsingKb"),
    ("response_templates", "notUsingResponseTemplates"),
    ("email_templates", "notUsingEmailTemplates"),
    ("scripts", "notUsingEmailScripts"),
    ("tags", "notUsingEmailTags"),
)


def _empty_array(col: str) -> F.Column:
    c = F.col(col)
    return c.isNull() | (F.size(c) == 0)


def channels_without_integration(channels: DataFrame) -> DataFrame:
    """Channels whose ``integrationIds`` is NULL or empty (``[NULL]`` is not empty)."""
    return channels.where(_empty_array("integrationIds")).select("_id")


def channels_without_members(channels: DataFrame) -> DataFrame:
    """Channels whose ``memberIds`` is NULL or empty."""
    return channels.where(_empty_array("memberIds")).select("_id")


def brands_without_integration(brands: DataFrame, integrations: DataFrame) -> DataFrame:
    """Brands whose ``_id`` no ``integrations.brandId`` equals.

    The integrations are first cut down to brand ids that exist (a semi
    join against the brand ids, which the planner broadcasts when the brand
    table is small) and de-duplicated before any shuffle, so the anti join
    only sees at most one row per brand.
    """
    brand_ids = brands.select(F.col("_id").alias("brandId"))
    used = (integrations.select("brandId").join(brand_ids, "brandId", "left_semi")
            .distinct())
    return brands.join(used, brands["_id"] == used["brandId"], "left_anti").select("_id")


def audit_findings(channels: DataFrame, brands: DataFrame, integrations: DataFrame) -> DataFrame:
    """Row-level findings ``(message, id_field, _id)`` of the three checks.

    Channels are read once, with a row for each check that a channel fails.
    """
    failed = F.array_compact(F.array(
        F.when(_empty_array("integrationIds"), F.lit(CHANNELS_WITHOUT_INTEGRATION)),
        F.when(_empty_array("memberIds"), F.lit(CHANNELS_WITHOUT_MEMBERS))))
    of_channels = channels.select(F.explode(failed).alias("message"),
                                  F.lit("channelIds").alias("id_field"), "_id")
    of_brands = brands_without_integration(brands, integrations).select(
        F.lit(BRANDS_WITHOUT_INTEGRATION).alias("message"), F.lit("brandIds").alias("id_field"), "_id")
    return of_channels.unionByName(of_brands)


def audit_suggestions(findings: DataFrame, spark: SparkSession, *,
                      keep_empty: bool = False) -> DataFrame:
    """Fold findings into one ``(message, id_field, ids)`` row per check.

    ``ids`` holds the distinct offending ids in ascending order.  Checks that
    found nothing are skipped unless ``keep_empty``, which yields all three
    rows as legacy audits did.
    """
    folded = (findings.groupBy("message", "id_field")
              .agg(F.array_sort(F.collect_set("_id")).alias("ids")))
    if not keep_empty:
        return folded
    checks = spark.createDataFrame(list(AUDIT_CHECKS), "message string, id_field string")
    return (checks.join(folded, ["message", "id_field"], "left")
            .select("message", "id_field",
                    F.coalesce("ids", F.array().cast("array<string>")).alias("ids")))


def suggestion_payloads(suggestions: DataFrame) -> DataFrame:
    """``(message, data)`` with ``data`` the JSON the ledger stores for each suggestion."""
    ids = F.col("ids")
    data = F.when(F.col("id_field") == "brandIds",
                  F.to_json(F.struct("message", ids.alias("brandIds")))) \
        .when(F.col("id_field") == "channelIds",
              F.to_json(F.struct("message", ids.alias("channelIds")))) \
        .otherwise(F.to_json(F.struct("message")))
    return suggestions.select("message", data.alias("data"))


def collection_counts(collections: dict[str, DataFrame], spark: SparkSession) -> DataFrame:
    """Row count per named collection, one row each, zeros included.

    The scans (which read no columns) are unioned under one grouped count,
    so the whole check is a single shuffle of one partial count per task.
    """
    tagged = None
    for name, df in collections.items():
        part = df.select(F.lit(name).alias("collection"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("collection").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(n,) for n in collections], "collection string")
    return (names.join(counts, "collection", "left")
            .select("collection", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def unused_features(collections: dict[str, DataFrame], spark: SparkSession,
                    rules: tuple[tuple[str, str], ...] = FEATURE_RULES) -> DataFrame:
    """Rules whose collection is empty, as ``(collection, message)``.

    Emptiness needs one row, not a count: each collection contributes at
    most one row through ``limit(1)``, so scans stop at the first record.
    """
    nonempty = None
    for name, _ in rules:
        part = collections[name].limit(1).select(F.lit(name).alias("collection"))
        nonempty = part if nonempty is None else nonempty.unionByName(part)
    rule_df = spark.createDataFrame(list(rules), "collection string, message string")
    return rule_df.join(F.broadcast(nonempty), "collection", "left_anti")


def resolved_suggestions(ledger: DataFrame, current: DataFrame) -> DataFrame:
    """Suggestions in the ledger whose check no longer fires.

    ``current`` holds today's messages (column ``message``).  Suggestions are
    never removed from the ledger, so these are the ones a reader can treat
    as settled: ``(_id, message, is_notified, created_at)``.
    """
    msg = F.get_json_object(F.col("data"), "$.message")
    saved = (ledger.where(F.col("type") == "suggestion")
             .select("_id", msg.alias("message"), "is_notified", "created_at"))
    return saved.join(current.select("message").distinct(), "message", "left_anti") \
        .select("_id", "message", "is_notified", "created_at")


def source_fields(source: Tables | Catalog, fields: dict[str, tuple[str, ...]]) -> DataFrame:
    """Whether ``source`` holds the collections and ``fields`` that jobs need, and how well they are filled.

    One row per collection and field: ``found``, the collection's ``n_rows``
    and the rows whose field is NULL, ``n_null``.  A field that is not there
    is NULL in every row.  Each collection is read once, and only its listed
    fields.  A missing collection is reported; any other read error is raised.
    """
    parts = []
    for name, wanted in fields.items():
        df = source.open(name)
        if df is None:
            df = source.spark.createDataFrame([], "_id string").drop("_id")
        found = [field in df.columns for field in wanted]
        filled = [F.count(F.col(f"`{field}`")) if there else F.lit(0) for field, there in zip(wanted, found)]
        counts = df.agg(F.count(F.lit(1)).alias("n"), *[c.alias(f"filled_{i}") for i, c in enumerate(filled)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("collection"), F.lit(field).alias("field"), F.lit(there).alias("found"),
                     F.col("n").alias("n_rows"), (F.col("n") - F.col(f"filled_{i}")).alias("n_null"))
            for i, (field, there) in enumerate(zip(wanted, found))]))))
    return reduce(DataFrame.union, parts)
