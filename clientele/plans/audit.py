"""Nightly configuration audit and feature adoption check.

``run_integration_emptiness`` and ``run_feature_suggestion`` save their
findings as suggestions in the ledger; ``run_daily_audit`` applies both sets
together on one snapshot of the collections.  Suggestions are keyed on their
message: a repeated finding makes the existing suggestion unread again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import schemas
from clientele.operators import audit as ops
from clientele.operators import ledger as ledger_ops
from clientele.plans.common import Outputs, tables
from clientele.sources.collections import Catalog, Tables
from clientele.sources.ledger import read_ledger, write_snapshot


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return tables(spark, tables_dir)


def _channels(t: Tables) -> DataFrame:
    return t.read("channels", schemas.CHANNELS)


def _brands(t: Tables) -> DataFrame:
    return t.read("brands", schemas.BRANDS)


def _integrations(t: Tables) -> DataFrame:
    return t.read("integrations", schemas.INTEGRATIONS)


def feature_collections(t: Tables) -> dict[str, DataFrame]:
    """The twelve counted collections; a missing one reads as empty."""
    return {name: t.read(name, schemas.ID_ONLY, missing_ok=True) for name, _ in ops.FEATURE_RULES}


def check_source(source: Tables | Catalog) -> DataFrame:
    """What ``source`` has of the collections and fields that the jobs read; run it before them."""
    return ops.source_fields(source, schemas.JOB_FIELDS)


def source_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_source(_t(spark, tables_dir))


def channels_without_integration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.channels_without_integration(_channels(_t(spark, tables_dir)))


def channels_without_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.channels_without_members(_channels(_t(spark, tables_dir)))


def brands_without_integration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return ops.brands_without_integration(_brands(t), _integrations(t))


def _findings(t: Tables) -> DataFrame:
    return ops.audit_findings(_channels(t), _brands(t), _integrations(t))


def audit_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(message, id_field, _id)`` row per check and record that fails it, however many there are."""
    return _findings(_t(spark, tables_dir))


def _suggestions(spark: SparkSession, t: Tables, keep_empty: bool) -> DataFrame:
    return ops.audit_suggestions(_findings(t), spark, keep_empty=keep_empty)


def audit_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(message, id_field, ids)`` row per check that found something."""
    return _suggestions(spark, _t(spark, tables_dir), keep_empty=False)


def audit_suggestions_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three checks, empty ones included, as legacy audits saved them."""
    return _suggestions(spark, _t(spark, tables_dir), keep_empty=True)


def collection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.collection_counts(feature_collections(_t(spark, tables_dir)), spark)


def unused_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unused_features(feature_collections(_t(spark, tables_dir)), spark)


def _feature_payloads(spark: SparkSession, t: Tables) -> DataFrame:
    unused = ops.unused_features(feature_collections(t), spark)
    return unused.select("message", F.to_json(F.struct("message")).alias("data"))


def next_ledger(spark: SparkSession, tables_dir: str, payloads: DataFrame, snapshot: str, *,
                now: _dt.datetime | None = None, keep_data: bool = False,
                ledger: str | None = None) -> DataFrame:
    """Apply suggestion payloads to the ledger and write the result as a new snapshot.

    The current ledger is ``ledger`` if given, else the ``job_results`` table
    among the collections.
    """
    source = ledger or _t(spark, tables_dir).path("job_results")
    current = read_ledger(spark, source)
    nxt = ledger_ops.upsert_suggestions(current, payloads, now=now or ledger_ops.utc_now(),
                                        keep_data=keep_data)
    write_snapshot(nxt, snapshot, source=source)
    return read_ledger(spark, snapshot)


def run_integration_emptiness(spark: SparkSession, tables_dir: str, snapshot: str, *,
                              now: _dt.datetime | None = None, legacy: bool = False,
                              ledger: str | None = None) -> DataFrame:
    """Audit channels and brands and save the findings as suggestions.

    Returns ``(message, ids)``.  ``legacy`` saves all three checks even when
    empty and leaves the payload of a repeated suggestion as it was.
    """
    t = _t(spark, tables_dir)
    found = _suggestions(spark, t, keep_empty=legacy).checkpoint(eager=True)
    next_ledger(spark, tables_dir, ops.suggestion_payloads(found), snapshot, now=now,
                keep_data=legacy, ledger=ledger)
    return found.select("message", "ids")


def integration_emptiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_integration_emptiness(spark, tables_dir,
                                     Outputs.fresh(spark, "integration_emptiness").ledger)


def integration_emptiness_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_integration_emptiness(spark, tables_dir,
                                     Outputs.fresh(spark, "integration_emptiness_legacy").ledger,
                                     legacy=True)


def run_feature_suggestion(spark: SparkSession, tables_dir: str, snapshot: str, *,
                           now: _dt.datetime | None = None,
                           ledger: str | None = None) -> DataFrame:
    """Find unused features and save one suggestion per feature; returns ``message``."""
    t = _t(spark, tables_dir)
    payloads = _feature_payloads(spark, t).checkpoint(eager=True)
    next_ledger(spark, tables_dir, payloads, snapshot, now=now, ledger=ledger)
    return payloads.select("message")


def feature_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_feature_suggestion(spark, tables_dir,
                                  Outputs.fresh(spark, "feature_suggestion").ledger)


def _upsert(spark: SparkSession, tables_dir: str, legacy: bool,
            now: _dt.datetime | None) -> DataFrame:
    t = _t(spark, tables_dir)
    payloads = ops.suggestion_payloads(_suggestions(spark, t, keep_empty=legacy))
    snapshot = Outputs.fresh(spark, "suggestion_upsert").ledger
    return next_ledger(spark, tables_dir, payloads, snapshot, now=now, keep_data=legacy)


def suggestion_upsert(spark: SparkSession, tables_dir: str, *,
                      now: _dt.datetime | None = None) -> DataFrame:
    """The whole next ledger after saving the audit's suggestions."""
    return _upsert(spark, tables_dir, False, now)


def suggestion_upsert_legacy(spark: SparkSession, tables_dir: str, *,
                             now: _dt.datetime | None = None) -> DataFrame:
    """The next ledger when repeated suggestions keep their old payload."""
    return _upsert(spark, tables_dir, True, now)


_PAYLOAD = "struct<message:string,channelIds:array<string>,brandIds:array<string>>"


def suggestion_view(ledger: DataFrame) -> DataFrame:
    """Suggestion rows as ``(_id, message, ids, is_notified, created_at)``."""
    p = F.from_json(F.col("data"), _PAYLOAD)
    return (ledger.where(F.col("type") == ledger_ops.SUGGESTION)
            .select("_id", p["message"].alias("message"),
                    F.coalesce(p["channelIds"], p["brandIds"]).alias("ids"),
                    "is_notified", "created_at"))


def run_daily_audit(spark: SparkSession, tables_dir: str, snapshot: str, *,
                    now: _dt.datetime | None = None, ledger: str | None = None) -> DataFrame:
    """Feature check and configuration audit applied to the ledger in one snapshot."""
    t = _t(spark, tables_dir)
    payloads = _feature_payloads(spark, t).unionByName(
        ops.suggestion_payloads(_suggestions(spark, t, keep_empty=False)))
    nxt = next_ledger(spark, tables_dir, payloads, snapshot, now=now, ledger=ledger)
    return suggestion_view(nxt)


def resolved_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved suggestions that today's feature check and audit no longer produce."""
    t = _t(spark, tables_dir)
    current = _feature_payloads(spark, t).select("message").unionByName(
        _suggestions(spark, t, keep_empty=False).select("message"))
    return ops.resolved_suggestions(t.read("job_results", schemas.LEDGER), current)


def daily_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_daily_audit(spark, tables_dir, Outputs.fresh(spark, "daily_audit").ledger)


# DuckDB SQL stating the results (for tests).
CHANNELS_WITHOUT_INTEGRATION_SQL = """
SELECT _id FROM channels WHERE integrationIds IS NULL OR len(integrationIds) = 0"""

CHANNELS_WITHOUT_MEMBERS_SQL = """
SELECT _id FROM channels WHERE memberIds IS NULL OR len(memberIds) = 0"""

BRANDS_WITHOUT_INTEGRATION_SQL = """
SELECT _id FROM brands b
WHERE NOT EXISTS (SELECT 1 FROM integrations i WHERE i.brandId = b._id)"""

AUDIT_FINDINGS_SQL = f"""
  SELECT 'channelsWithoutIntegration' AS message, 'channelIds' AS id_field, _id
  FROM ({CHANNELS_WITHOUT_INTEGRATION_SQL})
  UNION ALL
  SELECT 'channelsWithoutMembers', 'channelIds', _id FROM ({CHANNELS_WITHOUT_MEMBERS_SQL})
  UNION ALL
  SELECT 'brandsWithoutIntegration', 'brandIds', _id FROM ({BRANDS_WITHOUT_INTEGRATION_SQL})"""

AUDIT_SUGGESTIONS_SQL = f"""
SELECT message, id_field, list_sort(list(DISTINCT _id)) AS ids
FROM ({AUDIT_FINDINGS_SQL}) GROUP BY message, id_field"""

AUDIT_SUGGESTIONS_LEGACY_SQL = f"""
SELECT c.message, c.id_field, coalesce(s.ids, CAST([] AS VARCHAR[])) AS ids
FROM (VALUES ('channelsWithoutIntegration', 'channelIds'), ('channelsWithoutMembers', 'channelIds'),
             ('brandsWithoutIntegration', 'brandIds')) c(message, id_field)
LEFT JOIN ({AUDIT_SUGGESTIONS_SQL}) s USING (message, id_field)"""

INTEGRATION_EMPTINESS_SQL = f"SELECT message, ids FROM ({AUDIT_SUGGESTIONS_SQL})"

INTEGRATION_EMPTINESS_LEGACY_SQL = f"SELECT message, ids FROM ({AUDIT_SUGGESTIONS_LEGACY_SQL})"

COLLECTION_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('channels', (SELECT count(*) FROM channels)),
  ('integrations', (SELECT count(*) FROM integrations)),
  ('brands', (SELECT count(*) FROM brands)),
  ('engage_messages', 0),
  ('deals', (SELECT count(*) FROM deals)),
  ('tasks', (SELECT count(*) FROM tasks)),
  ('tickets', (SELECT count(*) FROM tickets)),
  ('knowledgebase_article', 0), ('response_templates', 0), ('email_templates', 0),
  ('scripts', 0), ('tags', 0)) t(collection, n)"""

UNUSED_FEATURES_SQL = f"""
SELECT r.collection, r.message FROM (VALUES
  ('channels', 'notUsingChannels'), ('integrations', 'notUsingIntegrations'),
  ('brands', 'notUsingBrands'), ('engage_messages', 'notUsingEngages'),
  ('deals', 'notUsingDeals'), ('tasks', 'notUsingTasks'), ('tickets', 'notUsingTickets'),
  ('knowledgebase_article', 'notUsingKb'), ('response_templates', 'notUsingResponseTemplates'),
  ('email_templates', 'notUsingEmailTemplates'), ('scripts', 'notUsingEmailScripts'),
  ('tags', 'notUsingEmailTags')) r(collection, message)
JOIN ({COLLECTION_COUNTS_SQL}) c USING (collection) WHERE c.n = 0"""

FEATURE_SUGGESTION_SQL = f"SELECT message FROM ({UNUSED_FEATURES_SQL})"

RESOLVED_SUGGESTIONS_SQL = f"""
SELECT _id, json_extract_string(data, '$.message') AS message, is_notified, created_at
FROM job_results j
WHERE type = 'suggestion'
  AND NOT EXISTS (
    SELECT 1 FROM (SELECT message FROM ({FEATURE_SUGGESTION_SQL})
                   UNION SELECT message FROM ({INTEGRATION_EMPTINESS_SQL})) c
    WHERE c.message = json_extract_string(j.data, '$.message'))"""
