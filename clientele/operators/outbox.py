"""Queue messages built from job results.

Messages keep the shapes the consumers expect: scoring sends
``{"jobType": "customerScoring", "scoreMap": [...]}``, enrichment sends
``{"action": "fillCompanyInfo", "results": [...]}`` and duplicate detection
sends one ``{"action": "mergeCustomers", "customerIds": [...]}`` per group.
Runs with many results are split into messages of at most ``m`` entries,
numbered by a distributed global index so that no task holds more than
one message's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.ids import stable_id
from clientele.operators.ranking import sorted_positions
from clientele.sources.ledger import QUEUE

MAX_PER_MESSAGE = 1000


def _message(run_id: str, kind: str, key: Column, body: Column) -> list[Column]:
    return [stable_id(F.lit(run_id), F.lit(kind), key, length=32).alias("message_id"),
            F.lit(QUEUE).alias("queue"), body.alias("body")]


def chunked_messages(results: DataFrame, run_id: str, kind: str, head: dict[str, str],
                     list_key: str, entry: Column, *, m: int = MAX_PER_MESSAGE,
                     at_least_one: bool = False, spark: SparkSession | None = None) -> DataFrame:
    """Pack results into ``ceil(n / m)`` messages of at most ``m`` entries.

    Entries are dealt out in order of their ``_id``, so a retry builds the
    same messages however its rows are partitioned.  ``head`` holds
    the constant keys of the body, ``list_key`` names the list of entries.
    With ``at_least_one``, an empty run still yields one message with an
    empty list.
    """
    if m < 1:
        raise ValueError("m must be at least 1")
    indexed = sorted_positions(results.select(entry.alias("__entry")), [F.col("__entry._id")], "__pos")
    chunks = (indexed.groupBy((F.col("__pos") / F.lit(m)).cast("bigint").alias("__chunk"))
              .agg(F.collect_list("__entry").alias("__entries")))
    if at_least_one:
        spark = spark or results.sparkSession
        empty = (spark.range(1).select(F.lit(0).cast("bigint").alias("__chunk"))
                 .join(chunks.select("__chunk"), "__chunk", "left_anti")
                 .select("__chunk", F.array().cast(chunks.schema["__entries"].dataType)
                         .alias("__entries")))
        chunks = chunks.unionByName(empty)
    body = F.to_json(F.struct(*[F.lit(v).alias(k) for k, v in head.items()],
                              F.col("__entries").alias(list_key)))
    return chunks.select(*_message(run_id, kind, F.col("__chunk").cast("string"), body))


def scoring_messages(results: DataFrame, run_id: str, m: int = MAX_PER_MESSAGE) -> DataFrame:
    """Score-map messages for a scoring run; none when nothing changed."""
    entry = F.struct("_id", "name", "score", "explanation")
    return chunked_messages(results, run_id, "customerScoring", {"jobType": "customerScoring"},
                            "scoreMap", entry, m=m)


def enrichment_messages(results: DataFrame, run_id: str, m: int = MAX_PER_MESSAGE) -> DataFrame:
    """Patch messages for an enrichment run; always at least one message."""
    entry = F.struct("_id", "website", "modifier")
    return chunked_messages(results, run_id, "fillCompanyInfo", {"action": "fillCompanyInfo"},
                            "results", entry, m=m, at_least_one=True)


def merge_messages(groups: DataFrame, run_id: str) -> DataFrame:
    """One merge proposal message per duplicate group."""
    body = F.to_json(F.struct(F.lit("mergeCustomers").alias("action"),
                              F.col("customerIds").alias("customerIds")))
    return groups.select(*_message(run_id, "mergeCustomers", F.col("anchor_id"), body))


def named_records(messages: DataFrame) -> DataFrame:
    """``(action, record_id)`` for each record that a message names; messages without records give no row."""
    entries = "array<struct<_id: string>>"
    body = F.from_json("body", f"action string, jobType string, customerIds array<string>, scoreMap {entries}, results {entries}")
    parsed = messages.select(body.alias("body")).select("body.*")
    ids = F.coalesce("customerIds", F.col("scoreMap")["_id"], F.col("results")["_id"])
    return parsed.select(F.coalesce("action", "jobType").alias("action"), F.explode(ids).alias("record_id"))
