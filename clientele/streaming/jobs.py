"""The streaming jobs: link counts, rescoring, page metadata and badge counts.

Every ``start_*`` function starts a query and returns it; ``trigger_once``
processes what is available and stops (``availableNow``), otherwise the
query runs continuously.  The matching ``read_*`` function gives the current
result from the changelog.  The ``*_stream`` functions run a query to
completion over a folder of tables and return its result.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clientele import schemas
from clientele.functions import profile
from clientele.functions.html_meta import page_metadata
from clientele.operators import dedup as dedup_ops
from clientele.operators import ledger as ledger_ops
from clientele.operators import scoring as scoring_ops
from clientele.session import new_work_dir
from clientele.sources.collections import Tables
from clientele.sources.crawl import latest_page_fetch
from clientele.streaming.changelog import batch_writer, compact, latest_rows, stream_files, table_source

COUNTS = T.StructType([T.StructField("customerId", T.StringType()),
                       T.StructField("totalDeals", T.LongType()),
                       T.StructField("totalTickets", T.LongType()),
                       T.StructField("totalTasks", T.LongType())])

BADGES = T.StructType([T.StructField("type", T.StringType()),
                       T.StructField("n", T.LongType())])

PRINTS = T.StructType([T.StructField("origin", T.StringType()),
                       T.StructField("height", T.IntegerType()),
                       T.StructField("width", T.IntegerType()),
                       T.StructField("fp", T.BinaryType())])

PAGE_LOG = T.StructType([T.StructField("url", T.StringType()),
                         T.StructField("fetched_at", T.TimestampNTZType()),
                         T.StructField("has_html", T.BooleanType()),
                         T.StructField("has_icon", T.BooleanType()),
                         T.StructField("icon_href", T.StringType()),
                         T.StructField("has_description", T.BooleanType()),
                         T.StructField("og_description", T.StringType()),
                         T.StructField("has_title", T.BooleanType()),
                         T.StructField("og_title", T.StringType())])


def _start(df: DataFrame, writer, checkpoint: str, output_mode: str, trigger_once: bool,
           name: str) -> StreamingQuery:
    # one name per checkpoint, so several streams of a kind can share a session
    qname = f"{name}-{hashlib.sha1(checkpoint.encode()).hexdigest()[:8]}"
    w = (df.writeStream.queryName(qname).outputMode(output_mode).foreachBatch(writer)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    return w.start()


# link counts -------------------------------------------------------------

def start_link_counts(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str, *,
                      file_glob: str | None = None, max_files_per_batch: int | None = None,
                      trigger_once: bool = True) -> StreamingQuery:
    """Keep deal, ticket and task counts per customer id as links arrive."""
    links = stream_files(spark, source_dir, schemas.CONFORMITIES, file_glob=file_glob,
                         max_files_per_batch=max_files_per_batch)
    counts = scoring_ops.link_counts(links)
    return _start(counts, batch_writer(result_dir), checkpoint, "update", trigger_once,
                  "link_counts")


def read_link_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    return latest_rows(spark, result_dir, COUNTS, ["customerId"])


def compact_link_counts(spark: SparkSession, result_dir: str) -> int | None:
    """Folds the finished batches into one snapshot; may run while the stream does."""
    return compact(spark, result_dir, COUNTS, ["customerId"])


# rescoring ---------------------------------------------------------------

def start_customer_scoring(spark: SparkSession, source_dir: str, customers: DataFrame,
                           result_dir: str, checkpoint: str, *, file_glob: str | None = None,
                           max_files_per_batch: int | None = None,
                           trigger_once: bool = True) -> StreamingQuery:
    """Rescore customers whose link counts change, against a static customer table.

    Each batch writes the new totals of the customers it touched to
    ``<result_dir>/counts`` and their new scores to ``<result_dir>/scores``.
    """
    links = stream_files(spark, source_dir, schemas.CONFORMITIES, file_glob=file_glob,
                         max_files_per_batch=max_files_per_batch)
    counts = scoring_ops.link_counts(links, only_counted=True)
    # The static side is computed once and kept narrow (id, stored score,
    # profile points), so a batch joins its few changed customers against
    # a cached table instead of rescanning and rescoring every customer.
    profiles = (scoring_ops.scorable_customers(customers)
                .select("_id", "profileScore", profile.profile_points().alias("points"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    write_counts = batch_writer(f"{result_dir}/counts")
    write_scores = batch_writer(f"{result_dir}/scores")

    def rescore(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_counts(batch, batch_id)
        touched = profiles.join(batch, profiles["_id"] == batch["customerId"])
        score = (F.col("points").cast("bigint") + F.col("totalTasks") * 20
                 + F.col("totalTickets") * 30 + F.col("totalDeals") * 50)
        write_scores(touched.select("_id", "profileScore", score.alias("score")), batch_id)
        batch.unpersist()

    return _start(counts, rescore, checkpoint, "update", trigger_once, "customer_scoring")


def read_changed_scores(spark: SparkSession, result_dir: str, customers: DataFrame) -> DataFrame:
    """Changed scores of all scorable customers from the streamed link totals."""
    counts = read_link_counts(spark, f"{result_dir}/counts")
    scorable = scoring_ops.scorable_customers(customers)
    joined = scorable.join(counts, scorable["_id"] == counts["customerId"], "left")
    activity = joined.select(*[scorable[c] for c in scorable.columns],
                             *[F.coalesce(counts[n], F.lit(0)).alias(n)
                               for n in ("totalDeals", "totalTickets", "totalTasks")])
    return scoring_ops.changed_scores(scoring_ops.with_scores(activity)).select("_id", "score")


# page metadata -----------------------------------------------------------

def _describe_batch(batch: DataFrame) -> DataFrame:
    newest = latest_page_fetch(batch)
    parsed = newest.select("url", "fetched_at", F.col("html").isNotNull().alias("has_html"),
                           F.when(F.col("html").isNotNull(),
                                  page_metadata(F.col("url"), F.col("html")))
                           .alias("meta"))
    m = F.col("meta")
    return parsed.select("url", "fetched_at", "has_html",
                         F.coalesce(m["has_icon"], F.lit(False)).alias("has_icon"),
                         m["icon_href"].alias("icon_href"),
                         F.coalesce(m["has_description"], F.lit(False)).alias("has_description"),
                         m["og_description"].alias("og_description"),
                         F.coalesce(m["has_title"], F.lit(False)).alias("has_title"),
                         m["og_title"].alias("og_title"))


def start_page_metadata(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str, *,
                        file_glob: str | None = None, max_files_per_batch: int | None = None,
                        trigger_once: bool = True) -> StreamingQuery:
    """Parse each batch's newest fetch per URL; the reader keeps the newest overall.

    Pages are parsed as they arrive; a late, older fetch is logged but never
    wins, because readers order by ``fetched_at``.
    """
    fetches = stream_files(spark, source_dir, schemas.CRAWL, file_glob=file_glob,
                           max_files_per_batch=max_files_per_batch)
    return _start(fetches, batch_writer(result_dir, _describe_batch), checkpoint, "append",
                  trigger_once, "page_metadata")


def read_page_metadata(spark: SparkSession, result_dir: str) -> DataFrame:
    latest = latest_rows(spark, result_dir, PAGE_LOG, ["url"], order="fetched_at")
    return latest.where(F.col("has_html")).select(
        "url", "has_icon", "icon_href", "has_description", "og_description", "has_title",
        "og_title")


# unread badge counts -----------------------------------------------------

def start_unread_counts(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str, *,
                        file_glob: str | None = None, max_files_per_batch: int | None = None,
                        trigger_once: bool = True) -> StreamingQuery:
    """Count unread roots per type as ledger rows are appended."""
    rows = stream_files(spark, source_dir, schemas.LEDGER, file_glob=file_glob,
                        max_files_per_batch=max_files_per_batch)
    counts = (rows.where(F.col("parent_id").isNull() & (F.col("is_notified") == F.lit(False)))
              .groupBy("type").agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, batch_writer(result_dir), checkpoint, "update", trigger_once,
                  "unread_counts")


def read_unread_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    counts = latest_rows(spark, result_dir, BADGES, ["type"])
    names = spark.createDataFrame([(t,) for t in ledger_ops.RESULT_TYPES], "name string")
    return (names.join(counts, names["name"] == counts["type"], "left")
            .select("name", F.coalesce("n", F.lit(0)).cast("bigint").alias("notificationsCount")))


def start_unread_counts_with_marks(spark: SparkSession, rows_dir: str, marks_dir: str, result_dir: str,
                                   checkpoint: str, *, file_glob: str | None = None,
                                   max_files_per_batch: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Count unread roots per type while readers open them: ``marks_dir`` receives the ``_id`` of each opened result.

    The state holds, for each id, whether its result has come and whether it
    was opened, in any order and however often.  A batch changes the totals
    only by the results whose standing it changed, up or down.  Read the
    counts with ``read_unread_counts``.
    """
    rows = stream_files(spark, rows_dir, schemas.LEDGER, file_glob=file_glob, max_files_per_batch=max_files_per_batch)
    unread = rows.where(F.col("parent_id").isNull() & (F.col("is_notified") == F.lit(False)))
    marks = stream_files(spark, marks_dir, schemas.ID_ONLY, max_files_per_batch=max_files_per_batch)
    events = unread.select("_id", "type").union(marks.select("_id", F.lit(None).cast("string")))

    def follow(key, batches, state):
        kind, opened = state.get if state.exists else (None, False)
        before = None if opened else kind
        for batch in batches:
            known = batch["type"].dropna()
            kind = known.iloc[0] if len(known) else kind
            opened = opened or len(known) < len(batch)
        state.update((kind, opened))
        after = None if opened else kind
        if before != after:
            changes = [(k, n) for k, n in ((before, -1), (after, 1)) if k is not None]
            yield pd.DataFrame(changes, columns=["type", "n"])

    changes = (events.where(F.col("_id").isNotNull()).groupBy("_id")
               .applyInPandasWithState(follow, BADGES, "type string, opened boolean", "update", "NoTimeout"))

    def add(batch: DataFrame, batch_id: int) -> None:
        # starts from the totals before this batch, so a repeated batch gives the same totals again
        before = latest_rows(spark, result_dir, BADGES, ["type"], until=batch_id - 1)
        touched = batch.groupBy("type").agg(F.sum("n").alias("change"))
        totals = touched.join(before, "type", "left").select(
            "type", (F.coalesce("n", F.lit(0)) + F.col("change")).alias("n")).checkpoint()
        batch_writer(result_dir)(totals, batch_id)

    return _start(changes, add, checkpoint, "update", trigger_once, "unread_counts_with_marks")


# duplicate groups ----------------------------------------------------------

def start_merge_customers(spark: SparkSession, customers_dir: str, images_dir: str, result_dir: str, checkpoint: str, *,
                          customers_glob: str | None = None, images_glob: str | None = None,
                          max_files_per_batch: int | None = None, trigger_once: bool = True) -> list[StreamingQuery]:
    """Keep what duplicate detection needs current as customers and images arrive, in any order.

    Customers are logged as they are, images as a fingerprint, each computed
    once; a later row of the same customer or image replaces the earlier one.
    Groups are formed when read, from one row per name and avatar, so a new
    anchor changes no stored row, however large its group.
    """
    people = stream_files(spark, customers_dir, schemas.CUSTOMER_MERGING, file_glob=customers_glob,
                          max_files_per_batch=max_files_per_batch)
    images = stream_files(spark, images_dir, schemas.IMAGES, file_glob=images_glob,
                          max_files_per_batch=max_files_per_batch)
    return [_start(people, batch_writer(f"{result_dir}/customers"), f"{checkpoint}/customers", "append", trigger_once,
                   "merge_candidates"),
            _start(images, batch_writer(f"{result_dir}/pictures", dedup_ops.pictures), f"{checkpoint}/pictures",
                   "append", trigger_once, "pictures")]


def compact_merge_customers(spark: SparkSession, result_dir: str) -> None:
    """Folds the finished batches of both logs; may run while the streams do."""
    compact(spark, f"{result_dir}/customers", schemas.CUSTOMER_MERGING, ["_id"])
    compact(spark, f"{result_dir}/pictures", PRINTS, ["origin"])


def read_duplicate_members(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current groups, ``(anchor_id, _id)`` per member, the anchor included."""
    people = latest_rows(spark, f"{result_dir}/customers", schemas.CUSTOMER_MERGING, ["_id"])
    prints = latest_rows(spark, f"{result_dir}/pictures", PRINTS, ["origin"])
    candidates = dedup_ops.merge_candidates(people)
    blocks = dedup_ops.avatar_blocks(candidates, with_ids=False)
    return dedup_ops.duplicate_members(candidates, blocks.join(prints, blocks["avatar"] == prints["origin"]))


# message delivery ----------------------------------------------------------

def start_outbox_delivery(spark: SparkSession, outbox_dir: str, delivered_dir: str, checkpoint: str, *,
                          delay: str = "1 hour", max_files_per_batch: int | None = None,
                          trigger_once: bool = True) -> StreamingQuery:
    """Deliver the queue messages of an outbox to a table as they are written, each once.

    A retried job may write a message again.  Copies written within ``delay``
    of the first are dropped by their ``message_id``; older ids are forgotten,
    so the state stays bounded.  The table's own log keeps a batch that is
    repeated after a failure from being delivered twice.
    """
    messages = stream_files(spark, outbox_dir, schemas.STORED_OUTBOX,
                            max_files_per_batch=max_files_per_batch).select(*schemas.STORED_OUTBOX.names)
    once = messages.withWatermark("written_at", delay).dropDuplicatesWithinWatermark(["message_id"])
    writer = (once.writeStream.format("parquet").outputMode("append").option("path", delivered_dir)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")).start()


# runs over a folder of tables ---------------------------------------------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def link_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "link_counts_stream")
    source, glob = table_source(spark, tables_dir, "conformities")
    _run(start_link_counts(spark, source, f"{work}/result", f"{work}/checkpoint", file_glob=glob))
    return read_link_counts(spark, f"{work}/result")


def customer_scoring_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "customer_scoring_stream")
    customers = Tables(spark, tables_dir).read("customers", schemas.CUSTOMER_SCORING)
    source, glob = table_source(spark, tables_dir, "conformities")
    _run(start_customer_scoring(spark, source, customers, f"{work}/result",
                                f"{work}/checkpoint", file_glob=glob))
    return read_changed_scores(spark, f"{work}/result", customers)


def duplicate_groups_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "duplicate_groups_stream")
    (customers, customers_glob), (images, images_glob) = (table_source(spark, tables_dir, n) for n in ("customers", "images"))
    for query in start_merge_customers(spark, customers, images, f"{work}/result", f"{work}/checkpoint",
                                       customers_glob=customers_glob, images_glob=images_glob):
        _run(query)
    return read_duplicate_members(spark, f"{work}/result").select("_id", "anchor_id")


def page_metadata_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "page_metadata_stream")
    source, glob = table_source(spark, tables_dir, "crawl")
    _run(start_page_metadata(spark, source, f"{work}/result", f"{work}/checkpoint", file_glob=glob))
    return read_page_metadata(spark, f"{work}/result")


def unread_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "unread_counts_stream")
    source, glob = table_source(spark, tables_dir, "job_results")
    _run(start_unread_counts(spark, source, f"{work}/result", f"{work}/checkpoint", file_glob=glob))
    return read_unread_counts(spark, f"{work}/result")
