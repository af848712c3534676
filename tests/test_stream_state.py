"""Streams whose results change back: compaction, read marks, moving anchors and repeated messages.

Where files are dropped halfway or batches repeated, the test does so on purpose.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clientele import schemas
from clientele.operators.outbox import named_records
from clientele.plans import dedup, results, scoring
from clientele.session import new_work_dir
from clientele.sources.ledger import append_outbox
from clientele.streaming import changelog, jobs

from .conftest import rows_of_spark, sf_dir
from .test_dedup import X, Y, img


def test_compaction_loses_and_doubles_nothing(spark):
    folder, work = sf_dir("sf0.01"), new_work_dir(spark, "compaction").removeprefix("file:")
    links = spark.read.schema(schemas.CONFORMITIES).parquet(f"{folder}/conformities.parquet")
    result = f"{work}/result"
    for part in range(3):
        links.where(F.crc32("_id") % 3 == part).repartition(2).write.mode("append").parquet(f"{work}/links")
        jobs.start_link_counts(spark, f"{work}/links", result, f"{work}/checkpoint",
                               max_files_per_batch=1).awaitTermination()
        before = rows_of_spark(jobs.read_link_counts(spark, result))
        during = jobs.read_link_counts(spark, result)  # a reader that began before the compaction
        last = jobs.compact_link_counts(spark, result)
        assert rows_of_spark(during) == rows_of_spark(jobs.read_link_counts(spark, result)) == before
        assert jobs.compact_link_counts(spark, result) is None  # nothing new to fold
        files = jobs.read_link_counts(spark, result).inputFiles()
        assert files and all("_snapshots" in f for f in files)
        # a compaction that stopped halfway leaves files but no mark of success
        half = f"{result}/_snapshots/{last + 9:012d}-half"
        spark.createDataFrame([("nobody", 1, 1, 1)], jobs.COUNTS).write.parquet(half)
        os.remove(f"{half}/_SUCCESS")
        # a folded batch that the stream writes once more is not read again
        changelog.batch_writer(result)(spark.createDataFrame([("nobody", 1, 1, 1)], jobs.COUNTS), last)
        assert rows_of_spark(jobs.read_link_counts(spark, result)) == before
    assert before == rows_of_spark(scoring.link_counts(spark, folder))
    unused = changelog.folded(spark, result)
    assert len([p for p in unused if "_snapshots" in p]) == 2 and f"{result}/batch_id={last}" in unused


def test_marks_lower_the_counts_in_any_order(spark):
    work = new_work_dir(spark, "marks").removeprefix("file:")

    def row(i, kind="suggestion", parent=None, read=False):
        return (i, parent, kind, "{}", read, None)

    def run(rows, marks):
        if rows:
            spark.createDataFrame(rows, schemas.LEDGER).coalesce(1).write.mode("append").parquet(f"{work}/rows")
        spark.createDataFrame([(m,) for m in marks], schemas.ID_ONLY).coalesce(1).write.mode("append").parquet(f"{work}/marks")
        jobs.start_unread_counts_with_marks(spark, f"{work}/rows", f"{work}/marks", f"{work}/result",
                                            f"{work}/checkpoint", max_files_per_batch=1).awaitTermination()
        counts = {r.name: r.notificationsCount for r in jobs.read_unread_counts(spark, f"{work}/result").collect()}
        assert len(counts) == 4
        return counts["suggestion"], counts["customerScoring"]

    assert run([row("a"), row("b"), row("c", "customerScoring"), row("k", parent="a"), row("r", read=True),
                row("n", read=None)], ["late", None]) == (2, 1)
    assert run([], ["a", "a", "k", "r", "nobody"]) == (1, 1)
    assert run([row("late"), row("d")], ["a", "c"]) == (2, 0)
    # a batch that is repeated after a failure ends with the same totals
    again = spark.read.parquet(f"{work}/result").agg(F.max("batch_id")).first()[0]
    rows = spark.read.parquet(f"{work}/result/batch_id={again}")
    changelog.batch_writer(f"{work}/result")(spark.createDataFrame(rows.collect(), jobs.BADGES), again)
    assert run([row("e")], ["b"]) == (2, 0)


def test_groups_follow_new_anchors_and_late_pictures(spark):
    work = new_work_dir(spark, "groups").removeprefix("file:")

    def run(people, images):
        for name, rows, schema in (("c", people, schemas.CUSTOMER_MERGING), ("i", images, schemas.IMAGES)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
        for query in jobs.start_merge_customers(spark, f"{work}/c", f"{work}/i", f"{work}/r", f"{work}/k"):
            query.awaitTermination()
        return {r._id: r.anchor_id for r in jobs.read_duplicate_members(spark, f"{work}/r").collect()}

    def person(i, avatar, status="Active"):
        return (i, "A", "B", avatar, status)

    assert run([person("5", "u"), person("7", "v")], [img("u", X)]) == {}
    assert run([], [img("v", X), img("w", Y)]) == {"5": "5", "7": "5"}
    assert run([person("3", "u"), person("4", "w")], []) == {"3": "3", "5": "3", "7": "3"}
    jobs.compact_merge_customers(spark, f"{work}/r")
    assert run([person("3", "u", "Deleted")], [img("x", Y)]) == {"5": "5", "7": "5"}


def test_streamed_groups_equal_the_batch_groups_for_any_split(spark):
    for sf in ("sf0.01", "odd"):
        want = rows_of_spark(dedup.duplicate_members(spark, sf_dir(sf)).select("_id", "anchor_id"))
        assert rows_of_spark(jobs.duplicate_groups_stream(spark, sf_dir(sf))) == want != []


def test_each_message_is_delivered_once(spark):
    work = new_work_dir(spark, "delivery").removeprefix("file:")
    bodies = ['{"action":"mergeCustomers","customerIds":["1","2"]}', '{"jobType":"customerScoring","scoreMap":[{"_id":"1"}]}',
              '{"action":"fillCompanyInfo","results":[]}']
    messages = spark.createDataFrame([(str(i), "q", b) for i, b in enumerate(bodies)], schemas.OUTBOX)
    for retry in range(2):
        # two runs write the same messages, as a retry under another run id would
        append_outbox(spark, messages, f"{work}/outbox", f"run-{retry}")
        jobs.start_outbox_delivery(spark, f"{work}/outbox", f"{work}/out", f"{work}/checkpoint").awaitTermination()
        got = spark.read.schema(schemas.STORED_OUTBOX).parquet(f"{work}/out")
        assert sorted(r.body for r in got.collect()) == sorted(bodies)
    assert rows_of_spark(named_records(got)) == sorted(
        [("mergeCustomers", "1"), ("mergeCustomers", "2"), ("customerScoring", "1")], key=repr)


def test_marked_counts_start_from_the_plain_ones(spark):
    folder, work = sf_dir("sf0.01"), new_work_dir(spark, "plain").removeprefix("file:")
    os.makedirs(f"{work}/marks")
    source, glob = changelog.table_source(spark, folder, "job_results")
    jobs.start_unread_counts_with_marks(spark, source, f"{work}/marks", f"{work}/r", f"{work}/k",
                                        file_glob=glob).awaitTermination()
    assert rows_of_spark(jobs.read_unread_counts(spark, f"{work}/r")) == rows_of_spark(results.unread_counts(spark, folder))
