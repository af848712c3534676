"""Streams equal the batch answers whatever the batch split, across restarts."""

from __future__ import annotations

import glob
import shutil

from clientele import schemas
from clientele.plans import enrich, results, scoring
from clientele.streaming import jobs

from .conftest import rows_of_spark, sf_dir


def _drop_files(spark, df, folder, start, parts):
    """Write ``df`` split into ``parts`` files named f<start+i>.parquet in ``folder``."""
    pieces = df.randomSplit([1.0] * parts, seed=11)
    for i, piece in enumerate(pieces):
        tmp = f"{folder}/tmp{start + i}"
        piece.coalesce(1).write.parquet(tmp)
        shutil.move(glob.glob(f"{tmp}/*.parquet")[0], f"{folder}/f{start + i}.parquet")


def test_link_counts_split_and_restart(spark, tmp_path):
    folder = sf_dir("sf0.01")
    src, work = tmp_path / "src", tmp_path / "work"
    src.mkdir()
    links = spark.read.schema(schemas.CONFORMITIES).parquet(f"{folder}/conformities.parquet")
    first, second = links.randomSplit([0.6, 0.4], seed=3)
    _drop_files(spark, first, str(src), 0, 3)
    q = jobs.start_link_counts(spark, str(src), f"{work}/res", f"{work}/ck",
                               file_glob="f*.parquet", max_files_per_batch=1)
    q.awaitTermination()
    _drop_files(spark, second, str(src), 3, 2)
    q = jobs.start_link_counts(spark, str(src), f"{work}/res", f"{work}/ck",
                               file_glob="f*.parquet", max_files_per_batch=1)
    q.awaitTermination()
    assert rows_of_spark(jobs.read_link_counts(spark, f"{work}/res")) == \
        rows_of_spark(scoring.link_counts(spark, folder))


def test_page_metadata_late_older_fetch_never_wins(spark, tmp_path):
    folder = sf_dir("sf0.01")
    src, work = tmp_path / "src", tmp_path / "work"
    src.mkdir()
    crawl = spark.read.schema(schemas.CRAWL).parquet(f"{folder}/crawl.parquet")
    newest_first = crawl.orderBy(crawl.fetched_at.desc()).coalesce(1)
    rows = newest_first.collect()
    half = len(rows) // 2
    _drop_files(spark, spark.createDataFrame(rows[:half], schemas.CRAWL), str(src), 0, 1)
    q = jobs.start_page_metadata(spark, str(src), f"{work}/res", f"{work}/ck",
                                 file_glob="f*.parquet", max_files_per_batch=1)
    q.awaitTermination()
    # older fetches arrive late, plus copies of already seen ones
    _drop_files(spark, spark.createDataFrame(rows[half:] + rows[:5], schemas.CRAWL), str(src), 1, 2)
    q = jobs.start_page_metadata(spark, f"{src}", f"{work}/res", f"{work}/ck",
                                 file_glob="f*.parquet", max_files_per_batch=1)
    q.awaitTermination()
    assert rows_of_spark(jobs.read_page_metadata(spark, f"{work}/res")) == \
        rows_of_spark(enrich.page_metadata(spark, folder))


def test_stream_runs_over_tables(spark):
    folder = sf_dir("sf0.01")
    assert rows_of_spark(jobs.customer_scoring_stream(spark, folder)) == \
        rows_of_spark(scoring.changed_scores(spark, folder).select("_id", "score"))
    assert rows_of_spark(jobs.unread_counts_stream(spark, folder)) == \
        rows_of_spark(results.unread_counts(spark, folder))


def test_rescoring_changelog_matches_batch_scores(spark, tmp_path):
    from pyspark.sql import types as T

    from clientele.streaming.changelog import latest_rows

    folder = sf_dir("sf0.01")
    src, work = tmp_path / "src", tmp_path / "work"
    src.mkdir()
    links = spark.read.schema(schemas.CONFORMITIES).parquet(f"{folder}/conformities.parquet")
    _drop_files(spark, links, str(src), 0, 3)
    customers = spark.read.schema(schemas.CUSTOMER_SCORING).parquet(f"{folder}/customers.parquet")
    q = jobs.start_customer_scoring(spark, str(src), customers, f"{work}/res", f"{work}/ck",
                                    file_glob="f*.parquet", max_files_per_batch=1)
    q.awaitTermination()
    schema = T.StructType([T.StructField("_id", T.StringType()),
                           T.StructField("profileScore", T.IntegerType()),
                           T.StructField("score", T.LongType())])
    streamed = {r["_id"]: r.score for r in latest_rows(spark, f"{work}/res/scores", schema,
                                                       ["_id"]).collect()}
    batch = {r["_id"]: r.score for r in scoring.total_score(spark, folder).collect()}
    assert streamed and all(batch[k] == v for k, v in streamed.items())


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    folder = sf_dir("sf0.01")
    links = spark.read.schema(schemas.CONFORMITIES).parquet(f"{folder}/conformities.parquet")
    links.repartition(3).write.parquet(str(tmp_path / "conformities.parquet"))
    assert rows_of_spark(jobs.link_counts_stream(spark, str(tmp_path))) == \
        rows_of_spark(scoring.link_counts(spark, folder))


def test_streams_on_odd_tables(spark):
    folder = sf_dir("odd")
    assert rows_of_spark(jobs.link_counts_stream(spark, folder)) == \
        rows_of_spark(scoring.link_counts(spark, folder))
    assert rows_of_spark(jobs.customer_scoring_stream(spark, folder)) == \
        rows_of_spark(scoring.changed_scores(spark, folder).select("_id", "score"))
    assert rows_of_spark(jobs.page_metadata_stream(spark, folder)) == \
        rows_of_spark(enrich.page_metadata(spark, folder))
    assert rows_of_spark(jobs.unread_counts_stream(spark, folder)) == \
        rows_of_spark(results.unread_counts(spark, folder))


def test_unread_counts_split_and_restart(spark, tmp_path):
    folder = sf_dir("sf0.01")
    src, work = tmp_path / "src", tmp_path / "work"
    src.mkdir()
    ledger = spark.read.schema(schemas.LEDGER).parquet(f"{folder}/job_results.parquet")
    first, second = ledger.randomSplit([0.5, 0.5], seed=5)
    _drop_files(spark, first, str(src), 0, 2)
    q = jobs.start_unread_counts(spark, str(src), f"{work}/res", f"{work}/ck",
                                 file_glob="f*.parquet", max_files_per_batch=1)
    q.awaitTermination()
    _drop_files(spark, second, str(src), 2, 2)
    q = jobs.start_unread_counts(spark, str(src), f"{work}/res", f"{work}/ck",
                                 file_glob="f*.parquet", max_files_per_batch=1)
    q.awaitTermination()
    assert rows_of_spark(jobs.read_unread_counts(spark, f"{work}/res")) == \
        rows_of_spark(results.unread_counts(spark, folder))
