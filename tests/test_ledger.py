"""Ledger writes, suggestion upserts, read marks and outbox messages."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from clientele import schemas
from clientele.operators import ledger as ops
from clientele.operators import outbox as outbox_ops
from clientele.sources.ledger import append_ledger_rows, append_outbox, copy_ledger, read_ledger, read_outbox

NOW = dt.datetime(2026, 6, 1, 12, 0, 0)


def results(spark, n):
    rows = [(f"c{i:04d}", f"name {i}", i + 1, {"totalDeals": "+0"}) for i in range(n)]
    return spark.createDataFrame(rows, "_id string, name string, score bigint, "
                                       "explanation map<string,string>")


def ledger_rows(res, run="r1"):
    return ops.result_rows(res, ops.SCORING, run, F.struct("_id", "name", "score", "explanation"),
                           F.col("_id"), NOW)


def test_append_is_one_parent_plus_children_and_idempotent(spark, tmp_path):
    path = str(tmp_path / "ledger")
    res = results(spark, 5).checkpoint()
    pid = [ops.run_parent_id("r1", ops.SCORING)]
    append_ledger_rows(spark, ledger_rows(res), path, pid, ops.SCORING)
    append_ledger_rows(spark, ledger_rows(res), path, pid, ops.SCORING)  # a retry of the same run
    led = read_ledger(spark, path).collect()
    parents = [r for r in led if r.parent_id is None]
    assert len(led) == 6 and len(parents) == 1
    p = parents[0]
    assert json.loads(p.data) == {"count": 5} and p.is_notified is False and p.created_at == NOW
    kids = [r for r in led if r.parent_id == p["_id"]]
    assert len(kids) == 5 and all(k.is_notified is None for k in kids)
    assert json.loads(kids[0].data)["explanation"] == {"totalDeals": "+0"}
    append_ledger_rows(spark, ledger_rows(res, run="r2"), path, [ops.run_parent_id("r2", ops.SCORING)], ops.SCORING)
    assert read_ledger(spark, path).count() == 12


def test_empty_run_writes_nothing(spark, tmp_path):
    path = str(tmp_path / "ledger")
    append_ledger_rows(spark, ledger_rows(results(spark, 0)), path, [ops.run_parent_id("r1", ops.SCORING)], ops.SCORING)
    assert read_ledger(spark, path).count() == 0


def _ledger(spark):
    rows = [("s1", None, "suggestion", '{"message": "notUsingKb"}', True, NOW),
            ("s2", None, "suggestion", '{"message":"channelsWithoutMembers","channelIds":["old"]}', True, NOW),
            ("s3", None, "suggestion", '{"message":"channelsWithoutMembers","channelIds":["old2"]}', True, NOW),
            ("p1", None, "mergeCustomers", '{"count": 2}', False, NOW),
            ("k1", "p1", "mergeCustomers", '{"name": "a"}', None, NOW + dt.timedelta(seconds=2)),
            ("k2", "p1", "mergeCustomers", '{"name": "b"}', None, NOW + dt.timedelta(seconds=1))]
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_upsert_updates_all_copies_inserts_new_and_is_idempotent(spark):
    led = _ledger(spark)
    new = spark.createDataFrame(
        [("channelsWithoutMembers", '{"message":"channelsWithoutMembers","channelIds":["n"]}'),
         ("notUsingTags", '{"message":"notUsingTags"}')], "message string, data string")
    later = NOW + dt.timedelta(days=1)
    once = ops.upsert_suggestions(led, new, now=later)
    by_id = {r["_id"]: r for r in once.collect()}
    assert len(by_id) == 7
    for i in ("s2", "s3"):
        assert by_id[i].is_notified is False and "n" in by_id[i].data and by_id[i].created_at == NOW
    assert by_id["s1"].is_notified is True
    inserted = [r for r in by_id.values() if r["_id"] not in {"s1", "s2", "s3", "p1", "k1", "k2"}]
    assert len(inserted) == 1 and inserted[0].created_at == later and inserted[0].is_notified is False
    twice = ops.upsert_suggestions(once, new, now=later + dt.timedelta(days=1))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    kept = {r["_id"]: r for r in ops.upsert_suggestions(led, new, now=later, keep_data=True).collect()}
    assert "old" in kept["s2"].data and kept["s2"].is_notified is False


def test_mark_notified_and_detail(spark):
    led = _ledger(spark)
    ids = spark.createDataFrame([("p1",), ("nope",)], "_id string")
    marked = {r["_id"]: r.is_notified for r in ops.mark_notified(led, ids).collect()}
    assert marked["p1"] is True and marked["k1"] is None and marked["s1"] is True
    detail = ops.result_detail(led, ids).collect()
    assert len(detail) == 1
    assert detail[0].data == '{"count": 2}' and detail[0].subs == ['{"name": "b"}', '{"name": "a"}']
    capped = ops.result_children(led, None, cap=1).collect()
    assert [(r["_id"], r.rank) for r in capped] == [("k2", 1)]


def test_counts_roots_and_list(spark):
    led = _ledger(spark)
    counts = {r.name: r.notificationsCount for r in ops.unread_counts(led, spark).collect()}
    assert counts == {"mergeCustomers": 1, "fillCompanyInfo": 0, "customerScoring": 0, "suggestion": 0}
    assert ops.result_roots(led, "suggestion", True).count() == 3
    assert ops.result_roots(led, "mergeCustomers", True).count() == 0
    listed = ops.result_list(led, "suggestion", None, 2).collect()
    assert [(r.rank, r["_id"]) for r in listed] == [(1, "s1"), (2, "s2")]
    everything = ops.result_list(led, "suggestion", None, 0).collect()
    assert [(r.rank, r["_id"]) for r in everything] == [(1, "s1"), (2, "s2"), (3, "s3")]


def test_message_chunks(spark, tmp_path):
    for n, m in [(0, 3), (1, 3), (7, 3), (9, 3), (25, 1000)]:
        res = results(spark, n).repartition(4).checkpoint()
        score = outbox_ops.scoring_messages(res, "run", m).collect()
        assert len(score) == math.ceil(n / m)
        seen = []
        for msg in score:
            body = json.loads(msg.body)
            assert body["jobType"] == "customerScoring" and 1 <= len(body["scoreMap"]) <= m
            seen += [e["_id"] for e in body["scoreMap"]]
        assert sorted(seen) == [f"c{i:04d}" for i in range(n)]
        assert len({msg.message_id for msg in score}) == len(score)
    patches = spark.createDataFrame([], "_id string, website string, "
                                        "modifier struct<avatar:string,description:string>")
    msgs = outbox_ops.enrichment_messages(patches.checkpoint(), "run", 10).collect()
    assert len(msgs) == 1 and json.loads(msgs[0].body) == {"action": "fillCompanyInfo", "results": []}


def test_outbox_append_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "outbox")
    groups = spark.createDataFrame([("a", ["a", "b"]), ("c", ["c", "d"])],
                                   "anchor_id string, customerIds array<string>")
    append_outbox(spark, outbox_ops.merge_messages(groups, "run1"), path, "run1")
    append_outbox(spark, outbox_ops.merge_messages(groups, "run1"), path, "run1")
    out = read_outbox(spark, path).collect()
    assert len(out) == 2
    assert {json.dumps(json.loads(r.body), sort_keys=True) for r in out} == {
        '{"action": "mergeCustomers", "customerIds": ["a", "b"]}',
        '{"action": "mergeCustomers", "customerIds": ["c", "d"]}'}
    assert {r.queue for r in out} == {"sparkNotification"}


def test_results_append_over_tables(spark):
    from clientele.plans import scoring

    from .conftest import sf_dir

    rows = scoring.results_append(spark, sf_dir("sf0.01")).collect()
    assert [f for f in rows[0].asDict()] == ["_id", "parent_id", "type", "data", "is_notified",
                                             "created_at"]
    parents = [r for r in rows if r.parent_id is None]
    assert len(parents) == 1 and parents[0].type == "customerScoring"
    assert json.loads(parents[0].data)["count"] == len(rows) - 1
    assert len({r["_id"] for r in rows}) == len(rows)


def test_job_cycle_adds_one_unread_root_per_job_with_results(spark):
    from clientele.plans import cycle, dedup, enrich, results, scoring

    from .conftest import sf_dir

    folder = sf_dir("sf0.01")
    before = {r.name: r.notificationsCount for r in results.unread_counts(spark, folder).collect()}
    after = {r.name: r.notificationsCount
             for r in cycle.job_cycle_unread_counts(spark, folder).collect()}
    ran = {"customerScoring": scoring.scoring_results(spark, folder).count() > 0,
           "mergeCustomers": dedup.merge_groups(spark, folder).count() > 0,
           "fillCompanyInfo": enrich.enrichment_results(spark, folder).count() > 0,
           "suggestion": False}
    assert after == {k: v + int(ran[k]) for k, v in before.items()}


def test_append_to_a_ledger_written_elsewhere(spark, tmp_path):
    path = str(tmp_path / "flat")
    _ledger(spark).write.parquet(path)
    res = results(spark, 3)
    append_ledger_rows(spark, ledger_rows(res), path, [ops.run_parent_id("r1", ops.SCORING)], ops.SCORING)
    assert read_ledger(spark, path).count() == 6 + 4


def test_created_at_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = ledger_rows(results(spark, 1)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert {r.created_at for r in rows} == {NOW}


def test_snapshot_never_replaces_existing_files(spark, tmp_path):
    import pytest

    from clientele.sources.ledger import write_snapshot

    target = str(tmp_path / "next")
    write_snapshot(_ledger(spark), target, source=str(tmp_path / "current"))
    with pytest.raises(Exception):
        write_snapshot(_ledger(spark), target, source=str(tmp_path / "current"))
    with pytest.raises(ValueError):
        write_snapshot(_ledger(spark), str(tmp_path / "current"), source=str(tmp_path / "current"))
    assert read_ledger(spark, target).count() == 6


def test_every_child_of_an_unread_result_is_shown(spark):
    run = spark.range(1500).select(F.concat(F.lit("c"), "id").alias("_id"), F.lit("n").alias("name"))
    rows = ops.result_rows(run, ops.SCORING, "large-run", F.struct("name"), F.col("_id"))
    shown = ops.unread_results(rows)
    assert shown.count() == 1500 and shown.select("result_id").distinct().count() == 1
    read = ops.mark_notified(rows, shown.select(F.col("result_id").alias("_id")))
    assert ops.unread_results(read).count() == 0


def test_an_empty_type_survives_a_snapshot(spark, tmp_path):
    _ledger(spark).limit(3).withColumn("type", F.lit("")).write.parquet(str(tmp_path / "old"))
    copy_ledger(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert {r.type for r in read_ledger(spark, str(tmp_path / "new")).collect()} == {""}


def test_messages_do_not_depend_on_partitions(spark):
    run = spark.range(50).select(F.col("id").cast("string").alias("_id"), F.lit("w").alias("website"),
                                 F.lit("m").alias("modifier"))
    bodies = [{(r.message_id, r.body) for r in outbox_ops.enrichment_messages(run.repartition(n), "r", 7).collect()}
              for n in (3, 5)]
    assert bodies[0] == bodies[1]
