"""The writing jobs over the given tables: what lands in the ledger and the outbox."""

from __future__ import annotations

import datetime as dt
import json
import math

from clientele.plans import audit, dedup, enrich, scoring
from clientele.plans.common import Outputs
from clientele.sources.ledger import read_ledger, read_outbox

from .conftest import rows_of_spark, sf_dir

NOW = dt.datetime(2026, 12, 31, 23, 0, 0)


def _messages(df):
    return {r.message: r for r in df.collect()}


def test_suggestion_upsert_and_legacy(spark):
    folder = sf_dir("sf0.01")
    given = read_ledger(spark, f"{folder}/job_results.parquet")
    found = _messages(audit.integration_emptiness(spark, folder))
    nxt = audit.suggestion_upsert(spark, folder, now=NOW)
    assert nxt.count() == given.count() + len(
        [m for m in found if given.where(f"type = 'suggestion' and data like '%{m}%'").count() == 0])
    for r in nxt.where("type = 'suggestion'").collect():
        data = json.loads(r.data)
        if data["message"] in found:
            ids = data.get("channelIds", data.get("brandIds"))
            assert ids == found[data["message"]].ids and r.is_notified is False
    untouched = given.where("type <> 'suggestion'")
    assert rows_of_spark(untouched) == rows_of_spark(nxt.where("type <> 'suggestion'"))
    legacy = audit.suggestion_upsert_legacy(spark, folder, now=NOW)
    old = {r["_id"]: r.data for r in given.where("type = 'suggestion'").collect()}
    for r in legacy.where("type = 'suggestion'").collect():
        if r["_id"] in old:
            assert r.data == old[r["_id"]]


def test_daily_audit_is_repeatable(spark, tmp_path):
    folder = sf_dir("sf0.01")
    a = audit.run_daily_audit(spark, folder, str(tmp_path / "a"), now=NOW)
    b = audit.run_daily_audit(spark, folder, str(tmp_path / "b"), now=NOW)
    assert rows_of_spark(a) == rows_of_spark(b)
    messages = {r.message for r in a.collect()}
    assert set(_messages(audit.feature_suggestion(spark, folder))) <= messages
    assert set(_messages(audit.integration_emptiness(spark, folder))) <= messages
    assert all(r.is_notified is False for r in a.collect() if r.message in messages
               and r.created_at == NOW)


def test_merge_outbox_one_message_per_group(spark):
    folder = sf_dir("sf0.01")
    groups = {tuple(r.customerIds) for r in dedup.merge_groups(spark, folder).collect()}
    out = dedup.notification_outbox(spark, folder).collect()
    bodies = [json.loads(r.body) for r in out]
    assert {tuple(b["customerIds"]) for b in bodies} == groups
    assert all(b["action"] == "mergeCustomers" for b in bodies)
    assert len({r.message_id for r in out}) == len(out) == len(groups)


def test_scoring_and_enrichment_outboxes(spark):
    folder = sf_dir("sf0.01")
    n = scoring.scoring_results(spark, folder).count()
    msgs = scoring.scoring_outbox(spark, folder, per_message=100).collect()
    assert len(msgs) == math.ceil(n / 100)
    assert sum(len(json.loads(m.body)["scoreMap"]) for m in msgs) == n
    k = enrich.enrichment_results(spark, folder).count()
    msgs = enrich.enrichment_outbox(spark, folder, per_message=40).collect()
    assert len(msgs) == max(1, math.ceil(k / 40))
    entries = [e for m in msgs for e in json.loads(m.body)["results"]]
    assert len(entries) == k
    assert all(None not in e["modifier"].values() for e in entries)


def test_jobs_rerun_add_nothing(spark, tmp_path):
    folder = sf_dir("sf0.01")
    outputs = Outputs(ledger=str(tmp_path / "ledger"), outbox=str(tmp_path / "outbox"))
    for _ in range(2):
        scoring.run_customer_scoring(spark, folder, outputs, "run-1", now=NOW)
        dedup.run_merge_customers(spark, folder, outputs, "run-1", now=NOW)
        enrich.run_fill_company_info(spark, folder, outputs, "run-1", now=NOW)
    led = read_ledger(spark, outputs.ledger)
    roots = led.where("parent_id is null").collect()
    assert sorted(r.type for r in roots) == ["customerScoring", "fillCompanyInfo", "mergeCustomers"]
    for r in roots:
        assert json.loads(r.data)["count"] == led.where(f"parent_id = '{r['_id']}'").count()
    out = read_outbox(spark, outputs.outbox)
    assert out.count() == out.select("message_id").distinct().count()


def test_result_detail_marks_shown_rows_read(spark, tmp_path):
    from clientele.plans import results

    folder = sf_dir("sf0.01")
    given = {r["_id"]: r for r in read_ledger(spark, f"{folder}/job_results.parquet").collect()}
    roots = [i for i, r in given.items() if r.parent_id is None][:5]
    detail = results.run_result_detail(spark, folder, str(tmp_path / "next"), ids=roots + ["nope"])
    assert sorted(r["_id"] for r in detail.collect()) == sorted(roots)
    nxt = {r["_id"]: r for r in read_ledger(spark, str(tmp_path / "next")).collect()}
    assert set(nxt) == set(given)
    for i, r in nxt.items():
        want = True if i in roots else given[i].is_notified
        assert r.is_notified == want
        assert (r.data, r.type, r.parent_id, r.created_at) == \
            (given[i].data, given[i].type, given[i].parent_id, given[i].created_at)
