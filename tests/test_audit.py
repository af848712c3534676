"""Configuration audit and feature check on hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from clientele import schemas
from clientele.operators import audit as ops
from clientele.sources.collections import read_collection


def test_array_emptiness(spark):
    ch = spark.createDataFrame([("n", None, None), ("e", [], []), ("z", [None], [None]),
                                ("i", ["ghost"], ["m"])], schemas.CHANNELS)
    assert sorted(r["_id"] for r in ops.channels_without_integration(ch).collect()) == ["e", "n"]
    assert sorted(r["_id"] for r in ops.channels_without_members(ch).collect()) == ["e", "n"]


def test_brands_without_integration(spark):
    brands = spark.createDataFrame([("b1", "x"), ("b2", None), ("b3", "x "), ("B1", "y")],
                                   schemas.BRANDS)
    integ = spark.createDataFrame([("i1", "a", "b1"), ("i2", "a", "b1"), ("i3", "a", None),
                                   ("i4", "a", ""), ("i5", "a", "ghost"), ("i6", "a", "b3 ")],
                                  schemas.INTEGRATIONS)
    got = sorted(r["_id"] for r in ops.brands_without_integration(brands, integ).collect())
    assert got == ["B1", "b2", "b3"]


def test_suggestions_skip_or_keep_empty_checks(spark):
    ch = spark.createDataFrame([("c1", ["i"], ["m"])], schemas.CHANNELS)
    brands = spark.createDataFrame([("b1", "x")], schemas.BRANDS)
    integ = spark.createDataFrame([("i1", "a", "b1")], schemas.INTEGRATIONS)
    findings = ops.audit_findings(ch, brands, integ)
    assert ops.audit_suggestions(findings, spark).count() == 0
    legacy = {r.message: r.ids for r in ops.audit_suggestions(findings, spark, keep_empty=True).collect()}
    assert legacy == {"channelsWithoutIntegration": [], "channelsWithoutMembers": [],
                      "brandsWithoutIntegration": []}


def test_missing_collections(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_collection(spark, str(tmp_path), "tags", schemas.ID_ONLY)
    empty = read_collection(spark, str(tmp_path), "tags", schemas.ID_ONLY, missing_ok=True)
    assert empty.count() == 0


def test_all_fifteen_rules(spark):
    one_null = spark.createDataFrame([(None,)], schemas.ID_ONLY)
    empty = spark.createDataFrame([], schemas.ID_ONLY)
    cols = {name: (empty if i % 2 else one_null) for i, (name, _) in enumerate(ops.FEATURE_RULES)}
    got = {r.collection: r.message for r in ops.unused_features(cols, spark).collect()}
    assert got == {name: msg for i, (name, msg) in enumerate(ops.FEATURE_RULES) if i % 2}
    counts = {r.collection: r.n for r in ops.collection_counts(cols, spark).collect()}
    assert counts == {name: (0 if i % 2 else 1) for i, (name, _) in enumerate(ops.FEATURE_RULES)}
    payloads = ops.suggestion_payloads(spark.createDataFrame(
        [(m, f, ["x"]) for m, f in ops.AUDIT_CHECKS], "message string, id_field string, ids array<string>"))
    data = {r.message: r.data for r in payloads.collect()}
    assert data["brandsWithoutIntegration"] == '{"message":"brandsWithoutIntegration","brandIds":["x"]}'
    assert data["channelsWithoutMembers"] == '{"message":"channelsWithoutMembers","channelIds":["x"]}'


def test_collections_from_json_files(spark, tmp_path):
    from clientele.sources.collections import Tables

    folder = tmp_path / "tables"
    (folder / "channels.json").mkdir(parents=True)
    (folder / "channels.json" / "part-0.json").write_text(
        '{"_id": "c1", "integrationIds": [], "extra": 1}\n{"_id": "c2", "integrationIds": ["i"]}\n')
    t = Tables(spark, str(folder), fmt="json")
    ch = t.read("channels", schemas.CHANNELS)
    assert ch.columns == ["_id", "integrationIds", "memberIds"]
    assert sorted(r["_id"] for r in ops.channels_without_integration(ch).collect()) == ["c1"]
    assert t.read("tags", schemas.ID_ONLY, missing_ok=True).count() == 0


def test_unreadable_collection_fails_the_check(spark, tmp_path):
    from clientele.plans import audit as plans

    folder = tmp_path / "tables"
    folder.mkdir()
    (folder / "tags.parquet").write_bytes(b"not parquet at all")  # deliberately broken file
    with pytest.raises(Exception):
        plans.collection_counts(spark, str(folder)).collect()
