"""Accepting all proposals: the listed changes are the difference of the tables, and nothing is left to merge."""

from __future__ import annotations

import duckdb
import pytest

from clientele import schemas
from clientele.operators import dedup as dedup_ops
from clientele.plans import accept, dedup, enrich, scoring
from clientele.session import new_work_dir

from .conftest import rows_of_duckdb, rows_of_spark, sf_dir


def values(path: str, fields: dict[str, str]) -> dict[tuple[str, str], str | None]:
    con = duckdb.connect()
    have = {r[0] for r in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()}
    cols = ", ".join(f"{f}::VARCHAR" if f in have else "NULL" for f in fields)
    rows = con.execute(f"SELECT _id, {cols} FROM read_parquet('{path}')").fetchall()
    return {(r[0], f): v for r in rows for f, v in zip(fields, r[1:])}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_changes_are_the_difference_and_leave_no_group(spark, sf):
    folder, target = sf_dir(sf), new_work_dir(spark, "accepted").removeprefix("file:")
    changes = accept.run_apply_results(spark, folder, target)
    rows = {(r.collection, r._id, r.field): (r.old_value, r.new_value) for r in changes.collect()}
    assert len(rows) == changes.count() > 0
    for name, fields in accept.CHANGED_FIELDS.items():
        before = values(f"{folder}/{name}.parquet", fields)
        after = values(f"{target}/{name}.parquet/*.parquet", fields)
        assert before.keys() == after.keys()
        assert {k: (v, after[k]) for k, v in before.items() if v != after[k]} == \
            {k[1:]: v for k, v in rows.items() if k[0] == name}
    # every proposal was accepted
    scores = scoring.changed_scores(spark, folder).collect()
    assert {(r._id, str(r.score)) for r in scores} == {(k[1], v[1]) for k, v in rows.items() if k[2] == "profileScore"}
    gone = {i: a for a, i in rows_of_duckdb(dedup.DUPLICATE_MEMBERS_SQL, folder) if a != i}
    assert gone.keys() == {k[1] for k, v in rows.items() if k[2] == "status" and v[1] == "Deleted"}
    assert all(gone[old] == new for (c, *_), (old, new) in rows.items() if c == "conformities")
    patches = {(r._id, f): r.modifier[f] for r in enrich.enrichment_results(spark, folder).collect()
               for f in ("avatar", "description") if r.modifier[f] is not None}
    assert patches == {k[1:]: v[1] for k, v in rows.items() if k[0] == "companies"}
    # the next run of duplicate detection finds nothing
    customers = spark.read.schema(schemas.CUSTOMER_MERGING).parquet(f"{target}/customers.parquet")
    images = spark.read.schema(schemas.IMAGES).parquet(f"{folder}/images.parquet")
    found = dedup_ops.candidate_pictures(dedup_ops.merge_candidates(customers), images, with_ids=False)
    assert rows_of_spark(dedup_ops.merge_summaries(found)) == []


def test_links_move_only_where_they_name_a_customer(spark):
    from clientele.operators import changes as ops
    members = spark.createDataFrame([("a", "a"), ("a", "b")], "anchor_id string, _id string")
    customers = spark.createDataFrame([("a", "Active"), ("b", "Active")], "_id string, status string")
    links = spark.createDataFrame(
        [("1", "customer", "b", "deal", "b"), ("2", "company", "b", "customer", "b"), ("3", "customer", "b", "customer", "b"),
         ("4", "Customer", "b", None, "b"), ("5", "customer", "a", "deal", "d"), ("6", "customer", None, "deal", "d")],
        schemas.CONFORMITIES)
    rows = ops.merge_changes(members, customers, links)
    assert rows_of_spark(rows) == sorted([
        ("customers", "b", "status", "Active", "Deleted"), ("conformities", "1", "mainTypeId", "b", "a"),
        ("conformities", "2", "relTypeId", "b", "a"), ("conformities", "3", "mainTypeId", "b", "a"),
        ("conformities", "3", "relTypeId", "b", "a")], key=repr)
    moved = ops.with_changes(links, rows, "conformities", accept.CHANGED_FIELDS["conformities"])
    assert [tuple(r)[1:] for r in moved.orderBy("_id").collect()][:3] == [
        ("customer", "a", "deal", "b"), ("company", "b", "customer", "a"), ("customer", "a", "customer", "a")]


def test_the_next_tables_never_touch_those_being_read(spark):
    folder = sf_dir("sf0.001")
    for target in (folder, f"{folder}/next", folder.rsplit("/", 1)[0]):
        with pytest.raises(ValueError):
            accept.run_apply_results(spark, folder, target)
