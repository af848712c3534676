"""Records of one person, and the details in which duplicates disagree."""

from __future__ import annotations

import random
import re

import pytest

from clientele import schemas
from clientele.operators import identity as ops
from clientele.operators.components import components
from clientele.plans import dedup, identity

from .conftest import sf_dir


def grouped(pairs) -> dict:
    """Smallest id reachable from each id that is linked to another one, by following links one by one."""
    near: dict = {}
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [] if start in roots else [start]
        while todo:
            at = todo.pop()
            if at not in roots:
                roots[at] = start
                todo.extend(near[at])
    return roots


@pytest.mark.parametrize("pairs", [
    [], [("a", "a"), (None, "b")], [(f"{i:03}", f"{i + 1:03}") for i in range(60)],
    [("hub", f"{i}") for i in range(50)] + [("7", "x"), ("x", "a"), ("q", "r")],
    [(str(random.Random(i).randrange(90)), str(random.Random(-i - 1).randrange(90))) for i in range(70)],
], ids=["none", "empty", "chain", "hub", "random"])
def test_components(spark, pairs):
    found = components(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert len(found) == len({r._id for r in found})
    assert {r._id: r.root for r in found} == grouped(pairs)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_identities_follow_every_kind_of_link(spark, sf):
    folder = sf_dir(sf)
    pairs = [(r.anchor_id, r._id) for r in dedup.duplicate_members(spark, folder).collect()]
    first: dict = {}
    for r in spark.read.schema(schemas.CUSTOMER_CONTACTS).parquet(f"{folder}/customers.parquet").collect():
        if r.status not in (None, "Deleted"):
            keys = ("email", (r.primaryEmail or "").lower().strip(" ")), ("phone", re.sub("[^0-9]", "", r.primaryPhone or ""))
            pairs += [(first.setdefault(key, r._id), r._id) for key in keys if key[1]]
    found = identity.customer_identities(spark, folder).collect()
    assert {r._id: r.person_id for r in found} == grouped(pairs) and len(found) == len({r._id for r in found})


# The people below are made up for the tests.
def customers(spark, *rows):
    return spark.createDataFrame([(i, email, phone, info, status) for i, email, phone, info, status in rows],
                                 schemas.CUSTOMER_CONTACTS)


def test_a_chain_mixes_emails_phones_and_merges(spark):
    people = customers(
        spark, ("d", " Ann@x.org", None, None, "Active"), ("c", "ann@X.org ", "+1 (23) 4", None, "Active"),
        ("b", None, "1234", None, "Active"), ("x", "ann@x.org", "1234", None, "Deleted"), ("y", "ann@x.org", "1234", None, None),
        ("e", "", "none", None, "Active"), ("f", " ", "-", None, "Active"), ("g", "ann@x.org\t", None, None, "Active"))
    merges = spark.createDataFrame([("a", "a"), ("a", "b")], "anchor_id string, _id string")
    found = {r._id: r.person_id for r in ops.customer_identities(people, merges).collect()}
    assert found == dict.fromkeys("abcd", "a")


def test_conflicts_list_each_value(spark):
    people = customers(
        spark, ("a", "x@x", "1", {"fax": "5", "site": "s"}, "Active"), ("b", "X@x", "", {"fax": "6"}, "Active"),
        ("c", "x@x", None, {"fax": None, "site": "s"}, "Active"), ("d", "other", "2", None, "Active"))
    merges = spark.createDataFrame([("a", i) for i in "abc"], "anchor_id string, _id string")
    assert sorted(map(tuple, ops.merge_conflicts(people, merges).collect())) == [
        ("a", "primaryEmail", "X@x", 1), ("a", "primaryEmail", "x@x", 2),
        ("a", "visitorContactInfo.fax", "5", 1), ("a", "visitorContactInfo.fax", "6", 1)]
