"""Customer scoring on small hand-built tables, including odd rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientele import schemas
from clientele.functions import profile
from clientele.operators import scoring as ops


def customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_SCORING)


def links(spark, rows):
    return spark.createDataFrame(
        [(f"l{i}",) + tuple(r) for i, r in enumerate(rows)], schemas.CONFORMITIES)


def scored(spark, cust_rows, link_rows, legacy=False):
    act = ops.customer_activity(customers(spark, cust_rows), links(spark, link_rows))
    return {r["_id"]: r for r in ops.with_scores(act, legacy=legacy).collect()}


def test_full_profile_with_activity(spark):
    c = [("a", None, "Ann", "Lee", "555", "a@x", {"email": "v@x"})]
    link_rows = ([("customer", "a", "deal", "d1")] * 2 + [("customer", "a", "ticket", "t1")]
                 + [("customer", "a", "task", f"k{i}") for i in range(3)])
    r = scored(spark, c, link_rows)["a"]
    assert r.score == 21 + 100 + 30 + 60
    assert r.explanation["totalDeals"] == "+100"
    assert sum(int(v) for v in r.explanation.values()) == r.score
    legacy = scored(spark, c, link_rows, legacy=True)["a"]
    assert legacy.explanation["totalDeals"] == "+50"  # fifty per ticket in legacy mode
    assert legacy.score == r.score


def test_presence_rules(spark):
    c = [("blank", None, "", None, None, None, {}),
         ("space", None, " ", None, None, None, None),
         ("nullval", None, None, None, None, None, {"email": None})]
    s = scored(spark, c, [])
    assert s["blank"].score == 0 and s["blank"].name == ""
    assert s["space"].score == 5 and s["space"].name == "First name:  "
    assert s["nullval"].score == 1
    assert s["nullval"].name == 'Visitor contact info: {"email":null}'
    assert set(s["blank"].explanation) == {"totalDeals", "totalTickets", "totalTasks"}
    assert s["blank"].explanation["totalTasks"] == "+0"


def test_label_sorts_map_keys_and_keeps_unicode(spark):
    c = [("u", None, "Émile", None, None, None, {"z": "1", "a": "é"})]
    label = scored(spark, c, [])["u"].name
    assert label == 'Visitor contact info: {"a":"é","z":"1"}First name: Émile'


def test_links_case_direction_and_repeats(spark):
    c = [("a", None, None, None, None, None, None)]
    link_rows = [("customer", "a", "deal", "d1"), ("customer", "a", "deal", "d1"),
                 ("customer", "a", "Deal", "d2"), ("deal", "d3", "customer", "a"),
                 ("customer", None, "deal", "d4"), ("customer", "ghost", "task", "k")]
    r = scored(spark, c, link_rows)["a"]
    assert (r.totalDeals, r.totalTickets, r.totalTasks) == (2, 0, 0)
    counts = {r.customerId: r for r in ops.link_counts(links(spark, link_rows)).collect()}
    assert counts[None].totalDeals == 1 and counts["ghost"].totalTasks == 1


def test_changed_scores_rules(spark):
    c = [("neg", -5, "A", None, None, None, None), ("zero", 0, "A", None, None, None, None),
         ("same", 10, "A", "B", None, None, None), ("null", None, "A", None, None, None, None),
         ("fell", 7, None, None, None, None, None)]
    res = {r["_id"]: r for r in ops.score_customers(customers(spark, c), links(spark, [])).collect()}
    assert set(res) == {"null"}
    assert res["null"].score == 5


def test_rescoring_after_applying_scores_is_empty(spark):
    c = [(f"c{i}", None, "A" if i % 2 else None, "B", None, None, None) for i in range(20)]
    link_rows = [("customer", f"c{i % 7}", ["deal", "ticket", "task"][i % 3], "x") for i in range(40)]
    cust = customers(spark, c)
    lk = links(spark, link_rows)
    first = ops.score_customers(cust, lk)
    applied = (cust.join(first.select("_id", F.col("score").cast("int").alias("new")), "_id", "left")
               .withColumn("profileScore", F.coalesce("new", "profileScore")).drop("new"))
    assert ops.score_customers(applied.select(*cust.columns), lk).count() == 0


name = st.one_of(st.none(), st.sampled_from(["", " ", "Ann", "é"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(name, name, name, name,
                          st.one_of(st.none(), st.just({}), st.just({"k": None}))),
                min_size=1, max_size=8),
       st.lists(st.tuples(st.integers(0, 7), st.sampled_from(["deal", "ticket", "task", "x"])),
                max_size=20))
def test_explanation_sums_to_score(spark, profiles, link_specs):
    c = [(f"c{i}", None) + p[:4] + (p[4],) for i, p in enumerate(profiles)]
    c = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in c]
    link_rows = [("customer", f"c{i}", kind, "r") for i, kind in link_specs]
    for r in scored(spark, c, link_rows).values():
        assert sum(int(v[1:]) for v in r.explanation.values()) == r.score
        assert 0 <= r.points <= 21


def test_profile_points_expression_is_builtin(spark):
    df = customers(spark, [("a", None, "x", None, None, None, None)])
    plan = df.select(profile.profile_points()).select("*")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
