"""Customer scoring operators.

The score of a customer is its profile completeness plus points for the
deals, tickets and tasks it links to.  Links are counted in one aggregation
before they meet the customers, so the join sees one row per customer and a
customer holding a large share of all links costs nothing extra: the count
is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions import profile

CUSTOMER = "customer"
# relType values counted as activity, and the count column each one feeds
LINK_KINDS = (("deal", "totalDeals"), ("ticket", "totalTickets"), ("task", "totalTasks"))


def scorable_customers(customers: DataFrame) -> DataFrame:
    """Customers whose stored score is positive or missing.

    A stored score of 0 or below is never recomputed.
    """
    p = F.col("profileScore")
    return customers.where(p.isNull() | (p > 0))


def customer_links(conformities: DataFrame) -> DataFrame:
    """Links that start at a customer, with a 1-or-NULL flag per counted kind."""
    rel = F.col("relType")
    return (conformities.where(F.col("mainType") == CUSTOMER)
            .select("_id", "mainTypeId",
                    *[F.when(rel == kind, F.lit(1)).alias(kind) for kind, _ in LINK_KINDS]))


def link_counts(conformities: DataFrame, *, only_counted: bool = False) -> DataFrame:
    """Deals, tickets and tasks per customer id, in one pass over the links.

    Every link row counts, repeats included.  ``only_counted`` drops links
    of other kinds before the shuffle; use it when ids whose links are all
    of other kinds are not needed (they would count zeros).
    """
    rel = F.col("relType")
    links = conformities.where(F.col("mainType") == CUSTOMER)
    if only_counted:
        links = links.where(rel.isin(*[k for k, _ in LINK_KINDS]))
    return (links.groupBy(F.col("mainTypeId").alias("customerId"))
            .agg(*[F.count(F.when(rel == kind, F.lit(1))).alias(name)
                   for kind, name in LINK_KINDS]))


def customer_activity(customers: DataFrame, conformities: DataFrame) -> DataFrame:
    """Every customer with its three link totals (0 without links).

    Links to unknown or NULL customer ids fall away in the join.
    """
    counts = link_counts(conformities, only_counted=True)
    joined = customers.join(counts, customers["_id"] == counts["customerId"], "left")
    return joined.select(
        *[customers[c] for c in customers.columns],
        *[F.coalesce(counts[name], F.lit(0)).cast("bigint").alias(name)
          for _, name in LINK_KINDS])


def with_scores(activity: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Add ``points``, ``score``, ``explanation`` and ``name`` to customer activity."""
    return activity.select(
        "*",
        profile.profile_points().alias("points"),
        profile.total_score().alias("score"),
        profile.score_explanation(legacy=legacy).alias("explanation"),
        profile.customer_label().alias("name"),
    )


def changed_scores(scored: DataFrame) -> DataFrame:
    """Scored rows whose new score is positive and differs from the stored one.

    A stored NULL always differs; a score that fell to 0 is not reported.
    """
    s, p = F.col("score"), F.col("profileScore")
    return scored.where((s > 0) & ~p.eqNullSafe(s))


def score_customers(customers: DataFrame, conformities: DataFrame, *,
                    legacy: bool = False) -> DataFrame:
    """The scoring job's result: ``(_id, name, score, explanation)`` per changed customer."""
    activity = customer_activity(scorable_customers(customers), conformities)
    return (changed_scores(with_scores(activity, legacy=legacy))
            .select("_id", "name", "score", "explanation"))
