"""Profile completeness as column expressions.

A string field counts as present when it is non-NULL and non-empty
(whitespace counts); ``visitorContactInfo`` counts when it is a map with at
least one entry, even an entry whose value is NULL.  Everything here is a
built-in expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Profile fields in the order labels and explanations list them, with the
# points each adds and the prefix the readable label puts before its value.
PROFILE_FIELDS = (
    ("visitorContactInfo", 1, "Visitor contact info: "),
    ("firstName", 5, "First name: "),
    ("lastName", 5, "Last name: "),
    ("primaryEmail", 5, "Primary email: "),
    ("primaryPhone", 5, "Primary phone: "),
)

# Points per linked record, and the explanation key that shows them.
ACTIVITY_WEIGHTS = (
    ("totalTasks", "tasks", 20),
    ("totalTickets", "tickets", 30),
    ("totalDeals", "deals", 50),
)

MAP_FIELD = "visitorContactInfo"


def present(field: str) -> Column:
    """True when the profile field is filled in (never NULL)."""
    c = F.col(field)
    test = F.size(c) > 0 if field == MAP_FIELD else F.length(c) > 0
    return F.coalesce(test, F.lit(False))


def profile_points() -> Column:
    """0..21 points for profile completeness, as an int."""
    total = F.lit(0)
    for field, weight, _ in PROFILE_FIELDS:
        total = total + F.when(present(field), F.lit(weight)).otherwise(F.lit(0))
    return total.cast("int")


def total_score(deals: str = "totalDeals", tickets: str = "totalTickets",
                tasks: str = "totalTasks") -> Column:
    """Profile points plus 20 per task, 30 per ticket and 50 per deal, as bigint."""
    return (profile_points().cast("bigint")
            + F.col(tasks).cast("bigint") * 20
            + F.col(tickets).cast("bigint") * 30
            + F.col(deals).cast("bigint") * 50)


def _plus(points: Column) -> Column:
    return F.concat(F.lit("+"), points.cast("bigint").cast("string"))


def score_explanation(*, legacy: bool = False, deals: str = "totalDeals",
                      tickets: str = "totalTickets", tasks: str = "totalTasks") -> Column:
    """Map from factor to the points it adds, such as ``'+5'``.

    Present profile fields appear with their weight; the three activity
    totals always appear, ``'+0'`` included.  ``legacy`` reproduces the
    legacy explanation, whose deals entry shows fifty points per ticket.
    """
    pairs = []
    for field, weight, _ in PROFILE_FIELDS:
        pairs += [F.lit(field), F.when(present(field), F.lit(f"+{weight}"))]
    counts = {"tasks": F.col(tasks), "tickets": F.col(tickets), "deals": F.col(deals)}
    for key, kind, weight in ACTIVITY_WEIGHTS:
        n = counts["tickets"] if (legacy and kind == "deals") else counts[kind]
        pairs += [F.lit(key), _plus(F.coalesce(n, F.lit(0)).cast("bigint") * weight)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def contact_info_json(field: str = MAP_FIELD) -> Column:
    """The map as compact JSON with keys in code-point order."""
    c = F.col(field)
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(c))))


def customer_label() -> Column:
    """Readable label: each present field's prefix and value, no separator."""
    parts = []
    for field, _, prefix in PROFILE_FIELDS:
        value = contact_info_json(field) if field == MAP_FIELD else F.col(field)
        parts.append(F.when(present(field), F.concat(F.lit(prefix), value)))
    return F.concat_ws("", *parts)
