"""Accepted proposals as single changes of values, and tables with these changes made.

A change is one row: ``collection``, the ``_id`` of the changed row, the
``field``, and its ``old_value`` and ``new_value`` as text.  The next tables
are derived from the changes alone, so the list tells all that will differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE = ["collection", "_id", "field", "old_value", "new_value"]

#: Where a link names a customer: the id's field and the field that tells its type.
LINK_ENDS = (("mainTypeId", "mainType"), ("relTypeId", "relType"))


def _change(collection: str, field: str, old: Column, new: Column) -> list[Column]:
    return [F.lit(collection).alias("collection"), F.col("_id"), F.lit(field).alias("field"),
            old.cast("string").alias("old_value"), new.cast("string").alias("new_value")]


def score_changes(scores: DataFrame) -> DataFrame:
    """New scores of customers: ``scores`` holds ``_id``, ``profileScore`` as stored and ``score``."""
    return scores.select(*_change("customers", "profileScore", F.col("profileScore"), F.col("score")))


def merge_changes(members: DataFrame, customers: DataFrame, conformities: DataFrame) -> DataFrame:
    """Merges: each member of a group but its anchor is deleted, and its links move to the anchor.

    ``members`` holds ``anchor_id`` and ``_id``.  Links of other types that
    happen to carry a member's id stay.  Links that become equal are kept.
    """
    gone = members.where("_id <> anchor_id").select(F.col("_id").alias("gone_id"), "anchor_id")
    deleted = (customers.join(gone, F.col("_id") == F.col("gone_id"))
               .select(*_change("customers", "status", F.col("status"), F.lit("Deleted"))))
    moved = [conformities.where(F.col(kind) == "customer").join(gone, F.col(end) == F.col("gone_id"))
             .select(*_change("conformities", end, F.col(end), F.col("anchor_id"))) for end, kind in LINK_ENDS]
    return reduce(DataFrame.unionByName, moved, deleted)


def company_changes(patches: DataFrame, companies: DataFrame) -> DataFrame:
    """Avatars and descriptions that ``patches`` (``_id``, ``modifier``) give companies; NULL ones change nothing."""
    patched = companies.join(patches.select("_id", "modifier"), "_id")
    parts = []
    for field in ("avatar", "description"):
        old = F.col(field) if field in companies.columns else F.lit(None)
        new = F.col("modifier")[field]
        parts.append(patched.where(new.isNotNull() & ~new.eqNullSafe(old)).select(*_change("companies", field, old, new)))
    return parts[0].unionByName(parts[1])


def with_changes(table: DataFrame, changes: DataFrame, collection: str, fields: dict[str, str]) -> DataFrame:
    """``table`` with the changes of its ``collection`` made.

    ``fields`` gives the type of each field that may change; one that the
    table lacks is added.  Rows meet their changes on the unique ``_id``, so no
    key is hot however many links a customer has.
    """
    new = (changes.where(F.col("collection") == collection).groupBy(F.col("_id").alias("changed_id"))
           .agg(*[F.max(F.when(F.col("field") == f, F.col("new_value"))).alias(f"new_{f}") for f in fields]))
    joined = table.join(new, F.col("_id") == F.col("changed_id"), "left")
    names = [*table.columns, *(f for f in fields if f not in table.columns)]

    def value(name: str) -> Column:
        if name not in fields:
            return F.col(name)
        old = F.col(name) if name in table.columns else F.lit(None)
        return F.coalesce(F.col(f"new_{name}").cast(fields[name]), old).alias(name)

    return joined.select(*map(value, names))
