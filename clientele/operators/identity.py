"""Customer records of one person, and what merging them would have to decide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.operators.components import components


def contact_evidence(customers: DataFrame) -> DataFrame:
    """``(_id, kind, value)`` for each comparable email and phone number of customers not deleted.

    Emails are compared in lower case without spaces around them, phone
    numbers by their digits alone.
    """
    values = F.array(
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("primaryEmail")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.regexp_replace("primaryPhone", "[^0-9]", "").alias("value")))
    return (customers.where(F.col("status") != "Deleted").select("_id", F.inline(values))
            .where(F.col("value") != ""))


def customer_identities(customers: DataFrame, merge_members: DataFrame) -> DataFrame:
    """Each record of a person with several records: ``(_id, person_id)``.

    Records are linked by an equal email, an equal phone number, or a merge
    group (``merge_members``: ``anchor_id``, ``_id``), also through other
    records.  Whatever a value is shared by links to the smallest id that has
    it, so links grow with the records, not with their pairs.
    """
    evidence = contact_evidence(customers)
    first = (evidence.groupBy("kind", "value").agg(F.min("_id").alias("a"), F.max("_id").alias("last"))
             .where("a <> last").drop("last"))
    links = (evidence.join(first, ["kind", "value"]).select("a", F.col("_id").alias("b"))
             .unionByName(merge_members.select(F.col("anchor_id").alias("a"), F.col("_id").alias("b"))))
    return components(links).withColumnRenamed("root", "person_id")


def merge_conflicts(customers: DataFrame, merge_members: DataFrame) -> DataFrame:
    """Contact details in which a merge group disagrees: ``(anchor_id, field, value, members)``.

    NULL and empty values disagree with nothing; others are compared as they
    are.  ``members`` counts the customers of the group with that value.
    """
    contacts = F.map_entries(F.coalesce("visitorContactInfo", F.create_map().cast("map<string,string>")))
    details = F.concat(
        F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))
                  for name in ("primaryEmail", "primaryPhone")]),
        F.transform(contacts, lambda e: F.struct(F.concat(F.lit("visitorContactInfo."), e["key"]).alias("field"),
                                                 e["value"].alias("value"))))
    values = (customers.join(merge_members, "_id").select("anchor_id", F.inline(details)).where(F.col("value") != "")
              .groupBy("anchor_id", "field", "value").agg(F.count(F.lit(1)).alias("members")))
    torn = (values.groupBy("anchor_id", "field").agg(F.min("value").alias("least"), F.max("value").alias("most"))
            .where("least <> most").select("anchor_id", "field"))
    return values.join(torn, ["anchor_id", "field"]).select("anchor_id", "field", "value", "members")
