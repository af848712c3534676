"""Which customer records are one person, and what merging duplicates would have to decide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele import schemas
from clientele.operators import identity as ops
from clientele.plans.common import tables
from clientele.plans.dedup import DUPLICATE_MEMBERS_SQL, duplicate_members


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).read("customers", schemas.CUSTOMER_CONTACTS)


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that belong to one person by email, phone or name and picture, also through other records."""
    return ops.customer_identities(_contacts(spark, tables_dir), duplicate_members(spark, tables_dir))


def merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact detail in which the customers of a proposed merge disagree, with each value."""
    return ops.merge_conflicts(_contacts(spark, tables_dir), duplicate_members(spark, tables_dir))


# DuckDB SQL stating the results (for tests).
MERGE_CONFLICTS_SQL = f"""
WITH details AS (
  SELECT _id, 'primaryEmail' AS field, primaryEmail AS value FROM customers
  UNION ALL SELECT _id, 'primaryPhone', primaryPhone FROM customers
  UNION ALL SELECT _id, 'visitorContactInfo.' || e.key, e.value
    FROM (SELECT _id, unnest(map_entries(visitorContactInfo)) AS e FROM customers)),
found AS (
  SELECT anchor_id, field, value, count(*) AS members
  FROM details JOIN ({DUPLICATE_MEMBERS_SQL}) USING (_id) WHERE value <> '' GROUP BY ALL)
SELECT * FROM found QUALIFY count(*) OVER (PARTITION BY anchor_id, field) > 1"""
