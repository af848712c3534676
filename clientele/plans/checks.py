"""Gaps in the data that jobs pass over silently: broken references, and files still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele import schemas
from clientele.operators import dedup, enrich, fetching
from clientele.operators import references as ops
from clientele.plans.common import tables
from clientele.plans.dedup import MERGE_CANDIDATES_SQL
from clientele.plans.enrich import WEBSITE_URL_SQL


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References of links, integrations and channels to records that do not exist."""
    source = tables(spark, tables_dir)
    refs = ops.references(source.read("conformities", schemas.CONFORMITIES),
                          source.read("integrations", schemas.INTEGRATIONS), source.read("channels", schemas.CHANNELS))
    targets = [*ops.LINKED.values(), "integrations", "brands"]
    return ops.broken_references(refs, {name: source.read(name, schemas.ID_ONLY) for name in targets})


def fetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and avatars to fetch before enrichment and duplicate detection can use them."""
    source = tables(spark, tables_dir)
    companies = enrich.with_urls(enrich.enrichment_candidates(source.read("companies", schemas.COMPANIES)))
    customers = dedup.merge_candidates(source.read("customers", schemas.CUSTOMER_MERGING))
    return fetching.missing_pages(companies, source.read("crawl", schemas.CRAWL)).unionByName(
        fetching.missing_avatars(customers, source.read("images", schemas.IMAGES)))


# DuckDB SQL stating the results (for tests).
_TARGETS = " UNION ALL ".join(f"SELECT '{t}' AS target, _id AS missing_id FROM {t}"
                              for t in (*ops.LINKED.values(), "integrations", "brands"))

_LINK_TARGET = "CASE {} " + " ".join(f"WHEN '{k}' THEN '{t}'" for k, t in ops.LINKED.items()) + " END"

BROKEN_REFERENCES_SQL = f"""
SELECT * FROM (
  SELECT 'conformities' AS collection, _id, 'mainTypeId' AS field, {_LINK_TARGET.format('mainType')} AS target,
         mainTypeId AS missing_id FROM conformities
  UNION ALL SELECT 'conformities', _id, 'relTypeId', {_LINK_TARGET.format('relType')}, relTypeId FROM conformities
  UNION ALL SELECT 'integrations', _id, 'brandId', 'brands', brandId FROM integrations
  UNION ALL SELECT DISTINCT 'channels', _id, 'integrationIds', 'integrations', unnest(integrationIds) FROM channels) r
WHERE target IS NOT NULL AND missing_id <> ''
  AND NOT EXISTS (FROM ({_TARGETS}) t WHERE t.target = r.target AND t.missing_id = r.missing_id)"""

FETCH_LIST_SQL = f"""
SELECT 'page' AS kind, url, count(*) AS records FROM ({WEBSITE_URL_SQL}) u
WHERE NOT EXISTS (FROM crawl c WHERE c.url = u.url AND c.html IS NOT NULL
                  AND c.fetched_at = (SELECT max(fetched_at) FROM crawl l WHERE l.url = u.url))
GROUP BY url
UNION ALL
SELECT 'avatar', avatar, count(*) FROM (
  SELECT avatar, count(*) OVER (PARTITION BY firstName, lastName) AS namesakes FROM ({MERGE_CANDIDATES_SQL}))
WHERE namesakes > 1 AND avatar <> '' AND avatar NOT IN (
  SELECT origin FROM images WHERE height >= 1 AND width >= 1 AND nChannels IN (1, 3, 4)
    AND octet_length(data) = height::HUGEINT * width * nChannels)
GROUP BY avatar"""
