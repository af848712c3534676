"""Company enrichment: propose a logo and a description for companies without an avatar.

``run_fill_company_info`` reads fetched pages only (it fetches nothing),
records one ledger child ``{_id, website, modifier}`` per patched company
and queues the patches as ``fillCompanyInfo`` messages, at least one per run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import schemas
from clientele.operators import enrich as ops
from clientele.operators import ledger as ledger_ops
from clientele.operators import outbox as outbox_ops
from clientele.plans.common import Outputs, tables
from clientele.sources.crawl import latest_page_fetch as _latest
from clientele.sources.ledger import append_ledger_rows, append_outbox, read_outbox


def _companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).read("companies", schemas.COMPANIES)


def _crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).read("crawl", schemas.CRAWL)


def _urls(spark: SparkSession, tables_dir: str, legacy: bool = False) -> DataFrame:
    return ops.with_urls(ops.enrichment_candidates(_companies(spark, tables_dir)), legacy=legacy)


def enrichment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.enrichment_candidates(_companies(spark, tables_dir))


def website_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _urls(spark, tables_dir)


def website_url_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _urls(spark, tables_dir, legacy=True)


def latest_page_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(_crawl(spark, tables_dir))


def company_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.company_pages(_urls(spark, tables_dir), _crawl(spark, tables_dir))


def company_pages_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.company_pages(_urls(spark, tables_dir, legacy=True), _crawl(spark, tables_dir))


def page_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Icon link and og: tags of every current crawled page."""
    return ops.page_metadata_columns(ops.parsed_pages(ops.current_pages(_crawl(spark, tables_dir))))


def company_modifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.company_modifier(_urls(spark, tables_dir), _crawl(spark, tables_dir))


def company_modifier_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patches under the legacy patch rules, with the anchored URL rule.

    The candidate URL here follows the anchored scheme test; only the patch
    rules are the legacy ones.
    """
    return ops.company_modifier(_urls(spark, tables_dir), _crawl(spark, tables_dir), legacy=True)


def enrichment_results(spark: SparkSession, tables_dir: str, *, legacy: bool = False) -> DataFrame:
    """The job's result ``(_id, website, modifier)``; ``legacy`` uses every legacy rule."""
    return ops.company_modifier(_urls(spark, tables_dir, legacy=legacy), _crawl(spark, tables_dir),
                                legacy=legacy)


def run_fill_company_info(spark: SparkSession, tables_dir: str, outputs: Outputs, run_id: str, *,
                          now: _dt.datetime | None = None, legacy: bool = False,
                          per_message: int = outbox_ops.MAX_PER_MESSAGE) -> DataFrame:
    """Build patches, record them in the ledger and queue them.

    The ledger gets nothing when there are no patches; the outbox always
    gets at least one message.  A rerun with the same ``run_id`` adds nothing.
    """
    results = enrichment_results(spark, tables_dir, legacy=legacy).checkpoint(eager=True)
    rows = ledger_ops.result_rows(results, ledger_ops.ENRICH, run_id,
                                  payload=F.struct("_id", "website", "modifier"),
                                  key=F.col("_id"), now=now)
    append_ledger_rows(spark, rows, outputs.ledger,
                       [ledger_ops.run_parent_id(run_id, ledger_ops.ENRICH)], ledger_ops.ENRICH)
    append_outbox(spark, outbox_ops.enrichment_messages(results, run_id, per_message),
                  outputs.outbox, run_id)
    return results


def fill_company_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_fill_company_info(spark, tables_dir, Outputs.fresh(spark, "fill_company_info"),
                                 run_id="fill_company_info")


def fill_company_info_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_fill_company_info(spark, tables_dir,
                                 Outputs.fresh(spark, "fill_company_info_legacy"),
                                 run_id="fill_company_info_legacy", legacy=True)


def enrichment_outbox(spark: SparkSession, tables_dir: str, *, run_id: str = "enrichment_outbox",
                      per_message: int = outbox_ops.MAX_PER_MESSAGE) -> DataFrame:
    """Patch messages of one enrichment run, ``max(1, ceil(n / m))`` of them, as stored.

    The results are final (checkpointed) before any message is appended.
    """
    outbox = Outputs.fresh(spark, "enrichment_outbox").outbox
    results = enrichment_results(spark, tables_dir).checkpoint(eager=True)
    append_outbox(spark, outbox_ops.enrichment_messages(results, run_id, per_message), outbox,
                  run_id)
    return read_outbox(spark, outbox)


# DuckDB SQL stating the results of the steps that need no HTML parsing (for tests).
ENRICHMENT_CANDIDATES_SQL = """
SELECT _id, links['website'] AS website FROM companies
WHERE avatar IS NULL AND links['website'] IS NOT NULL AND links['website'] <> ''"""

WEBSITE_URL_SQL = f"""
SELECT _id, website,
       CASE WHEN regexp_matches(website, '^https?://', 'i') THEN website
            ELSE 'http://' || website END AS url
FROM ({ENRICHMENT_CANDIDATES_SQL})"""

WEBSITE_URL_LEGACY_SQL = f"""
SELECT _id, website,
       CASE WHEN contains(website, 'http') THEN website ELSE 'http://' || website END AS url
FROM ({ENRICHMENT_CANDIDATES_SQL})"""

LATEST_PAGE_FETCH_SQL = """
SELECT DISTINCT ON (url) url, fetched_at, status, html FROM crawl ORDER BY url, fetched_at DESC"""

COMPANY_PAGES_SQL = f"""
SELECT w._id, w.website, w.url, p.html
FROM ({WEBSITE_URL_SQL}) w JOIN ({LATEST_PAGE_FETCH_SQL}) p USING (url)
WHERE p.html IS NOT NULL"""

COMPANY_PAGES_LEGACY_SQL = f"""
SELECT w._id, w.website, w.url, p.html
FROM ({WEBSITE_URL_LEGACY_SQL}) w JOIN ({LATEST_PAGE_FETCH_SQL}) p USING (url)
WHERE p.html IS NOT NULL"""
