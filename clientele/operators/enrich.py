"""Company enrichment: logo and description patches from crawled home pages.

Candidates are companies without an avatar that name a website.  Each
website becomes a URL, the crawl log is reduced to the latest fetch of the
URLs candidates need (the semi join runs before the reduction, so unrelated
pages are never shuffled), each page is parsed once, and the patch is built
with column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.html_meta import page_metadata
from clientele.functions.urls import website_url
from clientele.sources.crawl import latest_page_fetch

MODIFIER = "struct<avatar:string,description:string>"


def enrichment_candidates(companies: DataFrame) -> DataFrame:
    """Companies with a NULL avatar and a non-empty ``links['website']``, as ``(_id, website)``."""
    website = F.col("links").getItem("website")
    return (companies.where(F.col("avatar").isNull() & website.isNotNull() & (website != ""))
            .select("_id", website.alias("website")))


def with_urls(candidates: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Add the fetch URL of each candidate's website."""
    return candidates.select("_id", "website", website_url(F.col("website"), legacy=legacy)
                             .alias("url"))


def current_pages(crawl: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Latest fetch per URL with non-NULL html, optionally only for ``urls``."""
    if urls is not None:
        crawl = crawl.join(urls.select("url").distinct(), "url", "left_semi")
    return latest_page_fetch(crawl).where(F.col("html").isNotNull())


def company_pages(candidates_with_urls: DataFrame, crawl: DataFrame) -> DataFrame:
    """Candidates with the html of their URL's current page; no page, no row."""
    pages = current_pages(crawl, candidates_with_urls).select("url", "html")
    return candidates_with_urls.join(pages, "url").select("_id", "website", "url", "html")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``(url, meta)`` with the parsed metadata struct of each page."""
    return pages.select("url", page_metadata(F.col("url"), F.col("html")).alias("meta"))


def page_metadata_columns(parsed: DataFrame) -> DataFrame:
    m = F.col("meta")
    return parsed.select("url", m["has_icon"].alias("has_icon"), m["icon_href"].alias("icon_href"),
                         m["has_description"].alias("has_description"),
                         m["og_description"].alias("og_description"),
                         m["has_title"].alias("has_title"), m["og_title"].alias("og_title"))


def company_modifier(candidates_with_urls: DataFrame, crawl: DataFrame, *,
                     legacy: bool = False) -> DataFrame:
    """The patch per company, ``(_id, website, modifier)``, ``website`` being the URL.

    Default rules: the avatar is the icon href resolved against the URL, the
    description the first non-empty of og:description and og:title, and a
    company is kept when either is set.

    ``legacy`` applies the legacy rules: the avatar is the website as
    typed followed by the raw href; the description is og:description, or
    og:title when that is empty; a company without an og:description tag,
    with an icon lacking href, or whose used tag lacks content is dropped.
    """
    pages = current_pages(crawl, candidates_with_urls).select("url", "html")
    parsed = parsed_pages(pages)
    m = F.col("meta")
    joined = candidates_with_urls.join(parsed, "url")
    if not legacy:
        avatar = m["icon_url"]
        description = F.coalesce(F.nullif(m["og_description"], F.lit("")),
                                 F.nullif(m["og_title"], F.lit("")))
        return (joined.select("_id", F.col("url").alias("website"),
                              F.struct(avatar.alias("avatar"), description.alias("description"))
                              .alias("modifier"))
                .where(F.col("modifier.avatar").isNotNull()
                       | F.col("modifier.description").isNotNull()))
    use_title = (m["og_description"] == "") & m["has_title"]
    description = F.when(use_title, m["og_title"]).otherwise(m["og_description"])
    keep = (m["has_description"]
            & ~(m["has_icon"] & m["icon_href"].isNull())
            & m["og_description"].isNotNull()
            & ~(use_title & m["og_title"].isNull()))
    avatar = F.when(m["has_icon"], F.concat(F.col("website"), m["icon_href"]))
    return (joined.where(F.coalesce(keep, F.lit(False)))
            .select("_id", F.col("url").alias("website"),
                    F.struct(avatar.alias("avatar"), description.alias("description"))
                    .alias("modifier")))
