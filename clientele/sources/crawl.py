"""The crawl log: every fetch of a web page, reduced to the current version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_page_fetch(crawl: DataFrame) -> DataFrame:
    """The latest fetch per URL, all columns unchanged.

    ``max_by`` combines map-side, so a URL fetched many times sends one
    partial row per task through the shuffle, and repeated identical
    records collapse.  A failed latest fetch (NULL html) is kept as it is.
    """
    latest = (crawl.groupBy("url")
              .agg(F.max_by(F.struct("fetched_at", "status", "html"), "fetched_at").alias("r")))
    return latest.select("url", "r.fetched_at", "r.status", "r.html")
