"""What is still to be fetched: pages that enrichment and pictures that duplicate detection would use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.pixels import valid_picture
from clientele.operators.dedup import BLOCK


def missing_pages(candidates_with_urls: DataFrame, crawl: DataFrame) -> DataFrame:
    """URLs of enrichment candidates whose latest fetch brought no page, with the number of companies.

    Only whether a fetch has html is compared and shuffled, not the html.
    """
    fetched = (crawl.groupBy("url").agg(F.max_by(F.col("html").isNotNull(), "fetched_at").alias("has_page"))
               .where("has_page"))
    return (candidates_with_urls.groupBy("url").agg(F.count(F.lit(1)).alias("records"))
            .join(fetched, "url", "left_anti").select(F.lit("page").alias("kind"), "url", "records"))


def missing_avatars(merge_candidates: DataFrame, images: DataFrame) -> DataFrame:
    """Avatars without a usable picture, with the number of merge candidates that have a namesake.

    A candidate without a namesake has no duplicate, whatever it looks like.
    """
    blocks = merge_candidates.groupBy(*BLOCK, "avatar").agg(F.count(F.lit(1)).alias("n"))
    shared = blocks.groupBy(*BLOCK).agg(F.sum("n").alias("all")).where(F.col("all") >= 2).select(*BLOCK)
    usable = images.where(valid_picture()).select(F.col("origin").alias("url"))
    return (blocks.where(F.col("avatar") != "").join(shared, BLOCK, "left_semi")
            .groupBy(F.col("avatar").alias("url")).agg(F.sum("n").alias("records"))
            .join(usable, "url", "left_anti").select(F.lit("avatar").alias("kind"), "url", "records"))
