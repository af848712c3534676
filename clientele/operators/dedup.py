"""Duplicate customer detection by name and avatar picture.

Candidates are blocked on their exact ``(firstName, lastName)`` and folded
to one row per block and avatar URL before anything else, so the very
large blank-name block whose members share the default avatar becomes a
single row.  Each image is normalised and fingerprinted once and joined to
those rows, so pixels never travel through a shuffle.  Two candidates are
duplicates when their block, picture shape and fingerprint agree; a group
is one aggregation over that key, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.pixels import fingerprint
from clientele.sources.images import image_scan

BLOCK = ["firstName", "lastName"]
PICTURE = ["height", "width", "fp"]


def merge_candidates(customers: DataFrame) -> DataFrame:
    """Customers not deleted (exact ``'Deleted'``; NULL status excluded) with names and avatar."""
    return customers.where(
        (F.col("status") != "Deleted") & F.col("firstName").isNotNull()
        & F.col("lastName").isNotNull() & F.col("avatar").isNotNull()
    ).select("_id", "firstName", "lastName", "avatar", "status")


def name_blocks(candidates: DataFrame) -> DataFrame:
    """Blocks of two or more candidates sharing an exact name, with sorted member ids."""
    return (candidates.groupBy(*BLOCK)
            .agg(F.count(F.lit(1)).alias("__n"), F.array_sort(F.collect_list("_id")).alias("memberIds"))
            .where(F.col("__n") >= 2).drop("__n"))


def pictures(images: DataFrame, *, with_pixels: bool = False) -> DataFrame:
    """``(origin, height, width, fp[, data])`` for every valid image."""
    scanned = image_scan(images)
    cols = ["origin", "height", "width", fingerprint(F.col("data")).alias("fp")]
    if with_pixels:
        cols.append("data")
    return scanned.select(*cols)


def customer_avatars(candidates: DataFrame, images: DataFrame) -> DataFrame:
    """Candidates with the B,G,R pixels of their avatar; those without a picture drop out."""
    pics = image_scan(images).select("origin", "height", "width", "data")
    return (candidates.join(pics, candidates["avatar"] == pics["origin"])
            .select("_id", "firstName", "lastName", "avatar", "height", "width", "data"))


def avatar_blocks(candidates: DataFrame, *, with_ids: bool = True) -> DataFrame:
    """Candidates folded to one row per ``(firstName, lastName, avatar)``.

    ``first_id`` and ``last_id`` are the smallest and largest ids, ``n`` the
    number of candidates and ``ids`` their ids.  Folding before the picture
    join turns the many customers sharing one avatar URL (the default
    picture) into one row, so the join has no hot key and moves one
    fingerprint per URL and block.
    """
    aggs = [F.min("_id").alias("first_id"), F.max("_id").alias("last_id"),
            F.count(F.lit(1)).alias("n")]
    if with_ids:
        aggs.append(F.collect_list("_id").alias("ids"))
    return candidates.groupBy(*BLOCK, "avatar").agg(*aggs)


def candidate_pictures(candidates: DataFrame, images: DataFrame, *,
                       with_pixels: bool = False, with_ids: bool = True) -> DataFrame:
    """Avatar blocks joined to the fingerprint (and pixels if asked) of their avatar.

    One row per ``(firstName, lastName, avatar)`` with a valid picture.
    """
    pics = pictures(images, with_pixels=with_pixels)
    blocks = avatar_blocks(candidates, with_ids=with_ids)
    return blocks.join(pics, blocks["avatar"] == pics["origin"]).drop("origin")


def _group_aggs() -> list:
    return [F.sum("n").alias("__n"), F.min("first_id").alias("anchor_id"),
            F.min_by("avatar", "first_id").alias("avatar")]


def _name() -> F.Column:
    return F.concat(F.col("firstName"), F.lit(" "), F.col("lastName")).alias("name")


def duplicate_groups(cand_pics: DataFrame) -> DataFrame:
    """Groups of two or more candidates with one block and one picture.

    ``(anchor_id, customerIds, name, avatar)``: the anchor is the smallest
    id, ``customerIds`` lists all members ascending, and name and avatar are
    the anchor's.
    """
    return (cand_pics.groupBy(*BLOCK, *PICTURE)
            .agg(*_group_aggs(), F.array_sort(F.flatten(F.collect_list("ids"))).alias("customerIds"))
            .where(F.col("__n") >= 2)
            .select("anchor_id", "customerIds", _name(), "avatar"))


def merge_summaries(cand_pics: DataFrame) -> DataFrame:
    """``(anchor_id, name, avatar)`` per group, from counts and minima only (no lists)."""
    return (cand_pics.groupBy(*BLOCK, *PICTURE).agg(*_group_aggs())
            .where(F.col("__n") >= 2).select("anchor_id", _name(), "avatar"))


def duplicate_members(candidates: DataFrame, cand_pics: DataFrame) -> DataFrame:
    """Row-level groups, ``(anchor_id, _id)`` per member, without per-group id lists.

    Group keys come from counts and minima (combined map-side); each
    ``(block, avatar)`` row learns its anchor by a join, and candidates join
    that on their own block and avatar, so no task holds a whole group.
    """
    rows = cand_pics.select(*BLOCK, "avatar", *PICTURE, "first_id", "n")
    keys = (rows.groupBy(*BLOCK, *PICTURE)
            .agg(F.sum("n").alias("__n"), F.min("first_id").alias("anchor_id"))
            .where(F.col("__n") >= 2).drop("__n"))
    avatar_anchor = rows.join(keys, BLOCK + PICTURE).select(*BLOCK, "avatar", "anchor_id")
    return candidates.join(avatar_anchor, BLOCK + ["avatar"]).select("anchor_id", "_id")


def picture_classes(images: DataFrame) -> DataFrame:
    """Each valid image origin with the smallest origin showing the same picture.

    A linear description of the "same picture" equivalence: two origins
    match exactly when they share a ``class_origin``.
    """
    pics = pictures(images)
    firsts = pics.groupBy(*PICTURE).agg(F.min("origin").alias("class_origin"))
    return pics.join(firsts, PICTURE).select("origin", "class_origin")
