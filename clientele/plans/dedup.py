"""Duplicate detection: customers with the same name and the same avatar picture.

``run_merge_customers`` proposes each group as a merge: it records an
unread parent and one ``{name, avatar}`` child per group in the ledger and
queues one ``mergeCustomers`` message per group.  It changes no customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele import schemas
from clientele.operators import dedup as ops
from clientele.operators import ledger as ledger_ops
from clientele.operators import outbox as outbox_ops
from clientele.plans.common import Outputs, tables
from clientele.sources.collections import collection_path, ensure_apart
from clientele.sources.images import decode_files, renewed_images
from clientele.sources.images import image_scan as _image_scan
from clientele.sources.ledger import append_ledger_rows, append_outbox, read_outbox


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = tables(spark, tables_dir).read("customers", schemas.CUSTOMER_MERGING)
    return ops.merge_candidates(customers)


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).read("images", schemas.IMAGES)


def _cand_pics(spark: SparkSession, tables_dir: str, with_pixels: bool = False,
               with_ids: bool = True) -> DataFrame:
    return ops.candidate_pictures(_candidates(spark, tables_dir), _images(spark, tables_dir),
                                  with_pixels=with_pixels, with_ids=with_ids)


def merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candidates(spark, tables_dir)


def name_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.name_blocks(_candidates(spark, tables_dir))


def image_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _image_scan(_images(spark, tables_dir))


def decode_avatars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly downloaded avatar files as pictures under their URL, ready for duplicate detection."""
    return decode_files(tables(spark, tables_dir).read("avatar_files", schemas.AVATAR_FILES))


def run_decode_avatars(spark: SparkSession, tables_dir: str, next_dir: str) -> DataFrame:
    """Decodes the downloaded avatar files and writes the next ``images`` to the new folder ``next_dir``.

    A new picture replaces the one its URL had; a file that cannot be decoded
    leaves it as it was.  Returns the decoded pictures.
    """
    ensure_apart(tables_dir, next_dir)
    decoded = decode_avatars(spark, tables_dir).checkpoint(eager=True)
    renewed_images(_images(spark, tables_dir), decoded).write.mode("errorifexists").parquet(
        collection_path(next_dir, "images"))
    return decoded


def customer_avatars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_avatars(_candidates(spark, tables_dir), _images(spark, tables_dir))


def picture_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.picture_classes(_images(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_groups(_cand_pics(spark, tables_dir)).select("anchor_id", "customerIds")


def duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_members(_candidates(spark, tables_dir),
                                 _cand_pics(spark, tables_dir, with_ids=False))


def merge_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.merge_summaries(_cand_pics(spark, tables_dir, with_ids=False))


def merge_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's result: ``(anchor_id, customerIds, name, avatar)`` per group."""
    return ops.duplicate_groups(_cand_pics(spark, tables_dir))


def run_merge_customers(spark: SparkSession, tables_dir: str, outputs: Outputs, run_id: str, *,
                        now: _dt.datetime | None = None) -> DataFrame:
    """Find duplicate groups, record them in the ledger and queue one message each.

    Nothing is written to the ledger when there are no groups.  A rerun
    with the same ``run_id`` adds no rows and no messages.
    """
    groups = merge_groups(spark, tables_dir).checkpoint(eager=True)
    rows = ledger_ops.result_rows(groups, ledger_ops.MERGE, run_id,
                                  payload=F.struct("name", "avatar"), key=F.col("anchor_id"),
                                  now=now)
    append_ledger_rows(spark, rows, outputs.ledger,
                       [ledger_ops.run_parent_id(run_id, ledger_ops.MERGE)], ledger_ops.MERGE)
    append_outbox(spark, outbox_ops.merge_messages(groups, run_id), outputs.outbox, run_id)
    return groups


def merge_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_merge_customers(spark, tables_dir, Outputs.fresh(spark, "merge_customers"),
                               run_id="merge_customers")


def notification_outbox(spark: SparkSession, tables_dir: str, *,
                        run_id: str = "notification_outbox") -> DataFrame:
    """Merge proposal messages of one duplicate-detection run, as stored in the outbox."""
    outputs = Outputs.fresh(spark, "notification_outbox")
    run_merge_customers(spark, tables_dir, outputs, run_id)
    return read_outbox(spark, outputs.outbox)


# DuckDB SQL stating the results (for tests).  Pictures are compared through their B,G,R bytes,
# rebuilt here with byte-level string functions independent of the Spark path.
_CANDIDATES = """
  SELECT _id, firstName, lastName, avatar, status FROM customers
  WHERE status <> 'Deleted' AND firstName IS NOT NULL AND lastName IS NOT NULL
    AND avatar IS NOT NULL"""

_BGR = """
  SELECT origin, height, width,
         CASE nChannels
           WHEN 3 THEN hex(data)
           WHEN 1 THEN regexp_replace(hex(data), '(..)', '\\1\\1\\1', 'g')
           WHEN 4 THEN regexp_replace(hex(data), '(......)..', '\\1', 'g') END AS bgr_hex
  FROM images
  WHERE height >= 1 AND width >= 1 AND nChannels IN (1, 3, 4)
    AND octet_length(data) = height * width * nChannels"""

MERGE_CANDIDATES_SQL = _CANDIDATES

NAME_BLOCKS_SQL = f"""
SELECT firstName, lastName, list_sort(list(_id)) AS memberIds
FROM ({_CANDIDATES}) GROUP BY firstName, lastName HAVING count(*) >= 2"""

IMAGE_SCAN_SQL = f"""
SELECT origin, height, width, 3 AS nChannels, unhex(bgr_hex) AS data FROM ({_BGR})"""

CUSTOMER_AVATARS_SQL = f"""
SELECT c._id, c.firstName, c.lastName, c.avatar, p.height, p.width, unhex(p.bgr_hex) AS data
FROM ({_CANDIDATES}) c JOIN ({_BGR}) p ON p.origin = c.avatar"""

_GROUPS = f"""
  SELECT min(c._id) AS anchor_id, list_sort(list(c._id)) AS customerIds,
         arg_min(c.firstName || ' ' || c.lastName, c._id) AS name, arg_min(c.avatar, c._id) AS avatar
  FROM ({_CANDIDATES}) c JOIN ({_BGR}) p ON p.origin = c.avatar
  GROUP BY c.firstName, c.lastName, p.height, p.width, p.bgr_hex HAVING count(*) >= 2"""

DUPLICATE_GROUPS_SQL = f"SELECT anchor_id, customerIds FROM ({_GROUPS})"

MERGE_SUMMARIES_SQL = f"SELECT anchor_id, name, avatar FROM ({_GROUPS})"

MERGE_CUSTOMERS_SQL = f"SELECT anchor_id, customerIds, name, avatar FROM ({_GROUPS})"

PICTURE_CLASSES_SQL = f"""
SELECT origin, min(origin) OVER (PARTITION BY height, width, bgr_hex) AS class_origin
FROM ({_BGR})"""

DUPLICATE_MEMBERS_SQL = f"""
SELECT anchor_id, unnest(customerIds) AS _id FROM ({_GROUPS})"""
