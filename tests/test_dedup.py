"""Duplicate detection on hand-built customers and images."""

from __future__ import annotations

import struct
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from clientele import schemas
from clientele.operators import dedup as ops
from clientele.sources.images import image_scan, read_image_files

from .conftest import sf_dir

BLACK = bytes([0] * 12)   # 2x2, 3 channels
WHITE = bytes([255] * 12)
X = bytes(range(12))
Y = bytes(reversed(range(12)))  # neither darker nor lighter than X


def cust(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_MERGING)


def imgs(spark, rows):
    return spark.createDataFrame(rows, schemas.IMAGES)


def img(origin, data, h=2, w=2, c=3):
    mode = {1: 0, 3: 16, 4: 24}.get(c, -1)
    return (origin, h, w, c, mode, data)


def groups(spark, c_rows, i_rows):
    cands = ops.merge_candidates(cust(spark, c_rows))
    cp = ops.candidate_pictures(cands, imgs(spark, i_rows))
    out = ops.duplicate_groups(cp)
    return sorted(tuple(r.customerIds) for r in out.collect())


def test_candidates_status_and_nulls(spark):
    rows = [("1", "A", "B", "u", None), ("2", "A", "B", "u", "deleted"), ("3", "A", "B", "u", "Deleted"),
            ("4", None, "B", "u", "Active"), ("5", "", "", "u", "Active"), ("6", "A", "B", None, "Active")]
    got = sorted(r["_id"] for r in ops.merge_candidates(cust(spark, rows)).collect())
    assert got == ["2", "5"]


def test_interleaved_avatars_form_two_groups(spark):
    c = [("1", "A", "B", "x", "Active"), ("2", "A", "B", "y", "Active"),
         ("3", "A", "B", "x2", "Active"), ("4", "A", "B", "y", "Active")]
    i = [img("x", X), img("y", Y), img("x2", X)]
    assert groups(spark, c, i) == [("1", "3"), ("2", "4")]


def test_blocks_are_exact_names(spark):
    c = [("1", "A B", "C", "x", "Active"), ("2", "A", "B C", "x", "Active"),
         ("3", "Ama", "X", "x", "Active"), ("4", "AMA", "X", "x", "Active")]
    assert groups(spark, c, [img("x", X)]) == []


def test_shape_matters(spark):
    c = [("1", "A", "B", "p", "Active"), ("2", "A", "B", "q", "Active")]
    i = [img("p", bytes(6), h=1, w=2), img("q", bytes(6), h=2, w=1)]
    assert groups(spark, c, i) == []


def test_channel_counts_normalise(spark):
    grey = bytes([7, 9, 11, 13])
    bgr = bytes([7, 7, 7, 9, 9, 9, 11, 11, 11, 13, 13, 13])
    bgra = bytes([7, 7, 7, 255, 9, 9, 9, 255, 11, 11, 11, 255, 13, 13, 13, 255])
    i = [img("g", grey, c=1), img("c", bgr), img("a", bgra, c=4)]
    scanned = {r.origin: bytes(r.data) for r in image_scan(imgs(spark, i)).collect()}
    assert scanned == {"g": bgr, "c": bgr, "a": bgr}
    c = [("1", "A", "B", "g", "Active"), ("2", "A", "B", "c", "Active"), ("3", "A", "B", "a", "Active")]
    assert groups(spark, c, i) == [("1", "2", "3")]


def test_invalid_images_match_nothing(spark):
    i = [("bad", -1, -1, -1, -1, b""), ("short", 2, 2, 3, 16, bytes(5)),
         ("bad2", -1, -1, -1, -1, b""), ("odd", 2, 2, 2, 8, bytes(8))]
    assert image_scan(imgs(spark, i)).count() == 0
    c = [("1", "A", "B", "bad", "Active"), ("2", "A", "B", "bad2", "Active"),
         ("3", "A", "B", "missing", "Active"), ("4", "A", "B", "missing", "Active")]
    assert groups(spark, c, i) == []


def test_groups_disjoint_and_partition_independent(spark):
    folder = sf_dir("sf0.01")
    cands = ops.merge_candidates(spark.read.schema(schemas.CUSTOMER_MERGING)
                                 .parquet(f"{folder}/customers.parquet"))
    images = spark.read.schema(schemas.IMAGES).parquet(f"{folder}/images.parquet")
    a = {tuple(r.customerIds) for r in ops.duplicate_groups(
        ops.candidate_pictures(cands, images)).collect()}
    b = {tuple(r.customerIds) for r in ops.duplicate_groups(
        ops.candidate_pictures(cands.repartition(7), images.repartition(3))).collect()}
    assert a == b
    members = [m for g in a for m in g]
    assert len(members) == len(set(members))


def _png(path, pixels_rgb, w, h):
    raw = b"".join(b"\x00" + bytes(v for px in pixels_rgb[y * w:(y + 1) * w] for v in px)
                   for y in range(h))

    def chunk(kind, data):
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body))

    head = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head)
                + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_image_files_decode_to_bgr(spark, tmp_path):
    px = [(255, 0, 0), (0, 255, 0), (0, 0, 255), (10, 20, 30)]
    _png(tmp_path / "a.png", px, 2, 2)
    _png(tmp_path / "b.png", px, 2, 2)
    (tmp_path / "c.png").write_bytes(b"not an image")  # deliberately broken file for the test
    rows = image_scan(read_image_files(spark, str(tmp_path))).collect()
    assert len(rows) == 2
    expect = bytes(v for r, g, b in px for v in (b, g, r))
    assert {bytes(r.data) for r in rows} == {expect}
    assert {(r.height, r.width) for r in rows} == {(2, 2)}


def _png_any(path, rows, w, h, color_type, channels):
    raw = b"".join(b"\x00" + bytes(v for px in rows[y * w:(y + 1) * w] for v in px[:channels])
                   for y in range(h))

    def chunk(kind, data):
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body))

    head = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head)
                + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_duplicates_from_image_files(spark, tmp_path):
    grey = [(v, v, v, 255) for v in (10, 20, 30, 40, 50, 60)]
    other = [(v, 0, 0, 255) for v in (10, 20, 30, 40, 50, 60)]
    _png_any(tmp_path / "grey.png", grey, 3, 2, 0, 1)      # 1 channel
    _png_any(tmp_path / "rgba.png", grey, 3, 2, 6, 4)      # the same picture with alpha
    _png_any(tmp_path / "rgb.png", grey, 3, 2, 2, 3)       # and as plain colour
    _png_any(tmp_path / "red.png", other, 3, 2, 2, 3)
    _png_any(tmp_path / "wide.png", grey, 2, 3, 2, 3)      # same bytes, other shape
    images = read_image_files(spark, str(tmp_path))
    origin = {r.origin.rsplit("/", 1)[1]: r.origin for r in images.select("origin").collect()}
    c = [("1", "A", "B", origin["grey.png"], "Active"), ("2", "A", "B", origin["rgba.png"], "Active"),
         ("3", "A", "B", origin["rgb.png"], "Active"), ("4", "A", "B", origin["red.png"], "Active"),
         ("5", "A", "B", origin["wide.png"], "Active")]
    cands = ops.merge_candidates(cust(spark, c))
    got = sorted(tuple(r.customerIds)
                 for r in ops.duplicate_groups(ops.candidate_pictures(cands, images)).collect())
    assert got == [("1", "2", "3")]


def test_a_corrupt_size_is_skipped_and_the_rest_still_match(spark):
    huge = 2**31 - 1  # a made-up damaged header
    c = [("1", "A", "B", "p", "Active"), ("2", "A", "B", "q", "Active"), ("3", "A", "B", "r", "Active")]
    assert groups(spark, c, [img("p", X), img("q", X), img("r", X, h=huge, w=huge)]) == [("1", "2")]
