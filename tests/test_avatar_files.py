"""Decoding of downloaded avatar files: colour types, row filters and damage.

The files are written here byte by byte, some damaged on purpose.
"""

from __future__ import annotations

import random
import struct
import zlib

import pytest

from clientele import schemas
from clientele.functions.png import CHANNELS, SIGNATURE, decode
from clientele.operators import dedup as ops
from clientele.plans import dedup
from clientele.session import new_work_dir
from clientele.sources.images import decode_files, renewed_images

from .conftest import rows_of_duckdb, rows_of_spark, sf_dir

H, W = 7, 5


def chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def nearest(a: int, b: int, c: int) -> int:
    p = a + b - c
    return min((abs(p - a), 0, a), (abs(p - b), 1, b), (abs(p - c), 2, c))[2]


def filtered(rows: list[bytes], bpp: int, kinds: list[int]) -> bytes:
    out, above = b"", bytes(len(rows[0]))
    for row, kind in zip(rows, kinds):
        line = []
        for i, v in enumerate(row):
            a, b, c = (row[i - bpp] if i >= bpp else 0), above[i], (above[i - bpp] if i >= bpp else 0)
            line.append((v - [0, a, b, (a + b) // 2, nearest(a, b, c)][kind]) % 256)
        out += bytes([kind, *line])
        above = row
    return out


def png(colour: int, pixels: list[list[tuple]], kinds=(0,), palette=None, parts=1, h=H, w=W, **header) -> bytes:
    rows = [bytes(v for p in row for v in p) for row in pixels]
    packed = zlib.compress(filtered(rows, CHANNELS[colour], [kinds[i % len(kinds)] for i in range(h)]))
    cut = -(-len(packed) // parts)
    fields = {"depth": 8, "packing": 0, "filters": 0, "interlaced": 0} | header
    head = struct.pack(">IIBBBBB", w, h, fields["depth"], colour, *list(fields.values())[1:])
    return (SIGNATURE + chunk(b"IHDR", head) + chunk(b"tEXt", b"made\0up") + (chunk(b"PLTE", palette) if palette else b"")
            + b"".join(chunk(b"IDAT", packed[i:i + cut]) for i in range(0, len(packed), cut)) + chunk(b"IEND", b""))


def picture(colour: int, seed: int = 1) -> list[list[tuple]]:
    rng = random.Random(seed)
    return [[tuple(rng.randrange(256) for _ in range(CHANNELS[colour])) for _ in range(W)] for _ in range(H)]


@pytest.mark.parametrize("kinds", [(0,), (1,), (2,), (3,), (4,), (4, 3, 0, 1, 2)])
@pytest.mark.parametrize("colour", [0, 2, 4, 6])
def test_every_colour_type_and_row_filter(colour, kinds):
    pixels = picture(colour)
    bgr = bytes(v for row in pixels for p in row for v in (p[2::-1] if len(p) > 2 else p[:1] * 3))
    assert decode(png(colour, pixels, kinds, parts=3)) == (H, W, bgr)


def test_the_same_picture_in_other_encodings():
    grey = [[(v,) for (v,) in row] for row in picture(0)]
    levels = bytes(v for i in range(256) for v in (i, i, i))
    same = [png(0, grey), png(3, grey, palette=levels), png(2, [[p * 3 for p in row] for row in grey], (4,)),
            png(4, [[(*p, 9) for p in row] for row in grey], (1,)), png(6, [[(*p * 3, 0) for p in row] for row in grey])]
    assert len({decode(one) for one in same}) == 1 and decode(same[0])


def test_damaged_files_give_no_picture():
    whole = png(2, picture(2), (4,), parts=2)
    assert decode(whole)
    for i in range(len(whole)):
        assert decode(whole[:i]) is None
        assert decode(whole[:i] + bytes([whole[i] ^ 1]) + whole[i + 1:]) is None
    few = bytes(range(30))
    odd = [None, b"", b"<html>not found</html>", png(3, picture(0), palette=few), png(3, picture(0)),
           png(2, picture(2), depth=16), png(2, picture(2), interlaced=1), png(2, picture(2), w=W + 1),
           png(2, picture(2)[:-1], h=H - 1)[:-12], SIGNATURE + chunk(b"IEND", b"")]
    assert [decode(one) for one in odd] == [None] * len(odd)
    # a header that claims far more pixels than the file holds costs no memory
    huge = SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", 2**31 - 1, 2**31 - 1, 8, 6, 0, 0, 0))
    assert decode(huge + chunk(b"IDAT", zlib.compress(b"")) + chunk(b"IEND", b"")) is None


def test_decoded_files_feed_duplicate_detection(spark):
    grey = picture(0)
    files = spark.createDataFrame([("u1.gif", "text/html", png(0, grey)), ("u2", None, png(2, [[p * 3 for p in r] for r in grey])),
                                   ("u3", "image/png", png(0, grey)[:-1]), ("u4", None, None)], schemas.AVATAR_FILES)
    people = spark.createDataFrame([(str(i), "A", "B", f"u{i}" + ".gif" * (i == 1), "Active") for i in range(1, 5)],
                                   schemas.CUSTOMER_MERGING)
    decoded = decode_files(files)
    groups = ops.duplicate_groups(ops.candidate_pictures(ops.merge_candidates(people), decoded))
    assert [r.customerIds for r in groups.collect()] == [["1", "2"]]
    old = spark.createDataFrame([("u2", 1, 1, 1, 0, b"x"), ("u3", 1, 1, 1, 0, b"y")], schemas.IMAGES)
    assert {(r.origin, r.height) for r in renewed_images(old, decoded).collect()} == {("u1.gif", H), ("u2", H), ("u3", 1)}


def test_next_images_hold_new_and_old_pictures(spark):
    folder, target = sf_dir("sf0.01"), new_work_dir(spark, "next_images").removeprefix("file:")
    decoded = {r.origin for r in dedup.run_decode_avatars(spark, folder, target).collect()}
    files = rows_of_duckdb(f"SELECT url, content IS NOT NULL AND octet_length(content) > 0 FROM '{folder}/avatar_files.parquet'",
                           folder)
    assert 0.5 * len(files) < len(decoded) < sum(full for _, full in files)
    before = {r[0] for r in rows_of_duckdb("SELECT origin FROM images", folder)}
    after = [r.origin for r in spark.read.parquet(f"{target}/images.parquet").collect()]
    assert len(after) == len(set(after)) and set(after) == before | decoded
    assert rows_of_spark(dedup.decode_avatars(spark, folder).select("nChannels").distinct()) == [(3,)]
