"""Pixel expressions: validity, B,G,R normalisation, fingerprints.

Decoded images arrive with 1, 3 or 4 interleaved channels.  Comparison works
on 3-channel B,G,R bytes: a grey byte g becomes g,g,g and a fourth (alpha)
byte is dropped.  The rewrite runs on the hex form with regular
expressions, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_picture(height: str = "height", width: str = "width", channels: str = "nChannels",
                  data: str = "data") -> Column:
    """True for a decodable image whose byte count fits its shape."""
    h, w, c, d = F.col(height), F.col(width), F.col(channels), F.col(data)
    ok = ((h >= 1) & (w >= 1) & c.isin(1, 3, 4)
          # a corrupt header may name a size beyond any number type: its product is null
          & (F.octet_length(d).cast("bigint") == F.try_multiply(F.try_multiply(h.cast("bigint"), w.cast("bigint")), c)))
    return F.coalesce(ok, F.lit(False))


def bgr_bytes(channels: str = "nChannels", data: str = "data") -> Column:
    """Row-major B,G,R bytes, three per pixel, whatever the stored channel count."""
    c, d = F.col(channels), F.col(data)
    hexed = F.hex(d)
    return (F.when(c == 3, d)
            .when(c == 1, F.unhex(F.regexp_replace(hexed, "(..)", "$1$1$1")))
            .when(c == 4, F.unhex(F.regexp_replace(hexed, "(......)..", "$1"))))


def fingerprint(bgr: Column) -> Column:
    """SHA-256 of the B,G,R bytes as 32 raw bytes; equal pictures, equal prints."""
    return F.unhex(F.sha2(bgr, 256))
