"""Decoding of PNG pictures with 8 bits per sample into B,G,R bytes."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Bytes per pixel of each colour type: grey, colour, palette, grey with alpha, colour with alpha.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PALETTE = 3


class Damaged(Exception):
    """The bytes are no complete picture of a supported kind."""


def _chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Type and data of each chunk up to the closing one; checksums must fit."""
    if not content.startswith(SIGNATURE):
        raise Damaged("no PNG file")
    at, kind = len(SIGNATURE), b""
    while kind != b"IEND":
        if at + 12 > len(content):
            raise Damaged("cut off")
        size, kind = struct.unpack_from(">I4s", content, at)
        data = content[at + 8:at + 8 + size]
        if at + 12 + size > len(content) or zlib.crc32(kind + data) != int.from_bytes(content[at + 8 + size:at + 12 + size]):
            raise Damaged("cut off or changed")
        yield kind, data
        at += 12 + size


def _inflate(parts: list[bytes], size: int) -> bytes:
    """The ``size`` bytes packed in ``parts``; never makes more, whatever the file claims or holds."""
    packed, stream = b"".join(parts), zlib.decompressobj()
    if size > 1032 * len(packed):  # no byte can hold more
        raise Damaged("too few pixels")
    try:
        raw = stream.decompress(packed, size + 1)
        if len(raw) == size and not stream.eof:  # the checksum at the end may still be unread
            raw += stream.decompress(stream.unconsumed_tail, 1)
    except zlib.error as err:
        raise Damaged("bad pixel data") from err
    if len(raw) != size or not stream.eof:
        raise Damaged("wrong number of pixels")
    return raw


def _unfilter(rows: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Undoes the row filters.

    Each byte was stored as a difference from its neighbours on the left and
    above, so all pixels of one diagonal can be restored together.
    """
    if kinds.max() == 0:
        return rows
    height, width, channels = rows.shape
    done = np.zeros((height + 1, width + 1, channels), np.int32)  # with a border of zeros above and on the left
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = done[y + 1, x], done[y, x + 1], done[y, x]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y, None], [0, left, up, (left + up) // 2, nearest])
        done[y + 1, x + 1] = (rows[y, x] + guess) & 255
    return done[1:, 1:].astype(np.uint8)


def decode(content: bytes | None) -> tuple[int, int, bytes] | None:
    """Height, width and B,G,R bytes of a picture, or None if the file is not a complete one.

    Grey levels count for all three colours, palette entries are looked up,
    and alpha is dropped without blending.  Interlaced pictures and other bit
    depths are not supported.
    """
    try:
        return _decode(content or b"")
    except Damaged:
        return None


def _decode(content: bytes) -> tuple[int, int, bytes]:
    header, palette, parts, before = None, None, [], b""
    for kind, data in _chunks(content):
        if (header is None) != (kind == b"IHDR"):
            raise Damaged("the header comes first and once")
        if kind == b"IHDR":
            if len(data) != 13:
                raise Damaged("bad header")
            header = struct.unpack(">IIBBBBB", data)
        elif kind == b"PLTE":
            if palette is not None or parts or not data or len(data) % 3 or len(data) > 768:
                raise Damaged("bad palette")
            palette = np.frombuffer(data, np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            if parts and before != kind:
                raise Damaged("pixel data in several places")
            parts.append(data)
        elif kind != b"IEND" and not kind[0] & 32:
            raise Damaged("unknown chunk that matters")
        before = kind
    width, height, depth, colour, packing, filters, interlaced = header
    if not (width and height) or depth != 8 or colour not in CHANNELS or packing or filters or interlaced:
        raise Damaged("not supported")
    channels = CHANNELS[colour]
    raw = np.frombuffer(_inflate(parts, height * (1 + width * channels)), np.uint8).reshape(height, -1)
    if raw[:, 0].max() > 4:
        raise Damaged("unknown row filter")
    pixels = _unfilter(raw[:, 1:].reshape(height, width, channels), raw[:, 0])
    if colour == PALETTE:
        if palette is None or pixels.max() >= len(palette):
            raise Damaged("colour outside the palette")
        pixels = palette[pixels[..., 0]]
    colours = pixels[..., 2::-1] if pixels.shape[2] >= 3 else np.repeat(pixels[..., :1], 3, axis=2)
    return height, width, np.ascontiguousarray(colours).tobytes()
