"""Decoding of PNG and BMP file bytes into RGB arrays.

Used inside Arrow-batched tasks: each call turns one file's bytes into a
``(height, width, 3)`` uint8 array. The format is chosen from the bytes, never
from the file name. RGBA drops alpha and gray values are repeated on the three
channels. Anything else - truncated data, unknown formats, empty files - raises
``ImageDecodeError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class ImageDecodeError(ValueError):
    """The bytes are not a decodable PNG or BMP image."""


def decode_rgb(data: bytes) -> np.ndarray:
    """Decode PNG or BMP bytes to a (height, width, 3) uint8 RGB array.

    Headers of corrupt files can contradict the data in any way, so whatever
    reading them runs into is reported as an ``ImageDecodeError``.
    """
    if not data:
        raise ImageDecodeError("empty file")
    try:
        if data[:8] == PNG_SIGNATURE:
            return _decode_png(data)
        if data[:2] == b"BM":
            return _decode_bmp(data)
    except (ValueError, IndexError, struct.error, MemoryError, OverflowError) as exc:
        raise exc if isinstance(exc, ImageDecodeError) else ImageDecodeError(f"corrupt image: {exc}") from exc
    raise ImageDecodeError("not a PNG or BMP image")


def is_decodable(data: bytes | None) -> bool:
    if data is None:
        return False
    try:
        decode_rgb(data)
        return True
    except ImageDecodeError:
        return False


# ---------------------------------------------------------------- PNG

_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _png_chunks(data: bytes):
    pos = 8
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length or pos + 12 + length > len(data):
            raise ImageDecodeError("truncated PNG chunk")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length
    raise ImageDecodeError("PNG without IEND")


def _unfilter_diagonals(rows: np.ndarray, kinds: np.ndarray, channels: int) -> np.ndarray:
    """Undo any mix of row filters, one diagonal of pixels at a time.

    A pixel needs its neighbours to the left, above and above left, which all
    lie on earlier diagonals, so the pixels of one diagonal are independent.
    """
    height, width = rows.shape[0], rows.shape[1] // channels
    line = rows.reshape(height, width, channels)
    out = np.zeros((height + 1, width + 1, channels), np.int16)  # with an empty row above and column before
    for d in range(height + width - 1):
        y = np.arange(max(0, d - width + 1), min(height, d + 1))
        x = d - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        guess = left + up - corner
        a, b, c = abs(guess - left), abs(guess - up), abs(guess - corner)
        paeth = np.where((a <= b) & (a <= c), left, np.where(b <= c, up, corner))
        kind = kinds[y][:, None]
        out[y + 1, x + 1] = (line[y, x] + np.choose(kind, [0, left, up, (left + up) >> 1, paeth])) & 0xFF
    return out[1:, 1:].astype(np.uint8).reshape(height, -1)


def _unfilter(raw: bytes, height: int, stride: int, channels: int) -> np.ndarray:
    need = height * (stride + 1)
    if len(raw) < need:
        raise ImageDecodeError("PNG pixel data is truncated")
    lines = np.frombuffer(raw[:need], dtype=np.uint8).reshape(height, stride + 1)
    kinds, rows = lines[:, 0], lines[:, 1:]
    if kinds.max() > 4:
        raise ImageDecodeError(f"unknown PNG filter {kinds.max()}")
    if kinds.max() > 2:
        return _unfilter_diagonals(rows, kinds, channels)
    out = np.zeros((height, stride), dtype=np.uint8)
    for y in range(height):
        if kinds[y] == 1:
            out[y] = np.cumsum(rows[y].reshape(-1, channels), axis=0, dtype=np.uint8).reshape(-1)
        else:
            out[y] = rows[y] + out[y - 1] if kinds[y] and y else rows[y]
    return out


def _decode_png(data: bytes) -> np.ndarray:
    header, idat, palette = None, [], None
    for kind, body in _png_chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise ImageDecodeError("bad IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise ImageDecodeError("PNG without IHDR or IDAT")
    width, height, depth, color, _, _, interlace = header
    if width == 0 or height == 0 or depth != 8 or interlace != 0 or color not in _PNG_CHANNELS:
        raise ImageDecodeError("unsupported PNG layout")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise ImageDecodeError(f"corrupt PNG data: {exc}") from exc
    channels = _PNG_CHANNELS[color]
    px = _unfilter(raw, height, width * channels, channels).reshape(height, width, channels)
    if color == 3:
        if palette is None or int(px.max()) >= len(palette):
            raise ImageDecodeError("bad PNG palette")
        return palette[px[:, :, 0]]
    if channels in (1, 2):
        return np.repeat(px[:, :, :1], 3, axis=2)
    return np.ascontiguousarray(px[:, :, :3])


# ---------------------------------------------------------------- BMP


def _decode_bmp(data: bytes) -> np.ndarray:
    if len(data) < 30:
        raise ImageDecodeError("truncated BMP header")
    offset, header_size = struct.unpack("<II", data[10:18])
    if header_size < 12 or len(data) < 14 + header_size:
        raise ImageDecodeError("truncated BMP header")
    if header_size == 12:
        width, height, _, bpp = struct.unpack("<HHHH", data[18:26])
        compression = 0
    else:
        width, height, _, bpp, compression = struct.unpack("<iiHHI", data[18:34])
    top_down = height < 0
    height = abs(height)
    if width <= 0 or height == 0 or compression not in (0, 3) or bpp not in (8, 24, 32):
        raise ImageDecodeError("unsupported BMP layout")
    stride = ((bpp * width + 31) // 32) * 4
    end = offset + stride * height
    if len(data) < end:
        raise ImageDecodeError("BMP pixel data is truncated")
    rows = np.frombuffer(data[offset:end], dtype=np.uint8).reshape(height, stride)
    if not top_down:
        rows = rows[::-1]
    if bpp == 8:
        table_at = 14 + header_size
        colors = (offset - table_at) // 4
        if colors <= 0:
            raise ImageDecodeError("BMP palette missing")
        table = np.frombuffer(data[table_at:table_at + colors * 4], dtype=np.uint8).reshape(-1, 4)
        idx = rows[:, :width]
        if int(idx.max()) >= len(table):
            raise ImageDecodeError("bad BMP palette index")
        return np.ascontiguousarray(table[idx][:, :, 2::-1])
    per = bpp // 8
    px = rows[:, :width * per].reshape(height, width, per)
    return np.ascontiguousarray(px[:, :, 2::-1])
