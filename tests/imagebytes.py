"""Small PNG and BMP encoders for building test images with zlib and struct."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(pixels: np.ndarray, filter_type: int = 0) -> bytes:
    """PNG of an (H, W) gray, (H, W, 3) RGB or (H, W, 4) RGBA uint8 array."""
    arr = np.asarray(pixels, dtype=np.uint8)
    h, w = arr.shape[:2]
    channels = 1 if arr.ndim == 2 else arr.shape[2]
    color = {1: 0, 3: 2, 4: 6}[channels]
    rows = arr.reshape(h, w * channels).astype(int)
    raw = bytearray()
    prev = [0] * (w * channels)
    for y in range(h):
        line = list(rows[y])
        out = []
        for i, v in enumerate(line):
            a = line[i - channels] if i >= channels else 0
            b = prev[i]
            c = prev[i - channels] if i >= channels else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][filter_type]
            out.append((v - pred) & 0xFF)
        raw.append(filter_type)
        raw.extend(out)
        prev = line
    header = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(bytes(raw)))
            + _chunk(b"IEND", b""))


def encode_bmp(pixels: np.ndarray) -> bytes:
    """24-bit bottom-up BMP of an (H, W, 3) RGB uint8 array."""
    arr = np.asarray(pixels, dtype=np.uint8)
    h, w = arr.shape[:2]
    stride = ((24 * w + 31) // 32) * 4
    body = bytearray()
    for y in range(h - 1, -1, -1):
        row = arr[y, :, ::-1].tobytes()
        body.extend(row + b"\x00" * (stride - len(row)))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + bytes(body)
