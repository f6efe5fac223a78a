"""Minimal PNG decoding and encoding for small crest images, with NumPy and zlib.

Used inside Arrow-batched Spark tasks; one call handles one image file.
Decoding returns RGB pixels flattened onto a white background; encoding
writes an 8-bit RGB PNG.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel by PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


class NotAPng(ValueError):
    """The bytes are not a complete, decodable PNG image."""


def _chunks(data: bytes):
    if not data.startswith(PNG_SIGNATURE):
        raise NotAPng("missing signature")
    pos = len(PNG_SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise NotAPng("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + length]
        if len(body) != length or pos + 12 + length > len(data):
            raise NotAPng("truncated chunk")
        crc = struct.unpack(">I", data[pos + 8 + length : pos + 12 + length])[0]
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise NotAPng("bad checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: memoryview, width: int, height: int, bits: int, channels: int) -> np.ndarray:
    """Undo the per-scanline filters; returns rows of bytes (height x stride)."""
    bpp = max(1, bits * channels // 8)
    stride = (width * bits * channels + 7) // 8
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    pos = 0
    for y in range(height):
        if pos + 1 + stride > len(raw):
            raise NotAPng("truncated image data")
        kind = raw[pos]
        line = np.frombuffer(raw[pos + 1 : pos + 1 + stride], dtype=np.uint8).astype(np.int32)
        pos += 1 + stride
        if kind == 0:
            cur = line
        elif kind == 1:
            # Each byte adds up with those of the pixels before it.
            cur = line.reshape(-1, bpp).cumsum(0).ravel() & 0xFF
        elif kind == 2:
            cur = (line + prev) & 0xFF
        elif kind in (3, 4):
            # These depend on the result to the left, so they go byte by byte.
            done, up = [0] * bpp + line.tolist(), [0] * bpp + prev.tolist()
            for i in range(bpp, len(done)):
                left = done[i - bpp]
                done[i] = (done[i] + ((left + up[i]) >> 1 if kind == 3 else _paeth(left, up[i], up[i - bpp]))) & 0xFF
            cur = np.array(done[bpp:], dtype=np.int32)
        else:
            raise NotAPng("unknown filter")
        out[y] = cur
        prev = cur
    return out, pos


def _samples(rows: np.ndarray, width: int, bits: int, channels: int) -> np.ndarray:
    """Scanline bytes to an array (height x width x channels) of sample values."""
    height = rows.shape[0]
    if bits == 8:
        return rows[:, : width * channels].reshape(height, width, channels).astype(np.int32)
    if bits == 16:
        wide = rows[:, : width * channels * 2].reshape(height, width * channels, 2).astype(np.int32)
        return (wide[:, :, 0] * 256 + wide[:, :, 1]).reshape(height, width, channels)
    per_byte = 8 // bits
    unpacked = np.zeros((height, rows.shape[1] * per_byte), dtype=np.int32)
    mask = (1 << bits) - 1
    for k in range(per_byte):
        unpacked[:, k::per_byte] = (rows.astype(np.int32) >> (8 - bits * (k + 1))) & mask
    return unpacked[:, : width * channels].reshape(height, width, channels)


def decode_rgb_on_white(data: bytes) -> tuple[int, int, list[int]]:
    """Decode a PNG to (width, height, RGB values row-major), alpha composited onto white.

    Images with an alpha channel (RGBA, grey with alpha) are blended with
    round((c * a + 255 * (255 - a)) / 255).  Images without one (RGB, grey,
    palette) are converted as they are; palette transparency is ignored.
    Raises NotAPng for anything that does not decode.
    """
    header = None
    palette = None
    idat = []
    for kind, body in _chunks(bytes(data)):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise NotAPng("missing header or data")
    width, height, bits, colour, _, _, interlace = header
    if colour not in CHANNELS or width == 0 or height == 0:
        raise NotAPng("unsupported colour type")
    channels = CHANNELS[colour]
    try:
        raw = memoryview(zlib.decompress(b"".join(idat)))
    except zlib.error as exc:
        raise NotAPng("bad compressed data") from exc

    if interlace == 0:
        rows, _ = _unfilter(raw, width, height, bits, channels)
        samples = _samples(rows, width, bits, channels)
    else:
        samples = np.zeros((height, width, channels), dtype=np.int32)
        pos = 0
        for x0, y0, dx, dy in ADAM7:
            pw = (width - x0 + dx - 1) // dx
            ph = (height - y0 + dy - 1) // dy
            if pw <= 0 or ph <= 0:
                continue
            rows, used = _unfilter(raw[pos:], pw, ph, bits, channels)
            pos += used
            samples[y0::dy, x0::dx] = _samples(rows, pw, bits, channels)

    if bits == 16:
        samples = (samples + 128) // 257
    elif bits < 8 and colour == 0:
        samples = samples * 255 // ((1 << bits) - 1)

    if colour == 3:
        if palette is None or samples.max(initial=0) >= len(palette):
            raise NotAPng("bad palette")
        rgb = palette[samples[:, :, 0]]
    elif colour == 0:
        rgb = np.repeat(samples, 3, axis=2)
    elif colour == 2:
        rgb = samples
    else:
        colour_part = samples[:, :, :-1]
        alpha = samples[:, :, -1:]
        if colour == 4:
            colour_part = np.repeat(colour_part, 3, axis=2)
        blended = (colour_part * alpha + 255 * (255 - alpha)) / 255.0
        rgb = np.floor(blended + 0.5).astype(np.int32)
    return int(width), int(height), rgb.reshape(-1).astype(int).tolist()


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_rgb_png(width: int, height: int, rgb) -> bytes:
    """Encode row-major RGB values as an 8-bit RGB PNG without alpha."""
    pixels = np.asarray(rgb, dtype=np.uint8).reshape(height, width * 3)
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(height))
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(raw, 9)) + _chunk(b"IEND", b"")
