"""Per-image pixel helpers used inside Arrow UDFs.

These are the small NumPy building blocks that run on executors, one image
at a time, inside a batch:

* ``decode_image`` turns PNG or BMP bytes into an ``H x W x C`` uint8 array
  with channels in blue, green, red(, alpha) order -- the layout of Spark's
  image schema. The format is detected from the content, never a file name.
* ``to_gray`` applies the ITU-R BT.601 integer luma used by common imaging
  libraries for 8-bit gray.
* ``resize_gray`` stretches a gray image with fixed-point bicubic
  resampling (Keys kernel, a = -0.5), width first then height.
* ``normalize`` scales 8-bit pixels to float32 in [0, 1].

Anything that cannot be decoded raises ``ImageDecodeError``; callers turn that
into a ``decode_ok = false`` flag instead of failing the task.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np


class ImageDecodeError(ValueError):
    """Raised when bytes are not a decodable PNG or BMP image."""


PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type (0 gray, 2 RGB, 3 palette,
# 4 gray + alpha, 6 RGBA).
_PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# Adam7 passes: (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))

# Fixed-point precision of the resampling coefficients (8-bit pipeline).
PRECISION_BITS = 22


def decode_image(buf: bytes | None) -> np.ndarray:
    """Decode PNG or BMP bytes to ``uint8[H, W, C]`` in B, G, R(, A) order.

    Gray images (including gray with alpha) have one channel, colour images
    three, colour images with alpha four.
    """
    if buf is None or len(buf) < 8:
        raise ImageDecodeError("empty or too short")
    if buf[:8] == PNG_SIGNATURE:
        return _decode_png(buf)
    if buf[:2] == b"BM":
        return _decode_bmp(buf)
    raise ImageDecodeError("unknown format")


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the per-row PNG filters of one (sub)image; returns ``uint8[height, stride]``."""
    if raw.size < height * (stride + 1):
        raise ImageDecodeError("image data too short")
    rows = raw[: height * (stride + 1)].reshape(height, stride + 1)
    kinds = rows[:, 0]
    data = rows[:, 1:].astype(np.int32)
    if np.all(kinds == 0):
        return data.astype(np.uint8)
    if np.any(kinds > 4):
        raise ImageDecodeError("bad filter type")
    # A pixel needs the ones to its left, above it and above left, so all pixels with
    # the same x + y can be restored at once. ``out`` has one such diagonal in each row,
    # by y, with an empty pixel before the first column and above the first row.
    width = -(-stride // bpp)
    pixels = np.zeros((height, width, bpp), dtype=np.int32)
    pixels.reshape(height, -1)[:, :stride] = data
    out = np.zeros((height + width + 1, height + 1, bpp), dtype=np.int32)
    kinds = kinds[:, None]
    for d in range(height + width - 1):
        first, last = max(0, d - width + 1), min(height, d + 1)
        ys = np.arange(first, last)
        left, above, corner = out[d + 1, first + 1 : last + 1], out[d + 1, first:last], out[d, first:last]
        kind = kinds[first:last]
        guess = left + above - corner
        to_left, to_above, to_corner = np.abs(guess - left), np.abs(guess - above), np.abs(guess - corner)
        nearest = np.where((to_left <= to_above) & (to_left <= to_corner), left, np.where(to_above <= to_corner, above, corner))
        base = np.choose(kind, (0, left, above, (left + above) >> 1, nearest))
        out[d + 2, first + 1 : last + 1] = (pixels[ys, d - ys] + base) & 0xFF
    ys, xs = np.arange(height)[:, None], np.arange(width)[None, :]
    return out[xs + ys + 2, ys + 1].reshape(height, -1)[:, :stride].astype(np.uint8)


def _samples(rows: np.ndarray, width: int, samples: int, depth: int) -> np.ndarray:
    """Unpack filtered rows into ``uint8[h, width, samples]`` (16-bit keeps the high byte)."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * samples].reshape(h, width, samples)
    if depth == 16:
        return rows[:, : width * samples * 2].reshape(h, width, samples, 2)[..., 0]
    bits = np.unpackbits(rows, axis=1)
    vals = bits[:, : width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return (vals * weights).sum(axis=2, dtype=np.uint16).astype(np.uint8)[:, :, None]


def _decode_png(buf: bytes) -> np.ndarray:
    pos = 8
    header = None
    palette = None
    alpha = None
    idat = []
    n = len(buf)
    while pos + 8 <= n:
        (length,) = struct.unpack(">I", buf[pos : pos + 4])
        kind = buf[pos + 4 : pos + 8]
        body = buf[pos + 8 : pos + 8 + length]
        if len(body) < length:
            raise ImageDecodeError("truncated chunk")
        pos += 12 + length
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body[:13])
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            alpha = np.frombuffer(body, dtype=np.uint8)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
    if header is None or not idat:
        raise ImageDecodeError("missing header or data")
    width, height, depth, ctype, _compression, _filter, interlace = header
    if width == 0 or height == 0 or ctype not in _PNG_SAMPLES:
        raise ImageDecodeError("bad header")
    if depth not in (1, 2, 4, 8, 16) or (depth < 8 and ctype not in (0, 3)):
        raise ImageDecodeError("unsupported bit depth")
    samples = _PNG_SAMPLES[ctype]
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise ImageDecodeError(str(exc)) from exc
    bits_pp = samples * depth
    bpp = max(1, bits_pp // 8)
    if interlace == 0:
        stride = (width * bits_pp + 7) // 8
        img = _samples(_unfilter(raw, height, stride, bpp), width, samples, depth)
    else:
        img = np.zeros((height, width, samples), dtype=np.uint8)
        offset = 0
        for x0, y0, dx, dy in _ADAM7:
            pw = (width - x0 + dx - 1) // dx
            ph = (height - y0 + dy - 1) // dy
            if pw <= 0 or ph <= 0:
                continue
            stride = (pw * bits_pp + 7) // 8
            part = _unfilter(raw[offset:], ph, stride, bpp)
            offset += ph * (stride + 1)
            img[y0::dy, x0::dx] = _samples(part, pw, samples, depth)
    if ctype == 0:
        if depth < 8:
            img = (img.astype(np.uint16) * (255 // ((1 << depth) - 1))).astype(np.uint8)
        return img
    if ctype == 4:
        return img[:, :, :1].copy()
    if ctype == 2:
        return img[:, :, ::-1].copy()
    if ctype == 6:
        return img[:, :, [2, 1, 0, 3]].copy()
    # Palette image.
    if palette is None:
        raise ImageDecodeError("missing palette")
    index = img[:, :, 0]
    if index.max(initial=0) >= len(palette):
        raise ImageDecodeError("palette index out of range")
    rgb = palette[index]
    if alpha is not None and len(alpha):
        full = np.full(len(palette), 255, dtype=np.uint8)
        full[: min(len(alpha), len(palette))] = alpha[: len(palette)]
        return np.dstack([rgb[:, :, ::-1], full[index]])
    return rgb[:, :, ::-1].copy()


def _decode_bmp(buf: bytes) -> np.ndarray:
    if len(buf) < 26:
        raise ImageDecodeError("truncated header")
    (offset,) = struct.unpack("<I", buf[10:14])
    (dib,) = struct.unpack("<I", buf[14:18])
    if dib == 12:
        width, height, _planes, bpp = struct.unpack("<HhHH", buf[18:26])
        compression = 0
        palette_entry = 3
        colors = 0
    elif dib >= 40 and len(buf) >= 54:
        width, height, _planes, bpp, compression = struct.unpack("<iiHHI", buf[18:34])
        (colors,) = struct.unpack("<I", buf[46:50])
        palette_entry = 4
    else:
        raise ImageDecodeError("unsupported header")
    top_down = height < 0
    height = abs(height)
    if width <= 0 or height == 0 or compression not in (0, 3):
        raise ImageDecodeError("unsupported bitmap")
    if bpp not in (1, 4, 8, 24, 32):
        raise ImageDecodeError("unsupported bit count")
    stride = ((width * bpp + 31) // 32) * 4
    end = offset + stride * height
    if end > len(buf):
        raise ImageDecodeError("truncated pixel data")
    rows = np.frombuffer(buf, dtype=np.uint8, count=stride * height, offset=offset).reshape(height, stride)
    if not top_down:
        rows = rows[::-1]
    if bpp == 24:
        return rows[:, : width * 3].reshape(height, width, 3).copy()
    if bpp == 32:
        return rows[:, : width * 4].reshape(height, width, 4)[:, :, :3].copy()
    # Palette bitmap: entries are B, G, R(, reserved).
    n_colors = colors or (1 << bpp)
    start = 14 + dib
    table = np.frombuffer(buf, dtype=np.uint8, count=n_colors * palette_entry, offset=start)
    table = table.reshape(n_colors, palette_entry)[:, :3]
    if bpp == 8:
        index = rows[:, :width]
    else:
        bits = np.unpackbits(rows, axis=1)[:, : width * bpp].reshape(height, width, bpp)
        index = (bits * (1 << np.arange(bpp - 1, -1, -1))).sum(axis=2)
    if index.max(initial=0) >= n_colors:
        raise ImageDecodeError("palette index out of range")
    return table[index].copy()


def to_gray(img: np.ndarray) -> np.ndarray:
    """8-bit luma of a B, G, R(, A) image; one-channel images pass through."""
    if img.shape[2] == 1:
        return img[:, :, 0]
    b = img[:, :, 0].astype(np.int64)
    g = img[:, :, 1].astype(np.int64)
    r = img[:, :, 2].astype(np.int64)
    return ((19595 * r + 38470 * g + 7471 * b + 32768) >> 16).astype(np.uint8)


def _bicubic(t: np.ndarray) -> np.ndarray:
    """Keys cubic convolution kernel with a = -0.5."""
    return np.where(
        t < 1.0,
        1.5 * t**3 - 2.5 * t**2 + 1.0,
        np.where(t < 2.0, -0.5 * t**3 + 2.5 * t**2 - 4.0 * t + 2.0, 0.0),
    )


@lru_cache(maxsize=1024)
def resize_coefficients(n: int, m: int) -> np.ndarray:
    """Integer weights ``q[m, n]`` taking an axis of n pixels to m pixels.

    Input i weighs k(t) for output o with t = |i + 0.5 - (o + 0.5) s| / max(s, 1)
    and s = n / m; each output's weights are normalised to sum to one, scaled
    by 2**22 and rounded half away from zero. Returned as float64 so that the
    products with 8-bit pixels are exact under BLAS.
    """
    scale = n / m
    support_scale = max(scale, 1.0)
    centre = (np.arange(m, dtype=np.float64) + 0.5) * scale
    t = np.abs(np.arange(n, dtype=np.float64)[None, :] + 0.5 - centre[:, None]) / support_scale
    k = _bicubic(t)
    total = k.sum(axis=1, keepdims=True)
    k = np.divide(k, total, out=np.zeros_like(k), where=total != 0)
    scaled = k * float(1 << PRECISION_BITS)
    q = np.sign(scaled) * np.floor(np.abs(scaled) + 0.5)
    q.setflags(write=False)
    return q


def _apply_pass(q: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    acc = q @ pixels + float(1 << (PRECISION_BITS - 1))
    return np.clip(np.floor(acc / float(1 << PRECISION_BITS)), 0, 255)


def resize_gray(gray: np.ndarray, out_h: int = 64, out_w: int = 64) -> np.ndarray:
    """Bicubic stretch of ``uint8[h, w]`` to ``uint8[out_h, out_w]``, width first."""
    h, w = gray.shape
    px = gray.astype(np.float64)
    if w != out_w:
        px = _apply_pass(resize_coefficients(w, out_w), px.T).T
    if h != out_h:
        px = _apply_pass(resize_coefficients(h, out_h), px)
    return px.astype(np.uint8)


def normalize(pixels: np.ndarray) -> np.ndarray:
    """8-bit pixels to float32 in [0, 1], flattened row by row."""
    return pixels.reshape(-1).astype(np.float32) / np.float32(255.0)


def preprocess(buf: bytes | None, out_h: int = 64, out_w: int = 64) -> np.ndarray | None:
    """Decode, gray, resize and normalise one image; ``None`` when it does not decode."""
    try:
        img = decode_image(buf)
    except (ImageDecodeError, ValueError, IndexError, struct.error):
        return None
    return normalize(resize_gray(to_gray(img), out_h, out_w))


def average_hash(pixels: np.ndarray, grid: int = 8) -> int:
    """64-bit average hash of a square gray image, as a signed 64-bit integer.

    The image is cut into ``grid x grid`` equal blocks; bit ``i`` (row-major,
    most significant first) is set when block ``i`` is brighter than the mean
    of all blocks. Re-encoded, lightly recompressed or rescaled copies of a
    picture share the hash; a uniform image hashes to 0.
    """
    side = int(round(np.sqrt(pixels.size)))
    cell = side // grid
    blocks = pixels.reshape(grid, cell, grid, cell).astype(np.float64).mean(axis=(1, 3))
    bits = (blocks > blocks.mean()).reshape(-1)
    value = 0
    for b in bits:
        value = (value << 1) | int(b)
    return value - (1 << 64) if value >= 1 << 63 else value
