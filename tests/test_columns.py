"""Keyed samples and fast picture decoding."""

from __future__ import annotations

import time
import zlib

import numpy as np
from pyspark.sql import functions as F

from imagelake.functions import codec
from imagelake.functions.columns import in_sample, path_label


def test_labels_of_paths(spark):
    want = {"x/A/1.jpg": "A", "x/A/.jpg": "A", "A/1.v2.jpeg": "A", "s3://b/outer/in ner /1.jpg": "in ner ", "x/ñ+%20/1.jpg": "ñ+%20", "x//1.jpg": "",
            "/1.jpg": "", "1.jpg": "", "x/A/1.JPG": "", "x/A/1.jpeg.bak": "", "x/A/1.jpg\n": "", "x/A/jpg": "", "": "", None: None}
    rows = spark.createDataFrame([(p,) for p in want], "path string").select("path", path_label("path").alias("label"))
    assert {r.path: r.label for r in rows.collect()} == want


def test_tiny_sample_fractions_are_met(spark):
    keys = spark.range(2_000_000).select(F.col("id").cast("string").alias("key"))
    taken = keys.where(in_sample("key", 0.00004)).count()
    assert 40 <= taken <= 125  # 80 expected
    assert keys.where(in_sample("key", 0.0)).count() == 0
    assert keys.where(in_sample("key", 1.0)).count() == 2_000_000


def _png(pixels: np.ndarray, kind: int) -> bytes:
    """An RGB picture with every row filtered in one way, written byte by byte from the format's definition."""
    height, width, _ = pixels.shape
    rows = pixels.reshape(height, -1).astype(int)
    raw = bytearray()
    for y in range(height):
        raw.append(kind)
        left = np.concatenate(([0, 0, 0], rows[y][:-3]))
        above = rows[y - 1] if y else np.zeros_like(rows[y])
        corner = np.concatenate(([0, 0, 0], above[:-3]))
        near = [min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2] for a, b, c in zip(left, above, corner, strict=True)]
        base = [0 * left, left, above, (left + above) // 2, np.array(near)][kind]
        raw += ((rows[y] - base) % 256).astype(np.uint8).tobytes()

    def chunk(name: bytes, body: bytes) -> bytes:
        return len(body).to_bytes(4, "big") + name + body + zlib.crc32(name + body).to_bytes(4, "big")

    header = width.to_bytes(4, "big") + height.to_bytes(4, "big") + bytes([8, 2, 0, 0, 0])
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def test_every_png_filter_is_undone():
    pixels = np.random.default_rng(3).integers(0, 256, (13, 9, 3), dtype=np.uint8)
    for kind in range(5):
        assert np.array_equal(np.asarray(codec.decode_image(_png(pixels, kind)))[..., ::-1], pixels), kind  # decoded as blue, green, red


def test_large_filtered_pictures_decode_fast():
    pixels = np.random.default_rng(4).integers(0, 256, (480, 640, 3), dtype=np.uint8)
    data = _png(pixels, 4)
    codec.decode_image(data)
    start = time.process_time()
    codec.decode_image(data)
    assert time.process_time() - start < 0.5
