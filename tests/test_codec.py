"""Pixel helpers against images built here byte by byte.

The PNG and BMP writers below produce small made-up test images; decoding
them must give back exactly the pixels that were written.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from imagelake.functions import codec


def png_bytes(pixels: np.ndarray, color_type: int, palette: np.ndarray | None = None, filt: int = 0) -> bytes:
    """A PNG of 8-bit ``pixels`` (H x W x samples, R G B order), every row with one filter type."""
    h, w = pixels.shape[:2]
    flat = pixels.reshape(h, -1).astype(np.int64)
    bpp = pixels.shape[2] if pixels.ndim == 3 else 1
    raw = bytearray()
    prev = np.zeros(flat.shape[1], dtype=np.int64)
    for row in flat:
        left = np.concatenate([np.zeros(bpp, dtype=np.int64), row[:-bpp]])
        if filt == 0:
            out = row
        elif filt == 1:
            out = row - left
        elif filt == 2:
            out = row - prev
        elif filt == 3:
            out = row - (left + prev) // 2
        else:
            up_left = np.concatenate([np.zeros(bpp, dtype=np.int64), prev[:-bpp]])
            p = left + prev - up_left
            pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - up_left)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, up_left))
            out = row - pred
        raw.append(filt)
        raw += bytes((out % 256).astype(np.uint8))
        prev = row

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    body = chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))
    if palette is not None:
        body += chunk(b"PLTE", bytes(palette.astype(np.uint8).reshape(-1)))
    body += chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")
    return codec.PNG_SIGNATURE + body


def bmp_bytes(rgb: np.ndarray) -> bytes:
    """A bottom-up 24-bit BMP of an H x W x 3 (R G B) image."""
    h, w = rgb.shape[:2]
    stride = (w * 3 + 3) // 4 * 4
    rows = b""
    for y in range(h - 1, -1, -1):
        line = bytes(rgb[y, :, ::-1].astype(np.uint8).reshape(-1))
        rows += line + b"\0" * (stride - len(line))
    header = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(rows), 2835, 2835, 0, 0)
    return b"BM" + struct.pack("<IHHI", 14 + 40 + len(rows), 0, 0, 54) + header + rows


RNG = np.random.default_rng(7)


@pytest.mark.parametrize("filt", [0, 1, 2, 3, 4])
def test_png_rgb_every_filter(filt):
    rgb = RNG.integers(0, 256, size=(9, 13, 3), dtype=np.uint8)
    img = codec.decode_image(png_bytes(rgb, 2, filt=filt))
    assert img.shape == (9, 13, 3)
    assert np.array_equal(img, rgb[:, :, ::-1])


def test_png_gray_and_gray_alpha():
    gray = RNG.integers(0, 256, size=(5, 7, 1), dtype=np.uint8)
    assert np.array_equal(codec.decode_image(png_bytes(gray, 0, filt=4))[:, :, 0], gray[:, :, 0])
    ga = RNG.integers(0, 256, size=(5, 7, 2), dtype=np.uint8)
    out = codec.decode_image(png_bytes(ga, 4))
    assert out.shape == (5, 7, 1) and np.array_equal(out[:, :, 0], ga[:, :, 0])


def test_png_rgba_keeps_alpha_last():
    rgba = RNG.integers(0, 256, size=(4, 6, 4), dtype=np.uint8)
    out = codec.decode_image(png_bytes(rgba, 6, filt=1))
    assert out.shape == (4, 6, 4)
    assert np.array_equal(out[:, :, :3], rgba[:, :, 2::-1]) and np.array_equal(out[:, :, 3], rgba[:, :, 3])


def test_png_palette():
    palette = RNG.integers(0, 256, size=(5, 3), dtype=np.uint8)
    index = RNG.integers(0, 5, size=(6, 8, 1), dtype=np.uint8)
    out = codec.decode_image(png_bytes(index, 3, palette=palette))
    assert np.array_equal(out, palette[index[:, :, 0]][:, :, ::-1])


def test_bmp_bottom_up_with_row_padding():
    rgb = RNG.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    out = codec.decode_image(bmp_bytes(rgb))
    assert np.array_equal(out, rgb[:, :, ::-1])


def test_format_comes_from_content_not_name():
    rgb = RNG.integers(0, 256, size=(3, 3, 3), dtype=np.uint8)
    assert codec.decode_image(bmp_bytes(rgb)).shape == (3, 3, 3)
    with pytest.raises(codec.ImageDecodeError):
        codec.decode_image(b"\xff\xd8\xff\xe0 not really a picture")


@pytest.mark.parametrize("buf", [None, b"", b"BM", b"\x00" * 40])
def test_undecodable_bytes_raise(buf):
    with pytest.raises(codec.ImageDecodeError):
        codec.decode_image(buf)


def test_truncated_png_is_not_decoded():
    rgb = RNG.integers(0, 256, size=(20, 20, 3), dtype=np.uint8)
    data = png_bytes(rgb, 2)
    assert codec.preprocess(data[: len(data) // 2]) is None


def test_gray_is_integer_bt601_luma():
    bgr = np.array([[[0, 0, 255], [0, 255, 0], [255, 0, 0], [10, 20, 30]]], dtype=np.uint8)
    want = [(19595 * int(r) + 38470 * int(g) + 7471 * int(b) + 32768) >> 16 for b, g, r in bgr[0]]
    assert codec.to_gray(bgr)[0].tolist() == want
    assert codec.to_gray(bgr)[0, :3].tolist() == [76, 150, 29]


def test_resize_keeps_size_constant_and_shape():
    gray = RNG.integers(0, 256, size=(64, 64), dtype=np.uint8)
    assert np.array_equal(codec.resize_gray(gray), gray)
    flat = np.full((37, 91), 117, dtype=np.uint8)
    out = codec.resize_gray(flat)
    assert out.shape == (64, 64) and (out == 117).all()
    assert codec.resize_gray(RNG.integers(0, 256, size=(24, 200), dtype=np.uint8)).shape == (64, 64)


def test_resize_weights_sum_to_one():
    for n, m in [(24, 64), (200, 64), (64, 64), (3, 64)]:
        q = codec.resize_coefficients(n, m)
        assert q.shape == (m, n)
        assert np.all(np.abs(q.sum(axis=1) - (1 << codec.PRECISION_BITS)) <= n)


def test_normalize_flattens_rows_in_order():
    px = np.arange(12, dtype=np.uint8).reshape(3, 4) * 20
    out = codec.normalize(px)
    assert out.dtype == np.float32 and out.tolist() == (px.reshape(-1).astype(np.float32) / 255).tolist()


def test_preprocess_chain():
    rgb = RNG.integers(0, 256, size=(30, 50, 3), dtype=np.uint8)
    out = codec.preprocess(png_bytes(rgb, 2))
    step = codec.normalize(codec.resize_gray(codec.to_gray(rgb[:, :, ::-1])))
    assert out.shape == (4096,) and np.array_equal(out, step)
    assert 0.0 <= out.min() and out.max() <= 1.0


def test_average_hash_of_uniform_image_is_zero():
    assert codec.average_hash(np.full(4096, 0.5, dtype=np.float32)) == 0


def test_average_hash_bits_are_row_major_blocks():
    img = np.zeros((64, 64), dtype=np.float32)
    img[:, :32] = 1.0
    # Left half bright: every block row reads 11110000.
    assert codec.average_hash(img.reshape(-1)) == int.from_bytes(b"\xf0" * 8, "big", signed=True)
    img = np.zeros((64, 64), dtype=np.float32)
    img[:8, 56:] = 1.0
    assert codec.average_hash(img.reshape(-1)) == 1 << 56


def test_average_hash_same_for_png_and_bmp_of_one_picture():
    rgb = RNG.integers(0, 256, size=(40, 48, 3), dtype=np.uint8)
    a = codec.preprocess(png_bytes(rgb, 2))
    b = codec.preprocess(bmp_bytes(rgb))
    assert codec.average_hash(a) == codec.average_hash(b)
