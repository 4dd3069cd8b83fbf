"""Arrow UDFs around the NumPy pixel helpers.

Each UDF takes Arrow batches and returns its results a few images at a time,
built from flat buffers, so only the per-image pixel work is in Python and a
task's memory depends neither on the size of its batches nor on how far pixels
outgrow their files. Every output column is nullable: a file that does not decode
gives nulls (or the zero fallback where asked), never a failed task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from imagelake.functions import codec

DECODED_TYPE = T.StructType(
    [
        T.StructField("decode_ok", T.BooleanType(), False),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

GRAY_TYPE = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("gray", T.BinaryType()),
    ]
)

PREPROCESSED_TYPE = T.StructType(
    [
        T.StructField("decode_ok", T.BooleanType(), False),
        T.StructField("image_array", T.ArrayType(T.FloatType())),
    ]
)

SIDE = 64
N_PIXELS = SIDE * SIDE

#: Images whose results a task holds together, and bytes of decoded pixels after which it passes them on earlier.
TOGETHER, DECODED_BYTES = 256, 8 << 20


def in_pieces(of_rows: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """The same function over the batches of a task, ``TOGETHER`` rows at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                yield of_rows(batch.slice(at, TOGETHER))

    run.__name__, run.__doc__ = of_rows.__name__, of_rows.__doc__
    return run


def _try_decode(buf):
    if buf is None:
        return None
    try:
        return codec.decode_image(buf)
    except Exception:
        return None


def _float_lists(flat: np.ndarray, valid: np.ndarray, width: int) -> pa.Array:
    """ListArray of ``width`` float32 values per row; nulls where not valid."""
    n = len(valid)
    offsets = np.arange(n + 1, dtype=np.int32) * width
    values = pa.array(flat.reshape(-1), type=pa.float32())
    mask = pa.array(~valid) if not valid.all() else None
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=mask)


def _decoded(images: list[np.ndarray | None]) -> pa.Array:
    shapes = [(None, None, None) if img is None else img.shape for img in images]
    data = [None if img is None else np.ascontiguousarray(img).tobytes() for img in images]
    return pa.StructArray.from_arrays(
        [pa.array([img is not None for img in images], pa.bool_()), *[pa.array([shape[i] for shape in shapes], pa.int32()) for i in range(3)],
         pa.array(data, pa.binary())],
        names=["decode_ok", "height", "width", "n_channels", "data"],
    )


@F.arrow_udf(DECODED_TYPE)
def decode_image_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decode image bytes to Spark's image layout (rows top-down, B, G, R, A)."""
    for batch in batches:
        images, size = [], 0
        for content in batch:
            images.append(_try_decode(content.as_py()))
            size += 0 if images[-1] is None else images[-1].nbytes
            if len(images) == TOGETHER or size > DECODED_BYTES:
                yield _decoded(images)
                images, size = [], 0
        if images:
            yield _decoded(images)


@F.arrow_udf(GRAY_TYPE)
def grayscale_udf(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """8-bit BT.601 gray of decoded images (height, width, channels, data); one-channel images pass through."""
    for batch in batches:
        for at in range(0, len(batch[0]), TOGETHER):
            hs, ws, out = [], [], []
            for h, w, c, buf in zip(*[column.slice(at, TOGETHER) for column in batch], strict=True):
                h, w, c = h.as_py(), w.as_py(), c.as_py()
                if not buf.is_valid or h is None:
                    hs.append(None), ws.append(None), out.append(None)
                    continue
                img = np.frombuffer(buf.as_buffer(), dtype=np.uint8).reshape(h, w, c)
                hs.append(h), ws.append(w), out.append(codec.to_gray(img).tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(hs, pa.int32()), pa.array(ws, pa.int32()), pa.array(out, pa.binary())],
                names=["height", "width", "gray"],
            )


# Each field read from their result would otherwise run them once more.
decode_image_udf, grayscale_udf = decode_image_udf.asNondeterministic(), grayscale_udf.asNondeterministic()


def resize_udf_for(side_h: int = SIDE, side_w: int = SIDE):
    """Arrow UDF stretching gray images to ``side_h x side_w`` bytes."""

    @F.arrow_udf(T.BinaryType())
    def resize_gray_udf(height: pa.Array, width: pa.Array, gray: pa.Array) -> pa.Array:
        out = []
        for h, w, buf in zip(height.to_pylist(), width.to_pylist(), gray.to_pylist()):
            if buf is None or h is None:
                out.append(None)
                continue
            g = np.frombuffer(buf, dtype=np.uint8).reshape(h, w)
            out.append(codec.resize_gray(g, side_h, side_w).tobytes())
        return pa.array(out, pa.binary())

    return resize_gray_udf


resize_gray_udf = resize_udf_for()


@F.arrow_udf(T.ArrayType(T.FloatType()))
@in_pieces
def normalize_udf(pixels: pa.Array) -> pa.Array:
    """8-bit pixel bytes to float32 arrays in [0, 1], same length as the bytes."""
    rows = pixels.to_pylist()
    lengths = np.array([0 if b is None else len(b) for b in rows], dtype=np.int64)
    valid = np.array([b is not None for b in rows])
    flat = np.frombuffer(b"".join(b for b in rows if b is not None), dtype=np.uint8)
    values = pa.array(codec.normalize(flat), type=pa.float32())
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    mask = pa.array(~valid) if not valid.all() else None
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=mask)


def preprocess_udf_for(side_h: int = SIDE, side_w: int = SIDE):
    """Fused decode, gray, resize and normalise; zeros when a file does not decode."""
    n = side_h * side_w

    @F.arrow_udf(PREPROCESSED_TYPE)
    @in_pieces
    def preprocess_udf(content: pa.Array) -> pa.Array:
        rows = content.to_pylist()
        flat = np.zeros((len(rows), n), dtype=np.float32)
        ok = np.zeros(len(rows), dtype=bool)
        for i, buf in enumerate(rows):
            arr = codec.preprocess(buf, side_h, side_w) if buf is not None else None
            if arr is not None:
                flat[i] = arr
                ok[i] = True
        arrays = _float_lists(flat, np.ones(len(rows), dtype=bool), n)
        return pa.StructArray.from_arrays([pa.array(ok), arrays], names=["decode_ok", "image_array"])

    return preprocess_udf


preprocess_udf = preprocess_udf_for()


GRAY_PIXELS_TYPE = T.StructType(
    [
        T.StructField("decode_ok", T.BooleanType(), False),
        T.StructField("pixels", T.BinaryType()),
    ]
)


def gray_pixels_udf_for(side_h: int = SIDE, side_w: int = SIDE):
    """Fused decode, gray and resize to ``side_h x side_w`` 8-bit bytes; null when a file does not decode."""

    @F.arrow_udf(GRAY_PIXELS_TYPE)
    @in_pieces
    def gray_pixels_udf(content: pa.Array) -> pa.Array:
        ok, out = [], []
        for buf in content.to_pylist():
            img = _try_decode(buf)
            if img is None:
                ok.append(False), out.append(None)
            else:
                ok.append(True), out.append(codec.resize_gray(codec.to_gray(img), side_h, side_w).tobytes())
        return pa.StructArray.from_arrays([pa.array(ok, pa.bool_()), pa.array(out, pa.binary())],
                                          names=["decode_ok", "pixels"])

    return gray_pixels_udf


gray_pixels_udf = gray_pixels_udf_for()


PROBE_TYPE = T.StructType(
    [
        T.StructField("decode_ok", T.BooleanType(), False),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
    ]
)


@F.arrow_udf(PROBE_TYPE)
@in_pieces
def probe_image_udf(content: pa.Array) -> pa.Array:
    """Decode to check an image and report its size, without returning pixels."""
    ok, hs, ws, cs = [], [], [], []
    for buf in content.to_pylist():
        img = _try_decode(buf)
        shape = (None, None, None) if img is None else img.shape
        ok.append(img is not None), hs.append(shape[0]), ws.append(shape[1]), cs.append(shape[2])
    return pa.StructArray.from_arrays(
        [pa.array(ok, pa.bool_()), pa.array(hs, pa.int32()), pa.array(ws, pa.int32()), pa.array(cs, pa.int32())],
        names=["decode_ok", "height", "width", "n_channels"],
    )


@F.arrow_udf(T.DoubleType())
@in_pieces
def array_mean_udf(values: pa.Array) -> pa.Array:
    """Mean of each numeric array, summed in float64 (null for null or empty arrays)."""
    out = []
    for arr in values.to_numpy(zero_copy_only=False):
        out.append(None if arr is None or len(arr) == 0 else float(np.asarray(arr, dtype=np.float64).sum() / len(arr)))
    return pa.array(out, pa.float64())


@F.arrow_udf(T.LongType())
@in_pieces
def average_hash_udf(content: pa.Array) -> pa.Array:
    """64-bit average hash of each image after preprocessing; null when it does not decode."""
    out = []
    for buf in content.to_pylist():
        pixels = codec.preprocess(buf) if buf is not None else None
        out.append(None if pixels is None else codec.average_hash(pixels))
    return pa.array(out, pa.int64())
