"""What a task holds does not grow with its batches: results leave a few rows at a time, and wide rows are read a few at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from imagelake.functions import udfs
from imagelake.operators import features as ft
from imagelake.operators import images as im
from imagelake.sources import tables


def test_pixels_leave_a_few_rows_at_a_time():
    batch = pa.array([bytes(4)] * 1000 + [None], pa.binary())
    sizes = [len(out) for out in udfs.normalize_udf.func(iter([batch, batch.slice(0, 0)]))]
    assert sum(sizes) == 1001 and max(sizes) <= udfs.TOGETHER


def test_large_pictures_leave_before_small_ones(monkeypatch):
    monkeypatch.setattr(udfs, "_try_decode", lambda content: content and np.zeros((1000, 1000, 3), np.uint8))
    sizes = [len(out) for out in udfs.decode_image_udf.func(iter([pa.array([b"x"] * 10 + [None], pa.binary())]))]
    assert sum(sizes) == 11 and max(sizes) * 3_000_000 < udfs.DECODED_BYTES + 6_000_000


def test_a_picture_is_decoded_once(spark):
    rows = spark.createDataFrame([("a", b"x")], "path string, content binary")
    plan = im.grayscale(im.decode(rows)).select("path", "height", "width", "gray")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("decode_image_udf(") == 1


def test_partial_products_leave_one_block_at_a_time():
    x = np.random.default_rng(1).random((7, 600))
    batch = pa.RecordBatch.from_pydict({"x": pa.array(x.tolist())})
    gram, parts = np.zeros((600, 600)), list(ft._partial_gram(600, "x")(iter([batch])))
    for part in parts:
        row = part.column("block")[0].as_py() * ft.GRAM_BLOCK_ROWS
        block = np.frombuffer(part.column("gram")[0].as_py()).reshape(-1, 600 - row)
        gram[row : row + len(block), row:] = block
    assert np.allclose(np.triu(gram), np.triu(x.T @ x)) and all(part.num_rows == 1 for part in parts)


def test_wide_rows_are_read_a_few_at_a_time(spark, tables_001):
    tables.read_feature_store(spark, tables_001)
    assert int(spark.conf.get(tables.BATCH_SIZE)) <= tables.WIDE_ROWS
    assert int(spark.conf.get(tables.PYTHON_BATCH).removesuffix("b")) <= tables.PYTHON_BYTES


def test_text_stages_hand_python_few_texts_together(spark):
    spark.conf.unset(tables.PYTHON_BATCH)
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('x', 1000000) AS text").coalesce(1)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())}) for batch in batches)
    corpus_pipeline.redact_secrets(spark, docs, "")
    found = [row["size"] for row in docs.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) >= 40_000_000 and max(found) <= tables.PYTHON_BYTES + 1_100_000
