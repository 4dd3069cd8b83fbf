"""Jobs over files that land in several parts, stopped and started again between them."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F
from imagelake.plans import export, features, files
from imagelake.sources.tables import IMAGE_FILES_SCHEMA, read_image_files


def land(df, folder):
    """Add the rows as one more file of the folder."""
    df.coalesce(1).write.mode("append").parquet(folder)


def parts_of(df):
    """The rows in two parts, of which the second repeats some of the first."""
    part = F.crc32(F.col("path").cast("binary")) % 3
    return df.where(part < 2), df.where(part > 0)


def test_export_stopped_after_each_unit_continues_where_it_was(spark, tables_001, scratch_dir):
    listing, work = f"{scratch_dir}/image_files.parquet", f"{scratch_dir}/work"
    read_image_files(spark, tables_001).repartition(3).write.parquet(listing)
    written = {}
    for stop in range(4):
        got = export.resumable_export(spark, listing, work, unit_bytes=1, max_units=1)
        units = {u: os.stat(f"{work}/units/{u}/_SUCCESS").st_mtime_ns for u in os.listdir(f"{work}/units") if u.startswith("unit=")}
        assert len(units) == min(stop + 1, 3) and written.items() <= units.items()
        written = units
        if got is not None:
            break
    assert len(written) == 3
    want = features.feature_rows(spark.read.schema(IMAGE_FILES_SCHEMA).parquet(listing))
    assert_same_rows(got, want)
