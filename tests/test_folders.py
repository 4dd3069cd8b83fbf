"""Folder jobs on files that these tests write: pictures of the image table, and a few made-up ones."""

from __future__ import annotations

import os
from datetime import UTC, datetime

import numpy as np
import pytest
from imagelake.sources.folders import binary_files, list_files, read_pictures
from imagelake.sources.tables import read_image_files

DAY = datetime(2026, 6, 1, tzinfo=UTC).timestamp()


def put(root, name, content, time=DAY):
    path = f"{root}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)
    os.utime(path, (time, time))


@pytest.fixture()
def folder(spark, tables_001, scratch_dir):
    """A folder of pictures with awkward class names, one of them damaged."""
    rows = read_image_files(spark, tables_001).where("octet_length(content) = length").orderBy("path").limit(12).collect()
    for i, row in enumerate(rows):
        put(scratch_dir, f"{['A', 'a', 'ñ [x]', 'M+N %41 '][i % 4]}/{i}.jpeg", row.content, DAY + 3600 * i)
    put(scratch_dir, "A/damaged {1}.jpeg", b"no picture", DAY)
    return scratch_dir


def test_listing_reads_no_file_and_periods_add_up(spark, folder):
    pattern, day = f"{folder}/*/*.jpeg", datetime.fromtimestamp(DAY, UTC)
    everything = list_files(spark, pattern)
    assert {r.label_str for r in everything.collect()} == {"A", "a", "ñ [x]", "M+N %41 "} and everything.count() == 13
    half = day.replace(hour=5)
    first, second = list_files(spark, pattern, None, half), list_files(spark, pattern, half)
    assert first.count() == 6 and first.union(second).exceptAll(everything).isEmpty() and second.count() == 7
    some = list_files(spark, pattern, day, half, 10, 10)
    assert [(r.relative_path, r.length) for r in some.collect()] == [("A/damaged {1}.jpeg", 10)]
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # else the plan leaves out some filters
    plan = list_files(spark, pattern, day, half, 10, 10)._jdf.queryExecution().toString().split("Physical Plan")[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(length,10)" in plan and "LessThan(modificationTime" in plan and "content" not in plan


def test_only_files_at_the_place_of_the_pattern_are_listed(spark, folder):
    put(folder, "above.jpeg", b"x")
    put(folder, "A/k=v/below.jpeg", b"x")
    put(folder, "k=v/1.jpeg", b"x")
    put(folder, "A/other.png", b"x")
    listed, read = list_files(spark, f"{folder}/*/*.jpeg"), read_pictures(spark, f"{folder}/*/*.jpeg")
    assert listed.count() == 14 == read.count() and listed.where("relative_path = 'k=v/1.jpeg'").count() == 1
    assert list_files(spark, f"{folder}/{{A,k=v}}/*.jpeg").count() == 5


def test_folders_are_listed_and_not_every_file_by_itself(spark, folder):
    files = binary_files(spark, f"{folder}/*/*.jpeg")
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert ".jpeg" not in plan.split("Location:")[1].split("PartitionFilters")[0]
