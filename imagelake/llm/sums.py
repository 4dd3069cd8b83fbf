"""Add up arrays that every task computes, without bringing them together in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_arrays(rows: DataFrame, dtype) -> dict[int, np.ndarray]:
    """Sums by ``slice`` of the arrays that ``counts`` holds as bytes; rows without a slice are left out.

    Each slice is added up in a stream by one task, which holds one array,
    however many tasks sent theirs. The driver gets one array for each slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], names=["slice", "counts"]
        )

    by_slice = rows.where("slice IS NOT NULL").select("slice", "counts").repartition("slice")
    return {row.slice: np.frombuffer(row.counts, dtype) for row in by_slice.mapInArrow(run, "slice int, counts binary").collect()}
