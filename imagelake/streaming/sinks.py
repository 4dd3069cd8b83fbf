"""Sinks that commit each micro-batch exactly once.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id and the same input. The writers here key their output by that id
and skip an id that is already committed, so replays write nothing twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame

from imagelake.sources import versioned


def publish_each_batch(table_root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for complete-mode results: each batch is a new table version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, table_root, batch_id)

    return write
