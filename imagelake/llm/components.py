"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a``, ``b``); component is its smallest id.

    Each step gives an id the smallest label among its neighbours and then
    that label's own label, so chains shorten quickly; every step is written
    to the shared folder. An empty table of links gives an empty result.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = keep(both.where("a <> b").distinct(), "links")
    labels = keep(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        ahead = labels.select(F.col("id").alias("label"), F.col("label").alias("ahead"))
        step = (
            labels.join(near, "id")
            .join(ahead, "label", "left")
            .select("id", F.least("label", "near", "ahead").alias("label"), F.col("label").alias("old"))
        )
        step = keep(step, "labels")
        labels = step.select("id", "label")
        if step.where("label < old").isEmpty():
            return labels.select("id", F.col("label").alias("component"))
