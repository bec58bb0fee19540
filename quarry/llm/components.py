"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each round gives an id the smallest label among its neighbours, then follows
    that label to its own, which halves the way to the smallest; it ends when
    nothing changes. Minimums are taken before the shuffle, so an id with very many
    links is no bottleneck. Labels are saved each round.
    """
    both = scratch.save(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = scratch.save(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        heard = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("heard"))
        lower = labels.join(heard, "id").select("id", F.col("component").alias("was"), F.least("component", "heard").alias("component"))
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        after = scratch.save(lower.join(onward, "component", "left").select("id", "was", F.coalesce("next", "component").alias("component")))
        labels = after.select("id", "component")
        if after.where("component <> was").isEmpty():
            return labels
