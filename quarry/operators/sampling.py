"""Sampling operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def take_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, count)`` rows drawn without replacement.

    Copies of a row are counted with a partial aggregate, expanded back to one row
    per copy with its copy number, and keyed by a seeded hash of both. The choice
    does not depend on partitions or on how the input is stored.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    keyed = copies.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy")))
    return keyed.orderBy("_key", *cols, "_copy").limit(n).select(*cols)
