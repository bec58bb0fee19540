"""Exact percentiles of large groups by distributed selection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Coarse buckets for each doubling of the value.
PER_DOUBLING = 64


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Mapping[str, int]) -> DataFrame:
    """``group``, the ``count`` and ``max`` of its whole, non-negative ``value``s, and one column for each of ``percents``.

    A percentile is the smallest value that at least so many percent of the group do
    not exceed. Counts of coarse buckets, whose width grows with the value, say in which
    bucket it lies and how many values come before; only the values of that bucket are then
    counted one by one. No task holds the values of a whole group, however large. ``df``
    is read twice. A null group is a group of its own; null values are left out.
    """
    rows = df.select(F.struct(F.col(group).alias("g")).alias("k"), F.col(value).cast("long").alias("v")).where("v is not null")
    rows = rows.withColumn("bucket", F.floor(F.log2(F.col("v") + F.lit(1.0)) * PER_DOUBLING).cast("int"))
    coarse = rows.groupBy("k", "bucket").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("top"))
    whole, so_far = Window.partitionBy("k"), Window.partitionBy("k").orderBy("bucket")
    placed = coarse.select("k", "bucket", "n", F.sum("n").over(so_far).alias("upto"), F.sum("n").over(whole).alias("count"), F.max("top").over(whole).alias("max"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).cast("long").alias("percent")) for name, p in percents.items()]))
    sought = (placed.select("*", wanted.alias("w")).withColumn("place", F.expr("(count * w.percent + 99) div 100"))
              .where("place <= upto and place > upto - n")
              .select("k", "bucket", "count", "max", "w.name", (F.col("place") - F.col("upto") + F.col("n")).alias("place")))
    fine = rows.join(sought, ["k", "bucket"]).groupBy("k", "name", "count", "max", "place", "v").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("k", "name").orderBy("v"))
    found = fine.withColumn("upto", upto).where("place <= upto and place > upto - n")
    return found.groupBy("k").agg(F.first("count").alias("count"), F.first("max").alias("max"), *[
        F.max(F.when(F.col("name") == name, F.col("v"))).alias(name) for name in percents]).select(F.col("k.g").alias(group), "count", "max", *percents)
