"""Ranking, ordering and top-N operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int,
                    rank_col: str = "rnk", dense: bool = False) -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, numbered 1..n.

    Spark plans this as a ``WindowGroupLimit``: a partial limit runs before the
    shuffle, so each task sends at most ``n`` rows per group, which also keeps a
    hot group from flooding one reducer. With ``dense=True`` rows equal in every
    ordering column share a number (used to collapse repeated deliveries of the
    same record after the limit).
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str = "rnk") -> DataFrame:
    """The ``n`` first rows of ``df`` in ``order_by`` order, numbered 1..n.

    ``orderBy().limit()`` becomes ``TakeOrderedAndProject``: every task keeps its
    own top ``n`` and only those rows are merged. The numbering then runs over at
    most ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def with_global_position(df: DataFrame, order_by: Sequence[Column], pos_col: str = "pos",
                         partition_exprs: Sequence[Column] | None = None,
                         num_partitions: int | None = None) -> DataFrame:
    """Sort ``df`` totally and number its rows 1..n without a single-task window.

    The frame is range-partitioned and sorted (by ``partition_exprs`` when given,
    which must be a prefix of the order, else by the full order), then
    checkpointed so both passes see the same partitions. A small aggregate counts
    the rows of each partition; running offsets over those counts (one row per
    partition, a proven bound) are always broadcast back and added to each row's place
    within its partition. The result keeps the sorted partitioning, so writing it
    keeps ``pos`` order in file-name order.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_keys = list(partition_exprs) if partition_exprs else list(order_by)
    sorted_df = df.repartitionByRange(n_parts, *range_keys).sortWithinPartitions(*order_by)
    tagged = checkpointed(
        sorted_df.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    offsets = F.broadcast(offsets)
    # _mid = (partition index << 33) + place within the partition.
    local_place = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(offsets, "_pid", "left")
        .withColumn(pos_col, (F.col("_off") + local_place + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )
