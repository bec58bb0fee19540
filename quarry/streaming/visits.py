"""Visits: a user's messages grouped by the pauses between them.

Each micro-batch is cut into slots as long as the longest pause within a visit.
Messages of one slot always belong together, so a slot is only its first and last
time and a count, however busy the user. Slots of all batches add up, in any order,
and visits are read off them: a late message counts at its own time and may join two
visits into one, without state that would have to be kept or expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = "30 minutes"


def visit_slots(messages: DataFrame, user_col: str, time_col: str, pause: str = PAUSE) -> DataFrame:
    """(user_id, slot, first, last, hits) of one batch of messages; null users and times are left out."""
    slot = F.window(time_col, pause)["start"].cast("timestamp_ntz")
    return (messages.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull())
            .groupBy(F.col(user_col).alias("user_id"), slot.alias("slot"))
            .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"), F.count(F.lit(1)).alias("hits")))


def visits(slots: DataFrame, pause: str = PAUSE) -> DataFrame:
    """(user_id, visit_start, visit_end, hits) from the slots of any number of batches.

    A message opens a new visit when it comes more than ``pause`` after the one
    before it. A user has at most one row for each slot here, so the window holds as many rows
    as time has slots, not as there are messages.
    """
    whole = slots.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    opens = F.coalesce(F.col("first") > F.lag("last").over(by_time) + F.expr(f"INTERVAL {pause}"), F.lit(False))
    numbered = whole.withColumn("_opens", opens.cast("int")).withColumn("_visit", F.sum("_opens").over(by_time))
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("hits").alias("hits")).drop("_visit")
