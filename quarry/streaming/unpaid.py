"""Events that no settling event of the same user follows in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unsettled(events: DataFrame, user: str, time: str, opens: Column, settles: Column, within: str) -> DataFrame:
    """The ``opens`` rows of ``events`` without a ``settles`` row of the same user at their time or up to ``within`` later.

    Time is cut into stretches of that length. A settling row can only matter to its own
    stretch and the one before, so it is copied there, and a user's rows are looked through stretch by
    stretch: once each, never pair by pair, and never all in one task.
    """
    length = F.expr(f"INTERVAL {within}")
    stretch = lambda t: F.window(t, within)["start"].cast("timestamp_ntz")
    marked = events.where(opens | settles).withColumns({"_opens": opens, "_settled": F.when(settles, F.col(time))})
    own = marked.withColumn("_stretch", stretch(F.col(time)))
    earlier = marked.where("_settled is not null").withColumn("_opens", F.lit(False)).withColumn("_stretch", stretch(F.col(time) - length))
    onwards = Window.partitionBy(user, "_stretch").orderBy(time).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    looked = own.unionByName(earlier).withColumn("_next", F.min("_settled").over(onwards))
    return looked.where(F.col("_opens") & (F.col("_next").isNull() | (F.col("_next") > F.col(time) + length))).select(*events.columns)
