"""Stream-static filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import bounded_broadcast

# Users dropped by default from the access stream.
DEFAULT_BLACKLIST = ("hot00", "hot01")


def blacklist_filter(lines: DataFrame, blacklist: DataFrame, field: int = 2, sep: str = ",",
                     col: str = "line", max_rows: int = 1_000_000) -> DataFrame:
    """Drop lines whose ``field``-th ``sep``-separated field is in ``blacklist(user)``.

    A stream-static left-anti join against the broadcast list (size-checked);
    lines without that field pass unchanged, since a null key never matches.
    """
    keyed = lines.withColumn("_user", F.try_element_at(F.split(F.col(col), sep, -1), F.lit(field)))
    bl = bounded_broadcast(blacklist.select(F.col("user").alias("_user")).distinct(), max_rows)
    return keyed.join(bl, "_user", "left_anti").drop("_user")
