"""Writers: delimited text and routing rows to outputs named by their data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write every row as one line of its columns joined by ``sep``.

    ``mode="overwrite"`` replaces earlier output at ``path``.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_text_pairs(spark, path: str, key: str, value: str, value_type: str = "bigint",
                    sep: str = "\t") -> DataFrame:
    """Read lines written by ``write_text`` for two columns, splitting at the last
    ``sep`` so that a key may itself contain the separator."""
    lines = spark.read.option("lineSep", "\n").text(path)
    pattern = f"(?s)^(.*){sep}([^{sep}]*)\\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast(value_type).alias(value),
    )


def write_routed(df: DataFrame, path: str, route: Sequence[str] | str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Send each row to the output folder named by its ``route`` column(s).

    The ``rebalance`` hint clusters rows by route so each task writes few
    folders, and lets adaptive execution split a large route into
    advisory-sized partitions, so a hot route is written by many tasks.
    """
    route = [route] if isinstance(route, str) else list(route)
    df.hint("rebalance", *route).write.mode(mode).partitionBy(*route).format(fmt).save(path)
