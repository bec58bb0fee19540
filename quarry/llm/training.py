"""Choosing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` of ``rows``: those with the lowest hash of ``key``, in a column ``_order``.

    The same rows are chosen on every run, and few enough to broadcast.
    """
    return F.broadcast(rows.withColumn("_order", F.xxhash64(key)).orderBy("_order", key).limit(limit))


def id_part(parts: int, key: str = "doc_id") -> Column:
    """A fixed part number from 0 for each row, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts
