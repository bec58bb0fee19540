"""Running a plain function over the columns of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Texts handed to a function at once; keeps a task's memory small with long texts.
BATCH_ROWS = 1000


def map_partitions(df: DataFrame, function: Callable[[Iterator[list[list]]], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """The rows that ``function`` makes of each partition of ``df``.

    ``function`` gets an iterator over batches, each a list of one list of Python
    values for every column of ``df``, and yields result rows as tuples in the
    order of ``schema``.
    """
    fields = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS))
        rows: Iterator[tuple[Any, ...]] = iter(function([c.to_pylist() for c in part.columns] for part in parts))
        while some := list(islice(rows, BATCH_ROWS)):
            columns = [pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, fields)


def map_columns(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """The rows that ``function`` makes of each batch of ``df``, given one list of values for each column."""
    return map_partitions(df, lambda batches: (row for columns in batches for row in function(*columns)), schema)


def filter_texts(df: DataFrame, keep: Callable[[list], Iterable[bool]], text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text ``keep`` says yes to; it gets a list of texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(i, BATCH_ROWS)
                yield part.filter(pa.array(list(keep(part.column(text_col).to_pylist())), pa.bool_()))

    return df.mapInArrow(run, df.schema)
