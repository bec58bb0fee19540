"""Sharding along a Hilbert curve over several metadata columns.

Each column is quantised into ``2 ** bits`` quantile cells, the cell coordinates
are mapped to their place on a Hilbert curve, and the rows sorted by that place
are cut into runs of equal row count. Neighbours on the curve are close in every
dimension, so each shard's files cover a small box of the metadata space and a
filter on any of the columns skips most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.session import checkpointed
from quarry.sources.tables import load

PREFIX = 7


def _ordinal(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """A number for each column that sorts as its values do.

    Strings become the number that their first seven bytes after the prefix
    common to all values spell. One aggregate over the table finds the prefixes.
    """
    texts = [c for c in names if isinstance(df.schema[c].dataType, StringType)]
    ends = df.agg(*[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]).first() if texts else None
    numbers = []
    for c in names:
        if c not in texts:
            numbers.append(F.col(c).cast("double"))
            continue
        i = texts.index(c)
        low, high = (ends[f"min_{i}"] or "").encode(), (ends[f"max_{i}"] or "").encode()
        shared = next((k for k, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
        head = F.rpad(F.hex(F.substring(F.encode(F.col(c), "UTF-8"), shared + 1, PREFIX)), 2 * PREFIX, "0")
        numbers.append(F.conv(head, 16, 10).cast("double"))
    return numbers


def quantised(df: DataFrame, names: Sequence[str], bits: int) -> list[Column]:
    """A cell number from 0 to ``2 ** bits - 1`` for each column, by its quantiles over all rows.

    Nulls, and values that are no number, fall into cell 0.
    """
    numbers = _ordinal(df, names)
    steps = [k / 2 ** bits for k in range(1, 2 ** bits)]
    cuts = df.agg(*[F.percentile_approx(n, steps, 10_000).alias(f"q{i}") for i, n in enumerate(numbers)]).first()
    cells = []
    for i, n in enumerate(numbers):
        edges = sorted(set(cuts[f"q{i}"] or []))
        above = sum([F.when(n > e, 1).otherwise(0) for e in edges], F.lit(0))
        cells.append(F.when(n.isNull() | F.isnan(n), 0).otherwise(above))
    return cells


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The place on the Hilbert curve of a cell with the given coordinates.

    Works down the bits of the coordinates from the highest: each level reflects
    or swaps the lower bits so that the curve leaves a cell where it enters the
    next, and the interleaved bits, read as a Gray code, give the place.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(n)]) if bits > 1 else None

    def turn(x: Column, s: Column) -> Column:
        low, here, first = s["bit"] - 1, F.get(x, s["axis"]), F.get(x, F.lit(0))
        swap = (first.bitwiseXOR(here)).bitwiseAND(low)
        is_set = here.bitwiseAND(s["bit"]) != 0
        return F.transform(x, lambda v, k: F.when(is_set, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((k == 0) & (s["axis"] == 0), v)
                           .when((k == 0) | (k == s["axis"]), v.bitwiseXOR(swap)).otherwise(v))

    turned = F.array(*[c.cast("int") for c in cells])
    if steps is not None:
        turned = F.aggregate(steps, turned, turn)

    def place(x: Column) -> Column:
        bits_in_order = F.flatten(F.transform(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), lambda b: F.transform(
            x, lambda v: F.getbit(v, b).cast("long"))))
        # A Gray code turns into a number by letting every bit flip when the one before it is set.
        return F.aggregate(bits_in_order, F.struct(F.lit(0).cast("long").alias("value"), F.lit(0).cast("long").alias("last")),
                           lambda acc, b: F.struct(
                               (acc["value"] * 2 + acc["last"].bitwiseXOR(b)).alias("value"),
                               acc["last"].bitwiseXOR(b).alias("last")))["value"]

    return F.transform(F.array(turned), place)[0]


def hilbert_shards(df: DataFrame, key: str, dimensions: Sequence[str], shards: int, bits: int = 5) -> DataFrame:
    """``df`` with its ``curve`` place, its ``shard`` and its gapless ``slot`` there.

    Rows are sorted by curve place, then by ``key`` (unique), and cut into
    ``shards`` runs whose row counts differ by one at most. Positions come from a
    range-partitioned sort: each partition numbers its own rows, and a window over
    one row for each partition adds up the offsets, so a cell that holds a third
    of all rows spreads over many tasks. The sorted rows are checkpointed, as a
    second sort might cut its ranges elsewhere. Pass only the columns you need.
    """
    taken = {c.lower() for c in df.columns} & {"curve", "shard", "slot", "_part", "_place", "_before", "_total"}
    if taken:
        raise ValueError(f"columns {sorted(taken)} are names of this operator's results")
    cells = quantised(df, dimensions, bits)
    curve = df.withColumn("curve", hilbert_index(cells, bits))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = checkpointed(
        curve.repartitionByRange(parts, "curve", key).sortWithinPartitions("curve", key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"))
    # One offset row for each partition: small enough to broadcast at any size of the input.
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn("shard", F.expr(f"cast((_before + _place) * {shards} div _total as int)"))
            .withColumn("slot", F.expr(f"_before + _place - (shard * _total + {shards - 1}) div {shards}").cast("long"))
            .drop("_part", "_place", "_before", "_total"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a frame with ``shard`` and ``curve`` as one folder for each shard, in curve order.

    Sorted runs give each file narrow minimum and maximum values of every
    dimension, which lets readers skip files. ``path`` must not exist.
    """
    parts = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (sharded.repartitionByRange(parts, "shard", "curve", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards along a Hilbert curve over source, language and length.

    Shards hold equal numbers of rows, one apart at most (``law`` is ``rows``).
    ``size`` is the text's UTF-8 length plus one; a null text has none.
    """
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"))
    placed = hilbert_shards(docs, "doc_id", ("source", "lang", "size"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
