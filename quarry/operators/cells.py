"""Bulk operations on a wide-column cell table.

A cell table has one row per stored cell version:
``(row_key, family, qualifier, version, cell_value)``. The *current* cell of
(row_key, family, qualifier) is its highest version; at equal versions the
greatest value wins. All operations are set-oriented DataFrame plans; nothing
is fetched row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "cell_value"]


def current_cells(cells: DataFrame) -> DataFrame:
    """The current version of every cell, via a max over (version, value) with a
    map-side partial aggregate."""
    best = cells.groupBy(*CELL).agg(F.max(F.struct("version", "cell_value")).alias("_b"))
    return best.select(*CELL, F.col("_b.version").alias("version"), F.col("_b.cell_value").alias("cell_value"))


def rows_to_cells(rows: DataFrame, row_key: str, columns: dict[str, tuple[str, str]], version: str) -> DataFrame:
    """Unpivot wide rows into cells. ``columns`` maps a source column to its
    (family, qualifier). Values are stored as text; null becomes the empty string."""
    entries = [F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                        F.coalesce(F.col(c).cast("string"), F.lit("")).alias("cell_value"))
               for c, (fam, qual) in columns.items()]
    return rows.select(F.col(row_key).alias("row_key"), F.col(version).alias("version"),
                       F.explode(F.array(*entries)).alias("_c")) \
        .select("row_key", "_c.family", "_c.qualifier", "version", "_c.cell_value")


def put_cells(cells: DataFrame, new_cells: DataFrame, max_versions: int = 1) -> DataFrame:
    """Upsert ``new_cells`` into ``cells`` keeping the ``max_versions`` newest
    versions of each cell.

    Versions are ordered by version, then new before old, then value; exact
    repeats count once.
    """
    tagged = (cells.select(*CELL_COLUMNS).withColumn("_new", F.lit(0))
              .unionByName(new_cells.select(*CELL_COLUMNS).withColumn("_new", F.lit(1))))
    if max_versions == 1:
        best = tagged.groupBy(*CELL).agg(F.max(F.struct("version", "_new", "cell_value")).alias("_b"))
        return best.select(*CELL, F.col("_b.version").alias("version"), F.col("_b.cell_value").alias("cell_value"))
    uniq = tagged.groupBy(*CELL_COLUMNS).agg(F.max("_new").alias("_new"))
    w = Window.partitionBy(*CELL).orderBy(F.desc("version"), F.desc("_new"), F.desc("cell_value"))
    return uniq.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_versions).select(*CELL_COLUMNS)


def changed_cells(cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """What ``put_cells`` of ``new_cells`` changes: cells that are new or get another current value.

    ``CELL``, ``old_value`` (null for a new cell), ``new_value`` and its ``version``. Both sides
    are compared in the one aggregation that also merges them.
    """
    tagged = (cells.select(*CELL_COLUMNS, F.lit(0).alias("_new"))
              .unionByName(new_cells.select(*CELL_COLUMNS, F.lit(1).alias("_new"))))
    merged = tagged.groupBy(*CELL).agg(
        F.max(F.when(F.col("_new") == 0, F.struct("version", "cell_value"))).alias("_before"),
        F.max(F.struct("version", "_new", "cell_value")).alias("_after"))
    return (merged.where(F.col("_before").isNull() | (F.col("_before.cell_value") != F.col("_after.cell_value")))
            .select(*CELL, F.col("_before.cell_value").alias("old_value"), F.col("_after.cell_value").alias("new_value"),
                    F.col("_after.version").alias("version")))


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Current cells of the row keys in ``keys(row_key)``; the semi-join runs
    before the aggregation so only the requested rows are aggregated."""
    wanted = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    return current_cells(wanted)


def scan_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Current value of one column across all rows; the family/qualifier filter
    is pushed to the Parquet scan."""
    col = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return current_cells(col).select("row_key", "version", "cell_value")


def delete_newest(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove every stored row of each target cell at its highest version.

    ``targets`` holds (row_key, family, qualifier). Lower versions stay, so the
    previous version becomes current; all other rows stay unchanged.
    """
    t = targets.select(*CELL).distinct().withColumn("_t", F.lit(True))
    marked = cells.join(t, CELL, "left")
    w = Window.partitionBy(*CELL)
    top = F.max(F.when(F.col("_t"), F.col("version"))).over(w)
    return (marked.withColumn("_top", top)
            .where(F.col("_t").isNull() | (F.col("version") != F.col("_top")))
            .select(*CELL_COLUMNS))


def delete_newest_of_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Remove every stored row of one column's cells at their highest version.

    Other columns pass through as they are; only the column's own rows are shuffled.
    """
    mine = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    top = F.max("version").over(Window.partitionBy("row_key"))
    older = cells.where(mine).withColumn("_top", top).where(F.col("version") < F.col("_top"))
    return cells.where(~mine).select(*CELL_COLUMNS).unionByName(older.select(*CELL_COLUMNS))


def pivot_current(cells: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per row key with the current value of each (family, qualifier) as a
    column named by the third element; computed in one aggregation by row key
    with a conditional max per column."""
    aggs = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual),
                         F.struct("version", "cell_value")))["cell_value"].alias(name)
            for fam, qual, name in columns]
    return cells.groupBy("row_key").agg(*aggs)
