"""Jobs over the wide-column profile table (``profile_cells``) and profile
updates (``profile_updates``), plus the corpus word count stored as cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_words
from quarry.operators import cells as C
from quarry.operators.aggregates import word_count
from quarry.session import job_output
from quarry.sources.tables import load, text_folder

# Where each profile field is stored: column -> (family, qualifier).
PROFILE_LAYOUT = {
    "name": ("info", "name"),
    "age": ("info", "age"),
    "gender": ("info", "gender"),
    "phone": ("info", "phone"),
    "city": ("address", "city"),
    "street": ("address", "street"),
    "zip": ("address", "zip"),
}


def _cells(spark, data_dir):
    return load(spark, data_dir, "profile_cells").select(*C.CELL_COLUMNS)


def profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the update batch really changes, cell by cell with old and new value, for systems that follow the table."""
    new = C.rows_to_cells(load(spark, data_dir, "profile_updates"), "row_key", PROFILE_LAYOUT, "version")
    return C.changed_cells(_cells(spark, data_dir), new)


def put_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update batch into the profile table (newest version per cell)
    and write the merged table, replacing the old one."""
    updates = load(spark, data_dir, "profile_updates")
    new = C.rows_to_cells(updates, "row_key", PROFILE_LAYOUT, "version")
    merged = C.put_cells(_cells(spark, data_dir), new, max_versions=1)
    out = job_output(spark, "profile_cells_merged", data_dir)
    merged.write.mode("overwrite").partitionBy("family").parquet(out)
    return spark.read.schema("row_key string, qualifier string, version bigint, cell_value string, family string") \
        .parquet(out).select(*C.CELL_COLUMNS)


def get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells of the row keys named in the update batch."""
    keys = load(spark, data_dir, "profile_updates").select("row_key")
    return C.get_rows(_cells(spark, data_dir), keys).select(*C.CELL_COLUMNS)


def scan_column(spark: SparkSession, data_dir: str, family: str = "address", qualifier: str = "city") -> DataFrame:
    """One column across every row of the profile table."""
    return C.scan_column(_cells(spark, data_dir), family, qualifier)


def delete_cells(spark: SparkSession, data_dir: str, family: str = "info", qualifier: str = "age") -> DataFrame:
    """Delete the newest version of one column in every row; write the table."""
    kept = C.delete_newest_of_column(_cells(spark, data_dir), family, qualifier)
    out = job_output(spark, "profile_cells_deleted", data_dir)
    kept.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*C.CELL_COLUMNS)


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile cells pivoted into one wide row per row key."""
    cols = [(fam, qual, name) for name, (fam, qual) in PROFILE_LAYOUT.items()]
    return C.pivot_current(_cells(spark, data_dir), cols).select("row_key", *PROFILE_LAYOUT)


def word_count_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace word counts of the corpus stored as cells (word, content:count),
    replacing the stored cell table, grouped by family on disk."""
    counts = word_count(text_folder(spark, data_dir, "/corpus/"), "line", tokens=whitespace_words)
    cells = counts.select(F.col("word").alias("row_key"), F.lit("content").alias("family"),
                          F.lit("count").alias("qualifier"), F.col("cnt").cast("string").alias("cell_value"))
    out = job_output(spark, "word_count_cells", data_dir)
    cells.write.mode("overwrite").partitionBy("family").parquet(out)
    return spark.read.schema("row_key string, qualifier string, cell_value string, family string") \
        .parquet(out).select("row_key", "family", "qualifier", "cell_value")
