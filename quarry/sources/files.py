"""Line tables as files: reassembling file contents, JSON documents, packed
archives of small files, and file inventories.

A *line table* has one row per line with ``path``, ``line_no`` (1-based),
``line`` and ``modified_at``. A file is the set of rows sharing a path; its
content is its lines in ``line_no`` order, each followed by a newline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_segment(path_col) -> "F.Column":
    """The first folder of an absolute path (``/grades/x/y.txt`` gives ``grades``)."""
    return F.split(path_col, "/", -1)[1]


def file_contents(lines: DataFrame) -> DataFrame:
    """One row per path: ``content`` (string) and ``modified_at``.

    Lines are gathered per file with a partial aggregate and put in ``line_no``
    order; a file must fit in one task's memory, as any single document does.
    """
    per_file = lines.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_ls"),
        F.max("modified_at").alias("modified_at"),
    )
    body = F.concat(F.array_join(F.transform("_ls", lambda x: x["line"]), "\n"), F.lit("\n"))
    return per_file.select("path", body.alias("content"), "modified_at")


def read_json_arrays(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each file of ``lines`` as one JSON array of objects; one row per element.

    ``schema`` is the element type, e.g. ``"name string, source bigint"``. A
    missing field gives null; a file that is not a valid array gives no rows.
    """
    docs = file_contents(lines)
    parsed = docs.select("path", F.from_json("content", f"array<struct<{_struct_body(schema)}>>").alias("_a"))
    return parsed.select("path", F.explode("_a").alias("_e")).select("path", "_e.*")


def read_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse one JSON object per line; a missing field gives null."""
    return lines.select(F.from_json("line", schema).alias("_o")).select("_o.*")


def _struct_body(schema: str) -> str:
    return ", ".join(f"{part.split()[0]}: {part.split()[1]}" for part in (p.strip() for p in schema.split(",")))


def packed_records(lines: DataFrame) -> DataFrame:
    """(name, content) records of the files in ``lines``; content is UTF-8 bytes."""
    return file_contents(lines).select(F.col("path").alias("name"),
                                       F.encode("content", "UTF-8").alias("content"))


def pack_small_files(lines: DataFrame, dst: str, mode: str = "errorifexists") -> None:
    """Write every file of ``lines`` as a (name, content) record into an archive.

    The ``rebalance`` hint lets adaptive execution size the output partitions
    to the advisory partition size, so the archive is a few large Parquet files
    whatever the number of small input files.
    """
    packed_records(lines).hint("rebalance").write.mode(mode).parquet(dst)


def read_packed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by ``pack_small_files`` back as (name, content)."""
    return spark.read.schema("name string, content binary").parquet(path)


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per file: path, folder, file_name, n_bytes, n_lines, modified_at.

    Sizes come from summing ``octet_length(line) + 1`` per file, so contents are
    never assembled.
    """
    return lines.groupBy("path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("n_bytes"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("modified_at").alias("modified_at"),
    ).select(
        "path",
        F.regexp_extract("path", r"^(.*/)", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "n_bytes", "n_lines", "modified_at",
    )


def binary_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of real files under ``root`` (path, length, modified_at).

    Uses the ``binaryFile`` source without selecting ``content``, so no file body
    is read. Note that this source skips empty files and names starting with
    ``_`` or ``.``.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
          .select("path", "length", "modificationTime"))
    return df.select(
        "path",
        F.regexp_extract("path", r"^(.*/)", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
