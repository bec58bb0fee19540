"""Jobs over ``text_files``: lines of many small text files grouped in folders
(``/corpus/`` prose, ``/tags/`` comma lists, ``/grades/``, ``/stars/``,
``/mail/``, ``/pairs/``, ``/scores/``, ``/numbers/``, ``/json/...``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import DECIMAL_RE, INTEGER_RE, parse_long, split_keep_leading
from quarry.operators.aggregates import frequent_words, word_count as count_words
from quarry.operators.ranking import top_n, top_n_per_group, with_global_position
from quarry.session import job_output
from quarry.sources import files
from quarry.sources.records import delimited_records
from quarry.sources.sinks import read_text_pairs, write_routed, write_text
from quarry.sources.tables import load, text_folder


# --------------------------------------------------------------------- reading

def read_lines(spark: SparkSession, data_dir: str, folders=("/corpus/", "/tags/")) -> DataFrame:
    """The lines of several folders as one table, empty lines included."""
    return text_folder(spark, data_dir, *folders).select("path", "line_no", "line")


def read_tagged(spark: SparkSession, data_dir: str, folders=("/grades/", "/stars/")) -> DataFrame:
    """Lines of several folders in one scan, tagged with their first path segment."""
    df = text_folder(spark, data_dir, *folders)
    return df.select(files.first_segment(F.col("path")).alias("tag"), "path", "line_no", "line")


def read_json_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-line JSON array files of (name, source) as one row per element."""
    lines = text_folder(spark, data_dir, "/json/students/")
    return files.read_json_arrays(lines, "name string, source bigint").select("path", "name", "source")


def high_scorer_ages(spark: SparkSession, data_dir: str, min_score: int = 80) -> DataFrame:
    """Age records (one JSON object per line) of students scoring at least
    ``min_score`` in any score array; repeated age lines stay.

    The qualifying names are applied with a left-semi join (a decorrelated
    ``IN`` subquery); nothing is collected to the driver.
    """
    students = files.read_json_arrays(text_folder(spark, data_dir, "/json/students/"),
                                      "name string, source bigint")
    good = students.where(F.col("source") >= min_score).select("name").distinct()
    ages = files.read_json_lines(text_folder(spark, data_dir, "/json/ages/"), "name string, age bigint")
    return ages.join(good, "name", "left_semi").select("name", "age")


# SQL projection and filter over the student score table.
HIGH_SCORERS_QUERY = "SELECT name, source FROM {students} WHERE source >= {min_score}"


def high_scorers(spark: SparkSession, data_dir: str, min_score: int = 80) -> DataFrame:
    """Students scoring at least ``min_score``, selected with Spark SQL over
    the parsed score arrays (repeats kept)."""
    students = files.read_json_arrays(text_folder(spark, data_dir, "/json/students/"),
                                      "name string, source bigint")
    return spark.sql(HIGH_SCORERS_QUERY, students=students, min_score=int(min_score))


def pack_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every small file into one (name, content) archive; returns the archive."""
    dst = job_output(spark, "packed_files", data_dir)
    files.pack_small_files(load(spark, data_dir, "text_files"), dst, mode="overwrite")
    return files.read_packed_files(spark, dst)


def read_packed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the files, then read the archive back byte for byte."""
    dst = job_output(spark, "packed_files_roundtrip", data_dir)
    files.pack_small_files(load(spark, data_dir, "text_files"), dst, mode="overwrite")
    return files.read_packed_files(spark, dst)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file with folder, name, byte size, line count and modification time."""
    return files.file_inventory(load(spark, data_dir, "text_files"))


# ----------------------------------------------------------------- word counts

def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, cnt) over /corpus/ lines cut at single spaces."""
    return count_words(text_folder(spark, data_dir, "/corpus/"), "line")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count space-separated words of the corpus and write ``word<TAB>cnt`` text,
    replacing earlier output; returns the counts read back from that output."""
    out = job_output(spark, "word_count", data_dir)
    write_text(corpus_word_counts(spark, data_dir), out, "\t", mode="overwrite")
    return read_text_pairs(spark, out, "word", "cnt")


def heavy_hitter_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Corpus words making up at least ``support`` of all words, with counts."""
    return frequent_words(corpus_word_counts(spark, data_dir), support).select("word", "cnt")


def ranked_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated tokens of the tag files, counted and numbered from most to
    least frequent (ties by token)."""
    counts = count_words(text_folder(spark, data_dir, "/tags/"), "line",
                         tokens=lambda c: split_keep_leading(c, ","))
    return with_global_position(counts, [F.desc("cnt"), F.asc("word")]).select("word", "cnt", "pos")


# ------------------------------------------------------------------- records

def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average of five subject scores per (id, name); of several valid
    sheets for one student only the one with the greatest total counts."""
    lines = text_folder(spark, data_dir, "/grades/")
    subjects = [f"s{i}" for i in range(1, 6)]
    fields = [("id", "string", None), ("name", "string", None)] + [(s, "double", DECIMAL_RE) for s in subjects]
    sheets = delimited_records(lines, fields, " ", collapse=True)
    total = sum((F.col(s) for s in subjects[1:]), F.col(subjects[0]))
    valid = sheets.select("id", "name", total.alias("total"))
    return (valid.groupBy("id", "name").agg(F.max("total").alias("total"))
            .withColumn("average", F.col("total") / 5))


def popularity_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of popularity scores per gender and the top scorer's name (ties to the
    greatest name); written with one output folder per gender."""
    lines = text_folder(spark, data_dir, "/stars/")
    rows = delimited_records(lines, [("name", "string", None), ("gender", "string", None),
                                     ("score", "bigint", INTEGER_RE)], " \t", collapse=True)
    result = rows.groupBy("gender").agg(
        F.max(F.struct("score", "name"))["name"].alias("top_name"),
        F.sum("score").alias("total"),
    )
    out = job_output(spark, "popularity_by_gender", data_dir)
    write_routed(result, out, "gender", mode="overwrite")
    return (spark.read.schema("top_name string, total bigint, gender string").parquet(out)
            .select("gender", "top_name", "total"))


# Provider: the text after the first "@" up to the next dot.
PROVIDER_RE = r"^[^@]*@([^.]*)\."


def email_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each mail address with its provider; each provider's rows are
    written to an output folder of their own."""
    lines = text_folder(spark, data_dir, "/mail/")
    counted = lines.groupBy(F.col("line").alias("address")).agg(F.count(F.lit(1)).alias("cnt"))
    result = (counted.withColumn("provider", F.regexp_extract("address", PROVIDER_RE, 1))
              .where(F.col("address").rlike(PROVIDER_RE) & (F.col("provider") != "")))
    out = job_output(spark, "email_provider_counts", data_dir)
    write_routed(result.select("address", "cnt", "provider"), out, "provider", mode="overwrite")
    return (spark.read.schema("address string, cnt bigint, provider string").parquet(out)
            .select("provider", "address", "cnt"))


def _integer_pairs(spark, data_dir, folder, first_int: bool):
    lines = text_folder(spark, data_dir, folder)
    first = ("a", "bigint", INTEGER_RE) if first_int else ("a", "string", None)
    return delimited_records(lines, [first, ("b", "bigint", INTEGER_RE)], " ")


def secondary_sort_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer pairs sorted by first then second number with gap-free positions.

    Range partitioning on the first number alone keeps every row with the same
    first number in one partition; rows are sorted by both within partitions.
    """
    pairs = _integer_pairs(spark, data_dir, "/pairs/", True).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()).select(F.col("a").alias("num1"), F.col("b").alias("num2"))
    return with_global_position(pairs, [F.asc("num1"), F.asc("num2")],
                                partition_exprs=[F.asc("num1")]).select("num1", "num2", "pos")


def group_top_two(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The two largest values of each group; equal values each take a place."""
    rows = _integer_pairs(spark, data_dir, "/scores/", False).where(F.col("b").isNotNull())
    rows = rows.select(F.col("a").alias("grp"), F.col("b").alias("score"))
    top = top_n_per_group(rows, ["grp"], [F.desc("score")], n)
    return top.select("grp", "score", F.col("rnk").cast("int").alias("rnk"))


def _numbers(spark, data_dir):
    return text_folder(spark, data_dir, "/numbers/")


def top_three_numbers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` largest integers of the number files, compared as numbers."""
    nums = _numbers(spark, data_dir).select(parse_long("line", INTEGER_RE).alias("num")).where("num IS NOT NULL")
    return top_n(nums, [F.desc("num")], n).select("num", F.col("rnk").cast("int").alias("rnk"))


def take_first_numbers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` lines of the number files in (path, line_no) order."""
    rows = _numbers(spark, data_dir).select("path", "line_no", "line")
    return top_n(rows, [F.asc("path"), F.asc("line_no")], n, "pos").select(
        "path", "line_no", "line", F.col("pos").cast("int").alias("pos"))
