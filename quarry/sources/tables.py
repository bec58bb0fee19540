"""Loading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: File streams skip files this much older than the newest one seen; late files must count.
ANY_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_folder(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Rows of ``text_files`` whose path starts with one of ``folders``.

    The prefix test is a ``startswith`` predicate, which Parquet receives as a
    pushed ``StringStartsWith`` filter.
    """
    from pyspark.sql import functions as F

    df = load(spark, data_dir, "text_files")
    cond = None
    for folder in folders:
        c = F.col("path").startswith(folder)
        cond = c if cond is None else (cond | c)
    return df.where(cond)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a folder on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stored_files(spark: SparkSession, path: str) -> set[str]:
    """Name, size and modification time of every file of a table, as a file stream sees them."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = set()
    while files.hasNext():
        f = files.next()
        if not f.getPath().getName().startswith(("_", ".")):
            found.add(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return found


def table_state(spark: SparkSession, data_dir: str, name: str, log: str) -> str:
    """A text that changes when table ``name`` is written anew, but not when files are added to it.

    For a table stored as one file this is its size and time. For a folder, ``log`` keeps the
    files seen so far: once one of them has gone, the table is another, and
    numbering goes on with the next generation.
    """
    path = table_path(data_dir, name)
    files = stored_files(spark, path)
    if not is_directory(spark, path):
        return ":" + min(files).rsplit("/", 1)[-1]
    schema = "generation int, file string"
    seen = spark.read.schema(schema).parquet(log).collect() if is_directory(spark, log) else []
    generation = max((r.generation for r in seen), default=0)
    known = {r.file for r in seen if r.generation == generation}
    if not known <= files:
        generation, known = generation + 1, set()
    if files - known:
        spark.createDataFrame([(generation, f) for f in sorted(files - known)], schema).coalesce(1).write.mode("append").parquet(log)
    return f":{generation}" if generation else ""


def stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a stream of its Parquet files.

    A table stored as a folder is streamed file by file; a table stored as one
    file is picked out of ``data_dir`` with a file-name filter, since a file
    stream source watches folders.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
