"""Session helpers: where jobs keep their output and checkpoints, and a
size-checked broadcast.

Output and checkpoints live under the shared folder named by the session's
``spark.checkpoint.dir`` (on a cluster this must be a shared file system).
``spark.quarry.outputDir`` overrides the output root. A machine-local temporary
folder is used only when neither is set and the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_CONF = "spark.quarry.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set for the SparkContext as well.

    Reads ``spark.checkpoint.dir``; when unset in local mode a fresh temporary
    folder is taken (as in tests). On a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_root(spark)
    root = base.rstrip("/") + "/quarry-output"
    spark.conf.set(OUTPUT_CONF, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the output root, e.g. ``output_path(spark, "word_count")``."""
    return "/".join([output_root(spark), *parts])


def job_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """The output folder of ``job`` run over the tables in ``data_dir``.

    Keyed by a hash of the input folder, so runs over different inputs never
    share (or upsert into) each other's tables.
    """
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, job, tag)



def local_dir(path: str) -> str | None:
    """The local file-system path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("//", "/", 1) if path.startswith("file://") else path[5:]
    if "://" in path:
        return None
    return path


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check runs a ``limit(max_rows + 1).count()``, which stops scanning early,
    so the broadcast side has a proven size bound. Beyond it the plain frame is
    returned and Spark picks a shuffle join (adaptive execution may still
    broadcast at run time from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to a folder of its own in the checkpoint folder and read back.

    Like ``checkpointed``, but stored by columns and compressed, which suits large tables.
    """
    path = f"{checkpoint_root(df.sparkSession)}/saved-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
