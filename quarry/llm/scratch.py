"""Intermediate tables of iterative jobs, in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_root


class Scratch:
    """A folder of its own for the tables of one job.

    A written table cuts the lineage, survives lost executors and tells Spark its
    true size, which a chain of checkpoints does not: their size estimates multiply
    with every join until planning stalls.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.path, self.tables = spark, f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}", 0

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back."""
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder with all its tables."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
