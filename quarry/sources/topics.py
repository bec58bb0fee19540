"""Topic I/O.

With a Kafka connector on the classpath and ``servers`` given, these use
Spark's ``kafka`` source and sink (``acks=1``: acknowledged by the partition
leader). Without one, a topic is a folder of Parquet files with Kafka's
record columns, which keeps the jobs runnable and testable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import utf8_text


def read_topic(spark: SparkSession, topics: list[str], servers: str | None = None,
               folder: str | None = None, streaming: bool = False,
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topics``; returns topic, partition_id, msg_offset, msg_time,
    msg_key and msg_value (decoded as UTF-8)."""
    if servers:
        reader = spark.readStream if streaming else spark.read
        raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())
        raw = raw.select("topic", F.col("partition").alias("partition_id"), F.col("offset").alias("msg_offset"),
                         F.col("timestamp").cast("timestamp_ntz").alias("msg_time"),
                         F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
    else:
        if folder is None:
            raise ValueError("either servers or folder is needed")
        reader = spark.readStream if streaming else spark.read
        raw = reader.schema(
            "topic string, partition_id int, msg_offset bigint, msg_time timestamp_ntz, "
            "msg_key binary, msg_value binary").parquet(folder)
        raw = raw.where(F.col("topic").isin(topics))
    return raw.select("topic", "partition_id", "msg_offset", "msg_time",
                      utf8_text("msg_key").alias("msg_key"), utf8_text("msg_value").alias("msg_value"))


def write_topic(messages: DataFrame, topic: str, servers: str | None = None, folder: str | None = None,
                mode: str = "append") -> None:
    """Publish rows with string ``key`` (may be null) and ``value`` to ``topic``.

    A folder topic is appended to, as a topic is; ``mode="overwrite"`` replaces it.
    """
    out = messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("kafka.acks", "1").option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("either servers or folder is needed")
    (out.select(F.lit(topic).alias("topic"), F.encode("key", "UTF-8").alias("msg_key"),
                F.encode("value", "UTF-8").alias("msg_value"))
     .write.mode(mode).parquet(f"{folder}/topic={topic}"))


def read_published(spark: SparkSession, topic: str, folder: str) -> DataFrame:
    """Messages published to a folder topic, decoded: topic, msg_key, msg_value."""
    df = spark.read.schema("topic string, msg_key binary, msg_value binary").parquet(f"{folder}/topic={topic}")
    return df.select("topic", utf8_text("msg_key").alias("msg_key"), utf8_text("msg_value").alias("msg_value"))
