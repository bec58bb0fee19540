"""Jobs over message-topic records (``topic_messages``: topic, partition_id,
msg_offset, msg_time, msg_key, msg_value), laid out as a Kafka source delivers
them, and publishing to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import utf8_text
from quarry.sources.tables import load
from quarry.sources import topics as topic_io


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return messages.select("topic", "partition_id", "msg_offset", "msg_time",
                           utf8_text("msg_key").alias("msg_key"), utf8_text("msg_value").alias("msg_value"))


def read_topic(spark: SparkSession, data_dir: str, topics=("words", "access")) -> DataFrame:
    """All messages of the given topics with keys and payloads as text."""
    msgs = load(spark, data_dir, "topic_messages").where(F.col("topic").isin(list(topics)))
    return decoded_messages(msgs)


def access_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users (second comma field) of access messages that have one."""
    msgs = load(spark, data_dir, "topic_messages").where(F.col("topic") == "access")
    line = utf8_text("msg_value")
    parts = F.split(line, ",", -1)
    return (msgs.select(parts.alias("_p")).where(F.size("_p") >= 2)
            .select(F.col("_p")[1].alias("user_id")).distinct())


def write_topic(spark: SparkSession, data_dir: str, topic: str = "word_counts") -> DataFrame:
    """Publish the corpus word counts as keyless ``word<TAB>cnt`` messages."""
    from quarry.plans.documents import corpus_word_counts
    from quarry.session import job_output

    counts = corpus_word_counts(spark, data_dir)
    messages = counts.select(F.lit(None).cast("string").alias("key"),
                             F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("value"))
    target = job_output(spark, "topics", data_dir)
    topic_io.write_topic(messages, topic, folder=target, mode="overwrite")
    return topic_io.read_published(spark, topic, folder=target)
