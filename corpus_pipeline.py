"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
works on what the one before kept; all but the last return the columns of
``docs``. ``run`` applies them to the ``documents`` table of a data folder and
writes every stage's result, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, near_duplicates, packing, personal, toxicity
from quarry.llm.batches import filter_texts
from quarry.llm.scratch import Scratch
from quarry.llm.training import id_part
from quarry.sources.tables import load

#: A document needs one language for at least this share of its letters.
MAIN_LANGUAGE = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rated toxic by a model of the labelled ones; a third of the labels stays unseen for evaluation."""
    model = toxicity.train(docs, load(spark, data_dir, "labels").where(id_part(3) != 1))
    shared = spark.sparkContext.broadcast(model)
    return filter_texts(docs, lambda texts: (shared.value.rate(t)[0] < toxicity.TOXIC for t in texts))


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those in which no language has half of them."""
    shared = spark.sparkContext.broadcast(language.train(docs.where(id_part(4) != 2)))

    def keep(texts: list) -> list[bool]:
        rated = [shared.value.rate(t) for t in texts]
        return [found != language.UNKNOWN and share >= MAIN_LANGUAGE for found, share, _ in rated]

    return filter_texts(docs, keep)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    first = near_duplicates.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the character counts up to date."""
    return personal.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences; ``ids`` holds 32-bit token ids."""
    return packing.pack_texts(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_copy),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; only the last result stays on disk."""
    docs, before = load(spark, data_dir, "documents"), None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.save(stage(spark, docs, data_dir))
        if before:
            before.remove()
        before = scratch
    return docs
