"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so the
same shingle is kept or left out in every document. A long document has a long
sketch, which is why a short document's share in a much longer one can still be
estimated, and the sketch of two documents together follows from their sketches.
Short texts would keep next to nothing, so the lowest few hashes always stay.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_columns, map_partitions
from quarry.llm.near_duplicates import shingles
from quarry.sources.tables import load

#: One in so many shingle hashes is kept.
SCALE = 8
THRESHOLD = np.uint64(2 ** 64 // SCALE)
#: So many of a text's lowest hashes are kept in any case.
LEAST = 64
HIGHEST = np.uint64(2 ** 64 - 1)


def trimmed(hashes: np.ndarray) -> np.ndarray:
    """What a sketch keeps of a set's hashes, given in order."""
    return hashes[:max(LEAST, int(np.searchsorted(hashes, THRESHOLD)))]


def sketch(text: str | None) -> np.ndarray:
    """The sketch of a text's 5-word shingles; without words, or without text, it is empty."""
    return trimmed(shingles(text))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two documents' shingles together."""
    return trimmed(np.union1d(a, b))


def _known_below(a: np.ndarray) -> np.uint64:
    """Up to this hash a sketch lacks none of its document's."""
    return HIGHEST if len(a) < LEAST else max(THRESHOLD - np.uint64(1), a[-1])


def _comparable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Both sketches up to the hash that both know, and the number of hashes they share."""
    end = min(_known_below(a), _known_below(b))
    a, b = (x[:np.searchsorted(x, end, side="right")] for x in (a, b))
    return a, b, len(np.intersect1d(a, b, assume_unique=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two documents; two without words are alike."""
    a, b, both = _comparable(a, b)
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of ``a``'s shingles that ``b`` holds; all of them if ``a`` has none."""
    a, b, both = _comparable(a, b)
    return both / len(a) if len(a) else 1.0


def as_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype=">u8").astype(np.uint64)


def fingerprints(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` of each row; ``from_text`` gives the sketch back for comparing."""
    def sign(keys: list, texts: list) -> Iterator[tuple]:
        return ((k, as_text(sketch(t))) for k, t in zip(keys, texts, strict=True))

    return map_columns(docs.select(key, text_col), sign, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint string")


def in_runs(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``id``, ``text``) in runs of ascending ids, one for each partition.

    Every run ends with a guest (``guest`` = 1): the first row of the next run, or of
    the first one after the last. So each row's successor lies beside it, and texts
    move once. The driver holds one id for each partition. Rows without an id come
    first, and rows with equal ids follow each other in the order of their texts.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.withColumn("place", F.coalesce("id", F.lit(-2 ** 63)))
    ranges = placed.select("place").repartitionByRange(parts, "place").withColumn("part", F.spark_partition_id())
    starts = np.sort([r.start for r in ranges.groupBy("part").agg(F.min("place").alias("start")).collect()]).astype(np.int64)

    @F.pandas_udf("array<int>")
    def runs(place: pd.Series) -> pd.Series:
        run = np.searchsorted(starts, place.to_numpy(), side="right") - 1
        return pd.Series(list(np.stack([run, np.where(starts[run] == place, (run - 1) % len(starts), -1)], axis=1)))

    return (placed.select("*", F.posexplode(runs("place")).alias("guest", "run")).where("run >= 0")
            .repartitionById(len(starts) or 1, F.col("run")).sortWithinPartitions("run", "guest", "place", "text")
            .select("id", "text", "guest", "run"))


EDITED = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edit_fingerprints(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one, for every row.

    A text is edited by replacing its second half by the beginning of the next text,
    in order of whole-number ``key`` (after the last comes the first). ``near_edited``
    and ``near_next`` are the likeness of its fingerprint to those of the edited and
    of the next text. Null texts count as empty.
    """
    def compare(batches: Iterator[list[list]]) -> Iterator[tuple]:
        rows = ((i, text or "", guest, run, sketch(text)) for columns in batches for i, text, guest, run in zip(*columns, strict=True))
        for (i, text, guest, run, own), (_, after, _, next_run, following) in pairwise(rows):
            if guest or run != next_run:
                continue
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            changed = sketch(edited)
            yield (i, len(text), hashlib.sha256(edited.encode(errors="replace")).hexdigest(), as_text(own), as_text(changed),
                   likeness(own, changed), likeness(own, following))

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_partitions(in_runs(rows), compare, f"`{key}` long, {EDITED}")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with both likenesses."""
    return edit_fingerprints(load(spark, data_dir, "documents"))
