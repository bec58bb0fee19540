"""Exact k-means on whole numbers with subvector dictionaries.

Vectors are gathered into chunks, and each chunk is encoded without loss: its
dimensions are cut into blocks, and every block keeps its distinct subvectors once,
with a code for each vector. A round then takes the distance of each distinct
subvector to the centroids once and adds up the partial distances by code. New
centroids come from counts of codes in the same way, so all sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import map_partitions
from quarry.llm.scratch import Scratch
from quarry.llm.search import quantised
from quarry.session import checkpointed
from quarry.sources.tables import load

#: Vectors of a chunk; codes then fit into 16 bits.
CHUNK = 8192
#: Neighbouring blocks are joined while their distinct subvectors stay below this share of the chunk's vectors.
DISTINCT = 0.25
#: Components may be this large; squared distances then fit into a long for up to 128 dimensions.
LARGEST = 2 ** 27

Block = tuple[int, np.ndarray, np.ndarray]  # first dimension, distinct subvectors, code of each vector


def encode(vectors: np.ndarray) -> list[Block]:
    """The dictionaries of a chunk: one dimension to a block at first, wider ones where vectors repeat."""
    blocks = []
    for i, column in enumerate(vectors.T):
        entries, codes = np.unique(column, return_inverse=True)
        blocks.append((i, entries[:, None], codes))
    width = 0
    while len(blocks) != width:
        width, joined = len(blocks), []
        while blocks:
            first, entries, codes = blocks.pop(0)
            if blocks:
                _, others, more = blocks[0]
                pairs, both = np.unique(codes * len(others) + more, return_inverse=True)
                if len(pairs) <= DISTINCT * len(vectors):
                    blocks.pop(0)
                    entries, codes = np.hstack([entries[pairs // len(others)], others[pairs % len(others)]]), both
            joined.append((first, entries, codes))
        blocks = joined
    return blocks


def assign(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the smaller number) and its squared distance."""
    total = np.zeros((len(blocks[0][2]), len(centroids)), dtype=np.int64)
    for first, entries, codes in blocks:
        apart = entries[:, None, :] - centroids[None, :, first:first + entries.shape[1]]
        total += (apart * apart).sum(axis=2)[codes]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def cluster_sums(blocks: list[Block], nearest: np.ndarray, clusters: int) -> np.ndarray:
    """For each cluster the sum of its vectors, and their number in a last column."""
    sums = []
    for _, entries, codes in blocks:
        counts = np.bincount(nearest * len(entries) + codes, minlength=clusters * len(entries))
        sums.append(counts.reshape(clusters, -1) @ entries)
    return np.hstack([*sums, np.bincount(nearest, minlength=clusters)[:, None]])


CODED = "array<struct<first:int,width:int,entries:binary,codes:binary>>"


def encoded(vectors: DataFrame) -> DataFrame:
    """Chunks of ``vectors`` (``id``, ``v``): their ``ids`` and dictionary-encoded ``blocks``."""
    struct = pa.struct([("first", pa.int32()), ("width", pa.int32()), ("entries", pa.binary()), ("codes", pa.binary())])
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("blocks", pa.list_(struct))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for i in range(0, batch.num_rows, CHUNK // 4):
                waiting.append(batch.slice(i, CHUNK // 4))
                if sum(b.num_rows for b in waiting) > CHUNK * 3 // 4:
                    yield chunk(pa.Table.from_batches(waiting))
                    waiting = []
        if waiting:
            yield chunk(pa.Table.from_batches(waiting))

    def chunk(table: pa.Table) -> pa.RecordBatch:
        matrix = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        if np.abs(matrix).max() > LARGEST:
            raise ValueError(f"a vector component lies beyond {LARGEST}")
        blocks = [{"first": i, "width": entries.shape[1], "entries": entries.tobytes(), "codes": codes.astype(np.uint16).tobytes()}
                  for i, entries, codes in encode(matrix.astype(np.int64))]
        return pa.RecordBatch.from_pylist([{"ids": table["id"].to_pylist(), "blocks": blocks}], schema=schema)

    return vectors.select("id", "v").mapInArrow(run, f"ids array<long>, blocks {CODED}")


def decoded(blocks: list[dict]) -> list[Block]:
    return [(b["first"], np.frombuffer(b["entries"], dtype=np.int64).reshape(-1, b["width"]), np.frombuffer(b["codes"], dtype=np.uint16)) for b in blocks]


def moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the exact floor of each mean; those without vectors stay."""
    def total(batches: Iterator[list[list]]) -> Iterator[tuple]:
        sums = 0
        for (coded,) in batches:
            for blocks in map(decoded, coded):
                sums = sums + cluster_sums(blocks, assign(blocks, centroids)[0], len(centroids))
        if not isinstance(sums, int):
            yield from enumerate(sums.tolist())

    sums = map_partitions(chunks.select("blocks"), total, "cluster int, sums array<long>")
    cells = sums.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(F.sum("part").alias("total"))
    table = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for r in cells.collect():  # one row for each centroid and dimension
        table[r.cluster, r.place] = r.total
    counts = table[:, -1:]
    return np.where(counts > 0, table[:, :-1] // np.maximum(counts, 1), centroids)


def k_means(vectors: DataFrame, order: Column, clusters: int = 8, rounds: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``key``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of each vector.

    ``vector`` holds whole numbers as doubles, equally many in each row, and ``key`` is
    a whole number. The first ``clusters`` rows by ``order`` are the first centroids;
    fewer rows give fewer clusters. Each round assigns every vector to its nearest
    centroid and moves the centroids to the floor of their means. Rounds end early
    when no centroid moves, as later ones would change nothing. The hash is that of
    the final centroid's components, joined by commas.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), order.alias("_order"))
    first = rows.orderBy(F.asc_nulls_last("_order"), "v").limit(clusters).collect()
    centroids = np.array([r.v for r in first], dtype=np.int64).reshape(len(first), len(first[0].v) if first else 0)
    scratch = Scratch(vectors.sparkSession)
    try:
        chunks = scratch.save(encoded(rows))
        for _ in range(rounds if first else 0):
            before, centroids = centroids, moved(chunks, centroids)
            if (before == centroids).all():
                break

        def place(batches: Iterator[list[list]]) -> Iterator[tuple]:
            for ids, coded in batches:
                for some, blocks in zip(ids, coded, strict=True):
                    nearest, distance = assign(decoded(blocks), centroids)
                    yield from zip(some, nearest.tolist(), distance.tolist(), strict=True)

        placed = scratch.save(map_partitions(chunks, place, f"`{key}` long, cluster int, distance long"))
        inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
        of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
        hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
        return checkpointed(placed.select(
            "*", of_cluster([inertia.get(i, 0) for i in range(len(first))]).cast("long").alias("cluster_inertia"),
            F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(hashes).cast("string").alias("centroid_sha256")))
    finally:
        scratch.remove()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the 64-dimensional embeddings in whole numbers, from seeded random vectors.

    Vectors that are null, have another length, or hold a null or non-finite component are left out.
    """
    vectors = load(spark, data_dir, "embeddings").select("vec_id", quantised("embedding", 1024).alias("vector")).where("size(vector) = 64")
    return k_means(vectors, F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256))
