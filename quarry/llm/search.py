"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are cut into slices, and a score is the sum of its slice scores. First,
every block of candidates gives each query its best entries of every slice list
and resolves them; the k-th best of these scores is a safe cutoff. Then the cutoff
goes to all blocks, which collect the entries that reach their uniform share of it
(cutoff / slices) in some slice: any score that reaches the cutoff has such a
slice. Last, only the collected entries are resolved exactly. Blocks of bounded
size hold the candidates, so no task sees more than one block of each side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import top_n_per_group
from quarry.session import checkpointed
from quarry.sources.tables import load

SLICES = 2
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096
#: Queries scored at once within a block, which bounds the score matrix.
QUERY_ROWS = 256
#: Sums below this are exact in double precision.
EXACT = 2.0 ** 53


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _comparable(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides as doubles where all sums are exact in them, else as Python's integers."""
    size = max(1, vectors.shape[1]) * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if size < EXACT:
        return queries, vectors
    whole = np.frompyfunc(int, 1, 1)
    return whole(queries), whole(vectors)


def block_entries(query_ids: np.ndarray, queries: np.ndarray, cutoffs: np.ndarray | None, ids: np.ndarray,
                  vectors: np.ndarray, k: int, slices: int = SLICES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best (ids, scores) of one block, among the entries its slice lists give.

    Without ``cutoffs`` these are the ``k + 1`` best of each list (one may be the
    query itself); with them, all that reach their share of the query's cutoff.
    """
    parts = [slice(i, None, slices) for i in range(slices)]
    queries, vectors = _comparable(queries, vectors)
    for at in range(0, len(query_ids), QUERY_ROWS):
        some = slice(at, at + QUERY_ROWS)
        lists = [queries[some, p] @ vectors[:, p].T for p in parts]
        chosen = np.zeros(lists[0].shape, dtype=bool)
        for scores in lists:
            if cutoffs is not None:
                chosen |= scores * slices >= cutoffs[some, None]
            elif len(ids) <= k + 1:
                chosen[:] = True
            else:
                best = np.argpartition(-scores, k, axis=1)[:, :k + 1]
                np.put_along_axis(chosen, best, True, axis=1)
        for row, query in enumerate(query_ids[some]):
            entries = np.flatnonzero(chosen[row])
            entries = entries[ids[entries] != query]
            total = sum(scores[row, entries] for scores in lists)
            order = np.lexsort((ids[entries], -total))[:k]
            yield query, ids[entries[order]], total[order]


def top_k(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "vector", slices: int = SLICES) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``key``, ``score``.

    ``vector`` holds whole numbers as doubles; rows for which ``queries`` holds are
    the queries, and all rows but the query's own are its candidates. Ties go to
    the smaller key. Only vectors of equal length are compared. Scores beyond the
    range of a long are clipped to it.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), F.size(vector).alias("dims"), queries.alias("asks"))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked")).first()
    blocks, groups = -(-size.n // CANDIDATE_BLOCK) or 1, -(-size.asked // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = rows.select("id", "v", "dims", part(blocks).alias("block"), every(groups).alias("group"))
    asked = rows.where("asks").select("id", "v", "dims", part(groups).alias("group"))

    def search(asking: DataFrame) -> DataFrame:
        def run(ask: pa.Table, offer: pa.Table) -> pa.Table:
            found: tuple[list, list, list] = ([], [], [])
            if ask.num_rows and offer.num_rows:
                # One step lower, as a long may round up when it becomes a double.
                cutoffs = np.nextafter(ask["cutoff"].to_numpy(), -np.inf) if "cutoff" in ask.column_names else None
                for query, ids, scores in block_entries(ask["id"].to_numpy(), _matrix(ask["v"], ask.num_rows), cutoffs,
                                                        offer["id"].to_numpy(), _matrix(offer["v"], offer.num_rows), k, slices):
                    found[0].append(np.full(len(ids), query))
                    found[1].append(ids)
                    found[2].append(np.array([int(min(max(s, -2 ** 63), 2 ** 63 - 1)) for s in scores], dtype=np.int64))
            arrays = [pa.array(np.concatenate(f) if f else [], pa.int64()) for f in found]
            return pa.table(arrays, names=["query_id", "id", "score"])

        keys = ("dims", "block", "group")
        found = (asking.withColumn("block", every(blocks)).groupBy(*keys).cogroup(candidates.groupBy(*keys))
                 .applyInArrow(run, "query_id long, id long, score long"))
        return top_n_per_group(found, ["query_id"], [F.desc("score"), F.asc("id")], k, "rank")

    # Fewer than k candidates leave no cutoff: every entry is then resolved.
    cutoffs = search(asked).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    known = checkpointed(asked.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce(F.col("cutoff").cast("double"), F.lit(float("-inf")))))
    return search(known).select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score")


def quantised(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null where a component is null or not finite."""
    x = F.col(vector)
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(x, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")).cast("double")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring other rows of every fiftieth embedding, in whole numbers.

    Vectors that are null, or hold a null or non-finite component, take no part.
    """
    vectors = load(spark, data_dir, "embeddings").select("vec_id", quantised("embedding").alias("vector")).where("vector is not null")
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)
