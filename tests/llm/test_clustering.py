"""Exact k-means against plain integer arithmetic."""

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import clustering
from tests.conftest import write_tables

EMBEDDINGS = "vec_id long, embedding array<float>, cluster string"


def brute(rows, clusters=8, rounds=10):
    kept = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    placed = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, k in placed.values() if k == c) for c in range(len(centroids))]
    return sorted((i, k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in placed.items())


@pytest.mark.parametrize("chunk", [8192, 80])
def test_matches_plain_k_means(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(clustering, "CHUNK", chunk)
    rng = random.Random(5)
    rows = [(i, [rng.gauss((i % 5) / 9, 0.1) for _ in range(64)], "x") for i in range(300)]
    rows += [(i, [0.25] * 64, None) for i in range(300, 450)]  # one common vector
    rows += [(500, None, None), (501, [None] * 64, None), (502, [float("inf")] + [0.0] * 63, None), (503, [1.0, 2.0], None), (504, [], None)]
    folder = write_tables(spark, str(tmp_path), embeddings=(rows, EMBEDDINGS))
    assert sorted(tuple(r) for r in clustering.embedding_clusters(spark, folder).collect()) == brute(rows)


def test_few_rows(spark, tmp_path):
    rows = [(i, [i * 1.5] * 64, None) for i in (3, 4, 5)]
    for some in ([], rows[:1], rows):
        folder = write_tables(spark, str(tmp_path), embeddings=(some, EMBEDDINGS))
        assert sorted(tuple(r) for r in clustering.embedding_clusters(spark, folder).collect()) == brute(some)
    folder = write_tables(spark, str(tmp_path), embeddings=(rows[:1] * 3, EMBEDDINGS))  # one row, repeated
    assert {tuple(r)[:5] for r in clustering.embedding_clusters(spark, folder).collect()} == {(3, 0, 0, 0, 0)}


def test_dictionaries_lose_nothing_and_widen_where_vectors_repeat():
    rng = np.random.default_rng(6)
    for vectors, widest in ((rng.integers(-9, 9, (5000, 6)), 3), (np.repeat(rng.integers(-999, 999, (20, 7)), 50, axis=0), 7)):
        blocks = clustering.encode(vectors)
        assert (np.hstack([entries[codes] for _, entries, codes in blocks]) == vectors).all()
        assert max(entries.shape[1] for _, entries, _ in blocks) >= min(widest, 2)
        assert all(len(entries) <= len(vectors) * clustering.DISTINCT for _, entries, _ in blocks)


def test_components_out_of_range_are_an_error(spark):
    df = spark.createDataFrame([(1, [1e12, 0.0])], "vec_id long, vector array<double>")
    with pytest.raises(Exception, match="lies beyond"):
        clustering.k_means(df, df.vec_id)
