"""Threshold search against scoring every pair."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import search
from tests.conftest import write_tables

EMBEDDINGS = "vec_id long, embedding array<float>, rank string"


def brute(rows, k=5):
    ok = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v, *_ in rows
          if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in ok:
        if q % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(ok[q], v, strict=True)), i) for i, v in ok.items() if i != q and len(v) == len(ok[q]))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [16_384, 60])
def test_matches_all_pairs(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(search, "QUERY_BLOCK", block // 12)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) for _ in range(7)], "x") for i in range(600)]
    rows += [(i, [1.5] * 7, None) for i in range(600, 900)]  # one common vector
    rows += [(1000, None, None), (1001, [None] * 7, None), (1050, [float("nan")] * 7, None), (1100, [1.0, 2.0], None), (1101, [3.0, 2.0], None), (1150, [], None)]
    folder = write_tables(spark, str(tmp_path), embeddings=(rows, EMBEDDINGS))
    assert sorted(tuple(r) for r in search.nearest_embeddings(spark, folder).collect()) == brute(rows)


def test_large_numbers_stay_exact(spark):
    df = spark.createDataFrame([(0, [2.0 ** 40, 3.0]), (1, [2.0 ** 22, 1.0]), (2, [2.0 ** 22, 2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in search.top_k(df, F.col("vec_id") == 0, 2).orderBy("rank").collect()] == [(0, 1, 2, 2 ** 62 + 6), (0, 2, 1, 2 ** 62 + 3)]


def test_empty_and_single(spark, tmp_path):
    for rows in ([], [(50, [1.0], None)]):
        assert search.nearest_embeddings(spark, write_tables(spark, str(tmp_path), embeddings=(rows, EMBEDDINGS))).count() == 0
