"""Near-duplicate groups against comparing every pair, on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import near_duplicates
from quarry.llm.components import components
from quarry.llm.scratch import Scratch
from tests.conftest import write_tables

DOCS = "doc_id long, text string, id string"


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets, parent = {r[0]: plain_set(r[1]) for r in rows}, {r[0]: r[0] for r in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            a, b = sets[i], sets[j]
            if a and b and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_rows():
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)] + ["É", "the", "The"]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts = [None, "", " \n", "one two", "ONE two", "one two three four five", "One two\tthree four five", "x " * 5000]
    for size in (6, 12, 30, 64, 120, 300, 900, 2500):
        for _ in range(6):
            base = [rng.choice(vocabulary) for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, size // 40, size // 30, size // 20, size // 12):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(" ".join(copy[: size - rng.choice([0, 0, size // 9])]))
    for _ in range(150):  # one passage in many texts, most of them not alike
        texts.append(" ".join(passage + [rng.choice(vocabulary) for _ in range(rng.choice([8, 12, 20, 80]))]))
    rng.shuffle(texts)
    return [(3 * i, t, "x") for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 40)
    rows = made_up_rows()
    out = near_duplicates.document_near_duplicates(spark, write_tables(spark, str(tmp_path), documents=(rows, DOCS))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute(rows) and len(out) == len(rows)


def test_cells_hold_every_pair_with_few_copies(spark):
    chunk = near_duplicates.CHUNK
    for members, copies in [(2, 1), (2 * chunk, 1), (5 * chunk, 4), (40 * chunk, 5)]:
        cells = near_duplicates.with_cells(spark.range(members).withColumn("members", F.lit(members)), tasks=8).persist()
        assert cells.count() == members * copies
        some = cells.where("id % 997 < 2")
        pairs = some.join(some.withColumnRenamed("id", "other"), ["x", "y"]).select("id", "other").distinct().count()
        assert pairs == some.select("id").distinct().count() ** 2
        cells.unpersist()


def test_only_keys_with_a_failed_pair_are_compared_again(spark):
    shared = spark.createDataFrame([(7, 1), (7, 2), (7, 3), (8, 1), (8, 3), (9, 2), (9, 3)], "key long, id long")
    left = near_duplicates.unsettled(shared, spark.createDataFrame([(1, 2)], "a long, b long"))
    assert sorted(map(tuple, left.collect())) == [(7, 1), (7, 2), (7, 3)]


def test_sketch_distance_bounds_the_difference():
    rng = np.random.default_rng(1)
    for _ in range(50):
        pool = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
        a, b = (np.unique(rng.choice(pool, 150)) for _ in range(2))
        distance = np.bitwise_count((near_duplicates.parity_sketch(a, 7) ^ near_duplicates.parity_sketch(b, 7)).view(np.uint64)).sum()
        assert distance <= len(np.setxor1d(a, b))


def test_small_similar_sets_always_share_a_key():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2 ** 63, 4000, dtype=np.uint64)
    block = pool[near_duplicates._mixed(pool, 2) % np.uint64(near_duplicates.BLOCKS) == 5]  # these all fall into one block
    for a, b, both in [(3, 4, 3), (4, 4, 4), (4, 5, 4), (6, 8, 6), (7, 7, 6), (8, 8, 7), (8, 10, 8), (10, 10, 9)]:
        some = rng.permutation(block)[:a + b - both]
        left, right = np.sort(some[:a]), np.sort(some[a - both:])
        assert len(right) == b and 100 * both >= 75 * len(some)
        shared = [np.intersect1d(near_duplicates.part_keys(left, x), near_duplicates.part_keys(right, x))
                  for x in set(near_duplicates.bands_of(a)) & set(near_duplicates.bands_of(b))]
        assert any(len(x) for x in shared)


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(9, 3)]
    out = {r.id: r.component for r in components(spark.createDataFrame(chain, "a long, b long"), Scratch(spark)).collect()}
    assert all(out[i] == 100 for i in range(100, 161)) and all(out[i] == 3 for i in (3, *range(5, 40)))
    assert components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b")), Scratch(spark)).count() == 0


def test_empty_table(spark, tmp_path):
    assert near_duplicates.document_near_duplicates(spark, write_tables(spark, str(tmp_path), documents=([], DOCS))).count() == 0
