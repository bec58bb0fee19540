import random

from pyspark.sql import functions as F

from quarry.operators.ranking import top_n, top_n_per_group, with_global_position


def test_global_positions_across_many_partitions(spark):
    rng = random.Random(5)
    data = [(rng.randint(-50, 50), i) for i in range(2000)]
    df = spark.createDataFrame(data, "v int, id int").repartition(11)
    ranked = with_global_position(df, [F.desc("v"), F.asc("id")], num_partitions=7)
    got = sorted((r.pos, r.v, r.id) for r in ranked.collect())
    want = [(k + 1, v, i) for k, (v, i) in enumerate(sorted(data, key=lambda t: (-t[0], t[1])))]
    assert got == want


def test_positions_with_key_clustered_partitions(spark):
    data = [(k % 5, k) for k in range(300)] + [(2, -1)] * 3   # repeated rows stay
    df = spark.createDataFrame(data, "a int, b int")
    ranked = with_global_position(df, [F.asc("a"), F.asc("b")], partition_exprs=[F.asc("a")], num_partitions=4)
    got = sorted((r.pos, r.a, r.b) for r in ranked.collect())
    assert [p for p, _, _ in got] == list(range(1, len(data) + 1))
    assert [(a, b) for _, a, b in got] == sorted(data)
    placed = ranked.withColumn("p", F.spark_partition_id()).select("a", "p").collect()
    parts_of = {}
    for r in placed:
        parts_of.setdefault(r.a, set()).add(r.p)
    assert all(len(p) == 1 for p in parts_of.values())   # each first key in one partition


def test_top_n_helpers(spark):
    df = spark.createDataFrame([("g", 5), ("g", 5), ("g", 3), ("h", 1)], "k string, v int")
    assert sorted((r.k, r.v, r.rnk) for r in top_n_per_group(df, ["k"], [F.desc("v")], 2).collect()) == [
        ("g", 5, 1), ("g", 5, 2), ("h", 1, 1)]
    assert [(r.v, r.rnk) for r in top_n(df, [F.desc("v")], 3).orderBy("rnk").collect()] == [(5, 1), (5, 2), (3, 3)]
