"""Graph operators: PageRank over a link table and mutual-friend counting."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.operators.pairs import self_pairs, shuffle_partitions
from quarry.operators.ranking import with_global_position
from quarry.session import checkpoint_root, checkpointed, remove_folder, saved


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 0.001, max_iter: int = 50,
             num_partitions: int | None = None, nodes_per_partition: int = 200_000,
             checkpoint_every: int = 5, links_per_task: int = 1_000_000) -> DataFrame:
    """PageRank of every node of ``edges(src, dst)`` (a null ``dst`` marks a page
    without links).

    Every rank starts at 1.0; each round
    ``rank(v) = (1 - damping) / N + damping * sum(rank(u) / outdeg(u))`` over links
    u -> v, repeated links counting each time, and a page without out-links
    passing nothing on. Rounds stop after the first whose mean absolute change is
    below ``tol``, or after ``max_iter``.

    Pages are numbered first, as every round moves the ids of all link targets,
    and whole numbers are much smaller than names.
    Links are collapsed to (src, dst, weight) once and hash-partitioned by
    ``src``, those of a page with more than ``links_per_task`` targets over several
    partitions, to which only its one rank row is copied; each round joins them with the ranks, sums contributions per target
    (partial aggregation absorbs hub pages). Every ``checkpoint_every`` rounds the
    new ranks are written to the checkpoint folder, which cuts the lineage. In
    between they are persisted, as writing them each time takes a third of all
    bytes moved; a lost executor costs at most that many rounds of
    recomputation. The round's mean change is gathered by an
    ``Observation`` during the same pass that materialises the ranks. Unless given, the
    number of partitions grows with the node count (``nodes_per_partition``),
    so small graphs do not pay for many tiny tasks every round.
    """
    links = edges.where(F.col("dst").isNotNull())
    nodes = edges.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    names = saved(with_global_position(nodes, [F.asc("node")], "id"))
    n_nodes = names.count()
    parts = num_partitions or max(1, -(-n_nodes // nodes_per_partition))
    if n_nodes == 0:
        return nodes.select("node", F.lit(1.0).alias("rank"))
    number = lambda side: names.select(F.col("node").alias(side), F.col("id").alias(f"_{side}"))
    links = saved(links.join(number("src"), "src").join(number("dst"), "dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = (links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_mult"))
                .join(outdeg, "src")
                .select("src", "dst", (F.col("_mult") / F.col("_deg")).alias("w")))
    targets = weighted.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / links_per_task).cast("int").alias("_parts"))
    hubs = checkpointed(targets.where("_parts > 1"))
    has_hubs = not hubs.isEmpty()
    if has_hubs:
        parts = max(parts, shuffle_partitions(edges))
        weighted = weighted.join(hubs, "src", "left").withColumn(
            "_part", F.pmod(F.xxhash64("dst"), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts")
    on = ["src", "_part"] if has_hubs else ["src"]
    weighted = checkpointed(weighted.repartition(parts, *on))
    ranks = checkpointed(names.select(F.col("id").alias("node"), F.lit(1.0).alias("rank")).repartition(parts, "node"))
    base = (1.0 - damping) / n_nodes
    for round_no in range(max_iter):
        sent = ranks.select(F.col("node").alias("src"), "rank")
        if has_hubs:
            sent = (sent.join(hubs, "src", "left")
                    .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts"))
        contrib = (weighted.join(sent, on)
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("_in")))
        new = (ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
               .select("node", "rank", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("_new")))
        obs = Observation(f"pagerank_round_{uuid.uuid4().hex}")
        new = new.observe(obs, F.avg(F.abs(F.col("_new") - F.col("rank"))).alias("delta"))
        new = new.select("node", F.col("_new").alias("rank"))
        previous = ranks
        if (round_no + 1) % checkpoint_every == 0:
            ranks = checkpointed(new)
        else:
            ranks = new.persist(StorageLevel.MEMORY_AND_DISK)
            ranks.count()
        if previous.is_cached:
            previous.unpersist()
        if obs.get["delta"] < tol:
            break
    if ranks.is_cached:
        last = ranks
        ranks = checkpointed(last)
        last.unpersist()
    return names.join(ranks.withColumnRenamed("node", "id"), "id").select("node", "rank")


def steps_from(edges: DataFrame, nodes: DataFrame, start: str) -> DataFrame:
    """(node, steps): the fewest ``edges`` (a, b), taken both ways, that lead to each of ``nodes`` from ``start``.

    ``steps`` is null for nodes that no chain reaches. The search goes outwards ring by
    ring. Neighbours of a ring lie in it, in the one before or in the next, so
    only those two are compared, not all nodes found so far. Each ring is
    written to a folder of its own in the checkpoint folder, which cuts the lineage; one round reads all
    links once.
    """
    spark = edges.sparkSession
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    rings = f"{checkpoint_root(spark)}/rings-{uuid.uuid4().hex}"
    try:
        ring, before, steps = nodes.where(F.col("node") == start).select("node").distinct(), None, 0
        while True:
            path = f"{rings}/steps={steps}"
            ring.write.parquet(path)
            ring = spark.read.schema("node string").parquet(path)
            if ring.isEmpty():
                break
            outwards = both.join(ring.withColumnRenamed("node", "a"), "a", "left_semi").select(F.col("b").alias("node")).distinct()
            reached = outwards.join(ring, "node", "left_anti")
            before, ring, steps = ring, reached.join(before, "node", "left_anti") if before else reached, steps + 1
        found = spark.read.schema("node string, steps int").parquet(rings)
        return checkpointed(nodes.select("node").distinct().join(found, "node", "left").select("node", "steps"))
    finally:
        remove_folder(spark, rings)


def friend_pairs(edges: DataFrame, salts: int | None = None) -> DataFrame:
    """Mutual-friend counts from distinct ``(person, friend)`` list entries.

    Returns (a, b, mutual) for names a > b that appear together in at least one
    list and are not directly linked (neither lists the other). Lists are taken
    as given, not made symmetric. Long lists are split over salted tasks.
    """
    together = self_pairs(edges, "person", "friend", "a", "b", salts).where(F.col("a") > F.col("b"))
    counts = together.groupBy("a", "b").agg(F.count(F.lit(1)).alias("mutual"))
    linked = edges.select(F.greatest("person", "friend").alias("a"), F.least("person", "friend").alias("b")).distinct()
    return counts.join(linked, ["a", "b"], "left_anti")


def friend_suggestions(mutual: DataFrame) -> DataFrame:
    """Both directions of each mutual pair, ranked per person by mutual count
    descending, then candidate; every candidate is kept."""
    from pyspark.sql import Window

    both = mutual.select(F.col("a").alias("person"), F.col("b").alias("candidate"), "mutual").union(
        mutual.select(F.col("b").alias("person"), F.col("a").alias("candidate"), "mutual"))
    w = Window.partitionBy("person").orderBy(F.desc("mutual"), F.asc("candidate"))
    return both.withColumn("rnk", F.row_number().over(w).cast("int"))
