"""Graph jobs: the web link graph (``page_links``) and friend lists
(``friend_lists``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.ranking import top_n
from quarry.sources.records import adjacency_edges, friend_edges, friends_and_people
from quarry.sources.tables import load


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link occurrence; a page without targets gives a null ``dst``."""
    return adjacency_edges(load(spark, data_dir, "page_links"))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every page until the mean rank change drops below 0.001."""
    return graph.pagerank(link_edges(spark, data_dir))


def pagerank_top_pages(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` highest-ranked pages (ties by page name)."""
    ranks = graph.pagerank(link_edges(spark, data_dir))
    return top_n(ranks, [F.desc("rank"), F.asc("node")], n).select(
        "node", "rank", F.col("rnk").cast("int").alias("rnk"))


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """For pairs not directly linked, how many friend lists hold both."""
    return graph.friend_pairs(friend_edges(load(spark, data_dir, "friend_lists")))


def recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's friend suggestions ranked by mutual-friend count."""
    mutual = graph.friend_pairs(friend_edges(load(spark, data_dir, "friend_lists")))
    return graph.friend_suggestions(mutual).select("person", "candidate", "mutual", "rnk")


def degrees_of_separation(spark: SparkSession, data_dir: str, person: str = "vip00") -> DataFrame:
    """The fewest friendships that lead from ``person`` to everyone in the friend lists.

    Two people are friends when either lists the other. People out of reach have no steps.
    """
    friends, people = friends_and_people(load(spark, data_dir, "friend_lists"))
    return graph.steps_from(friends, people, person).select(F.col("node").alias("person"), "steps")
