"""Connected components of very large graphs, as DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosslink.session import durable

# A round shuffles its edges several times. Small graphs take few tasks, as each task leaves files behind.
EDGES_PER_TASK, LEAST_TASKS = 50_000, 8


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node name (binary order) of its component.

    ``nodes`` has a ``node`` column, ``edges`` has ``src`` and ``dst`` (undirected). Each round
    hangs every node's larger neighbours, then its smaller ones, on the smallest node it sees,
    so long chains shrink geometrically, until a round changes nothing and every component is
    a star around its smallest node. Only edges are kept between rounds, as a reliable
    checkpoint. Isolated nodes keep their own name.
    """
    stars = durable(
        edges.where("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")).distinct()
    )
    before, now = None, _state(stars)
    while now != before:
        tasks = max(LEAST_TASKS, now[0] // EDGES_PER_TASK)
        stars = stars.coalesce(tasks)
        ends = stars.union(stars.select("root", "node")).toDF("at", "other")
        least = ends.groupBy("at").agg(F.min("other").alias("least")).select("at", F.least("at", "least").alias("least"))
        larger = ends.where("other > at").join(least, "at").select(F.col("other").alias("node"), F.col("least").alias("root")).coalesce(tasks).distinct().coalesce(tasks)
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = durable(smaller.union(smallest).where("node != root").coalesce(tasks).distinct().coalesce(tasks))
        before, now = now, _state(stars)
    return (
        nodes.select("node").distinct().join(stars, "node", "left").select("node", F.coalesce("root", "node").alias("group_id"))
    )


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.bit_xor(F.xxhash64("root", "node"))).first())
