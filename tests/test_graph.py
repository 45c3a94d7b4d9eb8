"""Connected components against a plain search over made-up graphs."""

from __future__ import annotations

import random

from crosslink.operators.graph import connected_components


def _by_search(nodes, edges):
    near = {n: set() for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    groups = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in groups:
                groups[node] = start
                todo.extend(near[node])
    return groups


def test_chains_stars_and_random_graphs(spark):
    rnd = random.Random(4)
    order = list(range(1000, 1150))
    rnd.shuffle(order)
    edges = list(zip(order, order[1:]))  # a long chain in no order
    edges += [(5, n) for n in range(6, 200)]  # a star
    edges += [(rnd.randint(300, 600), rnd.randint(300, 600)) for _ in range(220)]
    edges += [(700, 700), (1, 2), (2, 1), (1, 2)]
    nodes = {n for edge in edges for n in edge} | {900}
    found = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    )
    assert {row.node: row.group_id for row in found.collect()} == _by_search(nodes, edges)


def test_graph_without_edges(spark):
    nodes = spark.createDataFrame([("b",), ("a",), ("a",)], "node string")
    found = connected_components(nodes, spark.createDataFrame([], "src string, dst string"))
    assert sorted(map(tuple, found.collect())) == [("a", "a"), ("b", "b")]
