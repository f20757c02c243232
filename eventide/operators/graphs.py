"""Shortest paths between all nodes of a weighted graph."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage

#: Edges that every task may hold, about 1 GB in Python.
IN_MEMORY = 5_000_000


def shortest_paths(edges: DataFrame, start: str, end: str, length: str, route: str, in_memory: int = IN_MEMORY) -> DataFrame:
    """One row per ordered pair of different nodes that a chain of edges joins.

    ``edges`` has one row per pair of nodes, with a length of 0 or more.
    ``route`` lists the nodes of a shortest chain, both ends included.  Up to
    ``in_memory`` edges go to every task, which searches from its own nodes;
    a larger graph stays distributed.
    """
    edges = cut_lineage(edges.where(F.col(start) != F.col(end)).select(
        F.col(start).alias("a"), F.col(end).alias("b"), F.col(length).cast("double").alias("d")
    ))
    found = _searched(edges) if edges.count() <= in_memory else _extended(edges)
    return found.select(F.col("a").alias(start), F.col("b").alias(end), F.col("d").alias(length), F.col("route").alias(route))


def _from_node(roads: dict[str, list[tuple[str, float]]], node: str) -> Iterator[tuple[str, str, float, list[str]]]:
    """Dijkstra's search: the nearest open node is final, and its edges are tried."""
    routes, nearest = {}, [(0.0, node, None)]
    while nearest:
        far, here, via = heapq.heappop(nearest)
        if here in routes:
            continue
        routes[here] = [*routes[via], here] if via is not None else [here]
        if here != node:
            yield node, here, far, routes[here]
        for there, more in roads.get(here, ()):
            if there not in routes:
                heapq.heappush(nearest, (far + more, there, here))


def _searched(edges: DataFrame) -> DataFrame:
    import pandas as pd

    spark = edges.sparkSession
    roads = defaultdict(list)
    for a, b, d in edges.toLocalIterator():
        roads[a].append((b, d))
    shared = spark.sparkContext.broadcast(dict(roads))

    def search(batches):
        for batch in batches:
            for node in batch["a"]:
                yield pd.DataFrame(_from_node(shared.value, node), columns=["a", "b", "d", "route"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    starts = edges.select("a").distinct().repartition(tasks)
    return starts.mapInPandas(search, "a string, b string, d double, route array<string>")


def _extended(edges: DataFrame) -> DataFrame:
    """Paths made longer edge by edge, as tables.

    Each round extends only the paths that the round before found or improved.
    An edge that is longer than a path between its own ends is on no shortest
    path and isn't tried again, which leaves few edges after the first rounds.
    The loop ends when no path improves.
    """
    best = edges.select("a", "b", F.struct("d", F.lit(True).alias("fresh")).alias("rank"), F.array("a", "b").alias("route"))
    edge = edges.withColumnRenamed("d", "more")
    while not best.where("rank.fresh").isEmpty():
        useful = edge.join(best, ["a", "b"]).where("more <= rank.d").select(F.col("a").alias("via"), F.col("b").alias("next"), "more")
        longer = best.where("rank.fresh").join(useful, F.col("b") == F.col("via")).where("next != a")
        rank = F.struct((F.col("rank.d") + F.col("more")).alias("d"), F.lit(True).alias("fresh"))
        longer = longer.select("a", F.col("next").alias("b"), rank.alias("rank"), F.array_append("route", F.col("next")).alias("route"))
        known = best.withColumn("rank", F.struct("rank.d", F.lit(False).alias("fresh")))
        best = known.unionByName(longer).groupBy("a", "b").agg(F.min("rank").alias("rank"), F.min_by("route", "rank").alias("route"))
        best = cut_lineage(best)
    return best.select("a", "b", "rank.d", "route")
