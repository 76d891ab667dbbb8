"""Connected components of a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every end of ``links`` (a, b); the component's id is its smallest.

    Each step every node moves onto the neighbour that is first in a random order
    (its hash, which is one-to-one for long ids), and links between nodes that
    are still apart go to the next step. That takes about the logarithm of the
    longest path in steps, and no step gathers a component.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    edges = materialise(links.where("a != b").select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v")).distinct(), "links")
    moves = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moves.append(materialise(both.groupBy("u").agg(F.min("v").alias("to")).select("u", F.least("u", "to").alias("to")), "moves"))
        move = moves[-1]
        edges = materialise(
            edges.join(move, "u").select("v", F.col("to").alias("x")).join(move, F.col("v") == move["u"])
            .select(F.least("x", "to").alias("u"), F.greatest("x", "to").alias("v")).where("u != v").distinct(), "links")
    at = ends.select("id", F.xxhash64("id").alias("u"))
    at = reduce(lambda rows, move: rows.join(move, "u", "left").select("id", F.coalesce("to", "u").alias("u")), moves, at)
    at = materialise(at, "components")
    smallest = materialise(at.groupBy("u").agg(F.min("id").alias("component_id")), "component-ids")
    return at.join(smallest, "u").select("id", "component_id")
