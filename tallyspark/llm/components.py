"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` that isn't the smallest of its component.

    ``links`` has two long columns.  Each round hangs neighbours under the
    smallest neighbour of a node, first the larger ones, then the smaller ones,
    until every component is a star around its smallest node.  The rounds grow
    with the logarithm of the nodes, and no node's links are gathered in a task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v").distinct()
        hung = stored(hung, "links")
        roots = hung.groupBy("u").agg(F.min("v").alias("low"))
        rest = hung.join(roots, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(rest.union(roots).distinct(), "links")
