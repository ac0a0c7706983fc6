"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is the smallest node reachable.

    Each pass points every node's larger neighbours, then its smaller ones, at
    its smallest neighbour, until the links form stars (alternating large-star
    and small-star passes).  Links only ever travel as rows of two ids, a hub is a
    partial aggregate plus a join that adaptive execution can split, and each
    pass ends in a stored table.  Links with a NULL end or two equal ends are
    ignored; an empty table gives no rows.
    """
    edges = stored(links.where("a != b")
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        smaller = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(smaller, "u").where("v != low")
                 .select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(smaller).distinct())
        edges = stored(small, "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
