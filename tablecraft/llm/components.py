"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of the undirected ``edges`` (``a, b``) with the smallest node it reaches.

    Returns ``node, component``, the smallest node of each component included. Every pass
    ties a node's larger neighbours to its smallest one, then every node and its smaller
    neighbours to their smallest. Both keep the components, and the edges become stars
    around the smallest nodes after about log(n) passes. Each pass is staged as a table, and
    a node with very many neighbours is only ever joined to one row of its own minimum.
    Self-loops, repeated edges and edges with nulls add nothing.
    """
    now = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "components")
    state = None
    while True:
        both = now.select("a", "b").unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a > b").distinct()
        now = staged(small, "components")
        new_state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
