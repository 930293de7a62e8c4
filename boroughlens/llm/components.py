"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest node it knows, first for larger
neighbours and then for smaller ones.  The number of rounds grows with the
logarithm of a component's size, and no component is ever gathered in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.llm.storage import land


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).distinct()
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(least, "a")
    return joined.where("b <> m").select("b", "m").union(joined.select("a", "m")).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of `links` (two columns of one type).

    `root` is the smallest node that `node` reaches, itself included.  Links
    from a node to itself and repeated links change nothing.  An empty table
    gives an empty result.
    """
    links = links.toDF("a", "b")
    links = land(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = land(_small_star(_large_star(links)), "links")
    return links.select("a", "b").union(links.select("b", "b").distinct()).toDF("node", "root")
