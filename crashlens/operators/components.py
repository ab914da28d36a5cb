"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import saved


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    ``links`` holds pairs (a, b) of whole numbers in any order. In turn, larger and
    smaller neighbours of every node are hung on its smallest neighbour, until nothing
    changes and every component is a star. Each turn is written to the shared folder.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    edges, before = saved(spark, edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        around = edges.union(edges.select("component", "node"))
        least = around.groupBy(F.col("node").alias("at")).agg(F.least(F.min("component"), F.first("node")).alias("least"))
        larger = (around.join(least, around["node"] == least["at"]).filter("component > node")
                  .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = larger.groupBy(F.col("node").alias("at")).agg(F.min("component").alias("least"))
        smaller = larger.join(least, larger["node"] == least["at"]).select("component", "least").filter("component != least")
        edges = saved(spark, smaller.union(least.select("at", "least")).distinct().toDF("node", "component"), "links")
