"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.sources import tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node that it is connected to.

    Returns node and component.  Each round takes over the smallest label of
    all neighbours, then the label of that label, so that long paths shrink
    by half.  Rounds are stored, so lost executors cost one round at most, and
    all joins start from plain scans, so Spark can split nodes of many edges.
    """
    spark = edges.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        return tables.write_table(rows, tables.new_location(spark, "components"))

    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = stored(closer.join(jump, "next").select("node", F.least("next", "far").alias("component"), "old"))
        if moved.where("component != old").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")
