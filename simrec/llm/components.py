"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.operators.joins import join_skewed
from simrec.runtime import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node; a component's root is its smallest node.

    ``input_edges`` has columns ``node, parent`` with ``parent < node``. Each iteration redirects
    the edge to a node's minimum parent to that parent's own minimum parent (pointer jumping) and
    rewires its other edges to connect the parents. The edge count never grows and path lengths
    halve until every component is a star. The center of a large star is a hot key and is salted.
    """
    edges = stage(input_edges.select("node", "parent").distinct())
    while True:
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        joined = join_skewed(edges, grandparents, ["parent"], "left").select(
            "node",
            "parent",
            F.coalesce("above", "parent").alias("above"),
            F.min("parent").over(Window.partitionBy("node")).alias("least"),
        )
        is_min_parent = F.col("parent") == F.col("least")
        rewired = joined.select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.greatest("least", "above"))
            .alias("node"),
            F.least("least", "above").alias("parent"),
            (~is_min_parent | (F.col("above") != F.col("parent"))).alias("changed"),
        )
        non_loop_edges = rewired.filter(F.col("node") != F.col("parent"))
        edges = stage(
            non_loop_edges.groupBy("node", "parent").agg(
                F.max("changed").alias("changed")
            )
        )
        if edges.filter("changed").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))
