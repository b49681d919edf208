"""Connected components of an edge list, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.storage.scratch import materialize, release


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two node columns. Each edge is directed towards its smaller endpoint. Each
    iteration reconnects a node's other edges to its smallest neighbour and applies pointer jumping,
    so the iteration count is logarithmic in component size. The edge count never grows, and
    high-degree nodes only go through partial aggregations and skew joins that Spark can split.
    """
    node_pairs = edge_list.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = materialize(
        node_pairs.select(
            F.greatest("a", "b").alias("node"),
            F.least("a", "b").alias("root"),
            F.lit(True).alias("moved"),
        ).distinct()
    )
    while not edges.filter("moved").isEmpty():
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        should_reconnect = F.col("root") != F.col("lowest")
        next_edges = materialize(
            edges.join(min_neighbours, "node")
            .join(min_neighbours.toDF("lowest", "beyond"), "lowest", "left")
            .select(
                F.when(should_reconnect, F.col("root"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.coalesce("beyond", "lowest").alias("root"),
                (should_reconnect | F.col("beyond").isNotNull()).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        release(edges, min_neighbours)
        edges = next_edges
    return edges.select("node", "root")
