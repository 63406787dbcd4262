"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.joins import skew_aware_join
from hireloom.runtime import materialize_with_metrics


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("above")
    )
    joined = skew_aware_join(
        edges.select("node", F.col("root").alias("via")),
        min_neighbours,
        ["via"],
        "left",
    )
    return joined.select(
        "node",
        F.coalesce("above", "via").alias("root"),
        F.col("above").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    needs_relink = F.col("root") != F.col("least")
    return skew_aware_join(edges, min_neighbours, ["node"]).select(
        F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        (needs_relink | F.col("moved")).alias("moved"),
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (left, right), return rows (node, root), where root is the minimum node of the component.

    Roots themselves get no row. Each step is a min aggregation and a join, so the neighbours of a high-degree
    node are never collected in one place. The edge count never grows, and the edges are checkpointed after each
    pair of steps.
    """
    edges = input_edges.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
        F.lit(True).alias("moved"),
    )
    while True:
        distinct_edges = edges.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(
            distinct_edges, moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges.drop("moved")
        edges = _small_star(_large_star(edges))
