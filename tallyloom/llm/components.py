"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.documents import join_skewed_aggregate, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. The edge count never grows, and high-degree nodes use partial aggregation
    instead of collecting their neighbours. Each iteration is materialized, so at most one is recomputed after an executor failure.
    """
    endpoints = [edges[name] for name in edges.columns]
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = store(edges.where("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return join_skewed_aggregate(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_edges = join_skewed_aggregate(edges, min_neighbours, "node").selectExpr(
        "if(root = smallest, node, root) node", "smallest root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return node_stats.where("is_leaf = 1 AND degree > 1").count() == 0
