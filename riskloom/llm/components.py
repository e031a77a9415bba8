"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. Together they reduce each component to a star
rooted at its smallest node. Adjacency lists are never collected: each step is an aggregation and a splittable join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.skew import aggregate_for_skew_join
from riskloom.runtime.scratch import materialize

# The session's shuffle partition count is tuned for the corpus, which is far larger than the graph.
EDGES_PER_FILE = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest node reachable from it.

    The smallest node of a component gets no output row. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. Each iteration is materialized in the shared scratch directory, so losing an executor requires
    recomputing at most part of one iteration.
    """
    valid_edges = edges.toDF("one", "other").filter("one != other")
    graph = materialize(
        valid_edges.selectExpr(
            "greatest(one, other) AS child", "least(one, other) AS parent"
        ).distinct()
    )
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        graph.count() // EDGES_PER_FILE,
    )
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)).coalesce(num_partitions))
    return graph.toDF("node", "component")


def _min_parents(graph: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(graph, ["child"], F.min("parent")).toDF(
        "node", "smallest"
    )


def _large_star(graph: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = graph.join(
        _min_parents(graph), F.col("parent") == F.col("node"), "left"
    )
    return joined_df.select("child", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined_df = graph.join(_min_parents(graph), F.col("child") == F.col("node"))
    return joined_df.selectExpr(
        "if(parent = smallest, child, parent) AS child", "smallest AS parent"
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Check whether every child node has exactly one edge."""
    endpoints_df = graph.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled")
    )
    return not nodes_df.filter("unsettled").count()
