"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode

from hazecast.storage.scratch import staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest id in its component. Roots themselves have no row.

    ``edge_list`` has two id columns. Large-star and small-star steps alternate until the graph is a
    star forest, which takes few iterations even for long chains. See Kiveris et al., "Connected
    Components in MapReduce and Beyond". Minima are pre-aggregated before each shuffle and joined as
    staged tables, so Spark can split skewed keys and no single task receives all edges of a node.
    """
    edges = staged(_canonicalize_edges(edge_list))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        min_ids = staged(
            symmetric_edges.groupBy("root").agg(
                least("root", F.min("node")).alias("lowest")
            )
        )
        edges = staged(
            _canonicalize_edges(edges.join(min_ids, "root").select("node", "lowest"))
        )

        min_ids = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        edges = staged(
            _canonicalize_edges(
                edges.join(staged(min_ids), "node")
                .select("root", "lowest")
                .union(min_ids)
            )
        )
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger id to its smaller one, dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    return oriented.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    node_flags = endpoints.groupBy("id").agg(
        ((F.max("points") == 1) & (count("*") > 1)).alias("is_tangled")
    )
    return node_flags.filter("is_tangled").count() == 0
