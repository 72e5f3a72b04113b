"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from patentloom.operators.joins import lookup_join
from patentloom.session import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest id reachable from it.

    The smallest node of each component is omitted. The edge count never increases, and the number of iterations is
    logarithmic in the length of the longest path. A node's neighbours are never collected into an adjacency list.
    """
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "component"
    )
    edges = checkpoint_to_parquet(
        edges.select(*endpoints).filter("node > component").distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)).distinct())
    return edges


def assign_components(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of the id in ``node_col``, defaulting to the id itself."""
    joined = lookup_join(
        df,
        components.select(col("node").alias(node_col), col("component").alias("_root")),
        node_col,
    )
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    return assign_components(edges, _min_neighbours(edges), "component", "component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = assign_components(edges, _min_neighbours(edges), "node", "lowest")
    return edges.selectExpr(
        "if(component = lowest, node, component) AS node", "lowest AS component"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_higher)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_higher) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
