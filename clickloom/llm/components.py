"""Incremental connected components, updated one batch of edges at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import lookup_join


def empty_components(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with `node` and `component` columns."""
    return spark.range(0).selectExpr("id AS node", "id AS component").limit(0)


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components of each edge's `source` and `target`. `edges` should be materialised.

    This is a distributed union-find: nodes are attached to a root, and edges are remapped to roots.
    """
    if edges.isEmpty():
        return components
    return connected_components(edges.select("source", "target").union(components))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each `node`'s `component`, defaulting to the node itself if it has none."""
    return lookup_join(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
