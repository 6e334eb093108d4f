"""Publish clustering results for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcast.operators.clustering import Clusters
from starcast.sources.tables import Table


def save_clusters(clusters: Clusters, output: str) -> DataFrame:
    """Write the `centers` (cluster sizes and centroids), `dimensions` and `members` tables; return `members`."""
    spark = clusters.members.sparkSession
    Table(spark, f"{output}/centers").replace(clusters.centers)
    Table(spark, f"{output}/dimensions").replace(clusters.dimensions)
    return Table(spark, f"{output}/members").replace(clusters.members)
