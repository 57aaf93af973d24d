"""Jobs that analyse the bipartite graph of films and persons linked by credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.operators.centrality import page_rank
from reelsync.operators.clusters import cluster_films, cluster_persons
from reelsync.sources.tables import read_catalog


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of films that share people; a person change affects only one."""
    return cluster_films(read_catalog(spark, data_dir))


def duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate persons: records with the same name, connected by shared films."""
    return cluster_persons(read_catalog(spark, data_dir))


def film_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every film and person, to within 0.1%, as a static search boost."""
    return page_rank(read_catalog(spark, data_dir))
