"""Jobs that estimate the size and maintenance cost of an index before it is built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import FILMS_TABLE
from reelsync.operators import sketches
from reelsync.operators.skew import repartition_if_small
from reelsync.sources.tables import read_catalog, read_stop_words, read_table


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words or values in each field."""
    return sketches.estimate_field_cardinalities(read_catalog(spark, data_dir))


def approx_rebuild_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative affected documents, to show when a full rebuild is cheaper."""
    changes = read_table(spark, data_dir, "row_changes")
    return sketches.estimate_rebuild_volume(read_catalog(spark, data_dir), changes)


def approx_commit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the update-to-commit lag that a cursor's lookback must cover."""
    return sketches.estimate_commit_lags(read_table(spark, data_dir, "row_changes"))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent description tokens that are not in the stop word lists."""
    texts = repartition_if_small(
        read_table(spark, data_dir, FILMS_TABLE), "id"
    ).selectExpr("description AS text")
    return sketches.find_frequent_tokens(texts, read_stop_words(spark, data_dir))
