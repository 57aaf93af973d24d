"""Schemas and readers for the input tables, stored as a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import Catalog
from reelsync.functions.analyzer import Analyzer, StopWords

SCHEMAS = {
    "film_work": "id string, title string, description string, rating double, updated_at timestamp",
    "person": "id string, full_name string, updated_at timestamp",
    "genre": "id string, name string, updated_at timestamp",
    "person_film_work": "film_work_id string, person_id string, role string",
    "genre_film_work": "film_work_id string, genre_id string",
    "sync_state": "source string, synced_to timestamp",
    "row_changes": (
        "change_id bigint, committed_at timestamp, source string, id string, title string, "
        "description string, rating double, name string, updated_at timestamp"
    ),
    "silent_edits": (
        "edit_id bigint, committed_at timestamp, kind string, film_work_id string, "
        "person_id string, genre_id string, role string"
    ),
    "bulk_actions": (
        "action_id bigint, request_id bigint, sent_at timestamp, doc_id string, body string"
    ),
    "bulk_responses": (
        "response_id bigint, request_id bigint, attempt int, ended_at timestamp, "
        "http_status int, body string"
    ),
    "stop_words": "word string, lang string",
    "search_cases": (
        "case_id bigint, kind string, query_text string, genre string, min_rating double"
    ),
}


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(lambda table: read_table(spark, data_dir, table))


def read_stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    return StopWords.from_table(read_table(spark, data_dir, "stop_words"))


def read_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Build the index mapping's analyzer with the stop words in ``data_dir``."""
    return Analyzer(read_stop_words(spark, data_dir))
