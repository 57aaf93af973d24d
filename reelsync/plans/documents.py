"""Jobs that denormalize the catalog and run data quality checks on it beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import FILMS_TABLE, PERSONS
from reelsync.operators import audits, drift, flat, postings, profiles
from reelsync.operators.changes import build_affected_catalog
from reelsync.operators.documents import FIRST_LOAD_RULES, build_documents
from reelsync.sinks.cursors import read_cursors
from reelsync.sources.tables import read_catalog


def canonical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one clean document per film, using rules shared by the initial load and refresh."""
    return build_documents(read_catalog(spark, data_dir))


def film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build initial-load documents for films with a genre link; dangling links appear as nulls."""
    return build_documents(read_catalog(spark, data_dir), FIRST_LOAD_RULES)


def catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per genre link and credit combination for each film with a genre link."""
    return flat.flatten(read_catalog(spark, data_dir), needs_genre_link=True)


def flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat rows for films that changed or are linked to a person who changed."""
    cursors = read_cursors(spark, data_dir)
    polled_cursors = {table: cursors[table] for table in (FILMS_TABLE, PERSONS.table)}
    return flat.flatten(
        build_affected_catalog(read_catalog(spark, data_dir), polled_cursors)
    )


def fold_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all flat rows into documents using the refresh rules, which deduplicate by name."""
    return flat.aggregate_flat_rows(flat.flatten(read_catalog(spark, data_dir)))


def nested_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's actors and writers as numbered child records."""
    return postings.build_child_records(read_catalog(spark, data_dir))


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per person, with roles, film counts and top-rated films."""
    return profiles.build_person_profiles(read_catalog(spark, data_dir))


def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per genre, with film count, people, mean rating and top films."""
    return profiles.build_genre_profiles(read_catalog(spark, data_dir))


def builder_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that differ between the initial load and a refresh of unchanged data."""
    return drift.find_rule_disagreements(read_catalog(spark, data_dir))


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate links, dangling links, and credits whose role is not indexed."""
    return audits.find_invalid_links(read_catalog(spark, data_dir))


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that a sync would drop, never poll, or index with missing fields."""
    return audits.gaps(read_catalog(spark, data_dir))
