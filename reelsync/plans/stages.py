"""Individual stages of the initial load, runnable on their own to debug an incorrect document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelsync.catalog import (
    FILM_CONTENT_COLUMNS,
    NAME_FIELD_ROLES,
    PEOPLE_FIELD_ROLES,
    PERSONS,
    INDEXED_ROLES,
    Catalog,
)
from reelsync.functions.lists import by_id, null_if_empty
from reelsync.mapping import MOVIES_MAPPING
from reelsync.operators.documents import (
    FIRST_LOAD_RULES,
    build_documents,
    collect_members,
    members_with_role,
)
from reelsync.operators.links import resolve_links
from reelsync.plans.documents import film_documents
from reelsync.sinks.bulk_files import serialize_documents, build_index_commands
from reelsync.sources.tables import read_catalog


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the film columns used in documents, keyed by ``fw_id`` like the flat rows."""
    return read_catalog(spark, data_dir).films.selectExpr(
        "id AS fw_id", *FILM_CONTENT_COLUMNS
    )


def filter_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter credits to the indexed roles: an exact match on actor, director or writer."""
    return read_catalog(spark, data_dir).in_roles(*INDEXED_ROLES).credits


def collect_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct genre names of each film that has a genre link."""
    catalog_without_credits = read_catalog(spark, data_dir).in_roles()
    return build_documents(catalog_without_credits, FIRST_LOAD_RULES).select(
        "id", "genre"
    )


def collect_names_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect distinct names per role for films with an indexed credit; null for an empty role."""
    return _collect_credit_lists(
        read_catalog(spark, data_dir), NAME_FIELD_ROLES, FIRST_LOAD_RULES.names, "inner"
    )


def collect_people_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct actors and writers of each film with either; null for an empty role."""
    catalog = read_catalog(spark, data_dir)
    return _collect_credit_lists(
        catalog,
        PEOPLE_FIELD_ROLES,
        lambda members: null_if_empty(by_id(members)),
        "inner",
    )


def default_empty_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every film's actors and writers, defaulting to an empty array."""
    return _collect_credit_lists(
        read_catalog(spark, data_dir),
        PEOPLE_FIELD_ROLES,
        FIRST_LOAD_RULES.people,
        "left",
    )


def documents_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each initial-load document as one line of JSON, with explicit nulls."""
    return serialize_documents(film_documents(spark, data_dir))


def bulk_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each initial-load document as the action and body lines of a bulk request."""
    return build_index_commands(film_documents(spark, data_dir), MOVIES_MAPPING.index)


def _collect_credit_lists(
    catalog: Catalog,
    field_roles: dict[str, str],
    build_list_expr: Callable[[str], str],
    how: str,
) -> DataFrame:
    catalog = catalog.in_roles(*field_roles.values())
    people = resolve_links(catalog, PERSONS, keep_dangling=True)
    members_by_film = collect_members(catalog, people, keys_from=catalog.origin.credits)
    list_exprs = (
        f"{build_list_expr(members_with_role(role))} AS {field}"
        for field, role in field_roles.items()
    )
    return catalog.films.join(members_by_film, "id", how).selectExpr("id", *list_exprs)
