"""Data quality checks to run on the catalogue before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.catalog import (
    FILMS_TABLE,
    PERSONS,
    RELATIONS,
    INDEXED_ROLES,
    Catalog,
    Relation,
)
from reelsync.functions.sql import is_in, matching_names, quoted
from reelsync.operators.links import filter_to_existing_films, union_all
from reelsync.operators.skew import skew_join

_LETTER_OR_NUMBER = quoted(r"[\p{L}\p{N}]")


def find_invalid_links(catalog: Catalog) -> DataFrame:
    """Return links that are duplicated, have a dangling foreign key, or have a non-indexed role."""
    links = union_all(_validate_links(catalog, relation) for relation in RELATIONS)
    return links.where("copies > 1 OR missing_film OR missing_other OR ignored_role")


def gaps(catalog: Catalog) -> DataFrame:
    """Return ``(source, id, gap)`` for rows a sync would drop, never poll or leave incomplete."""
    credits = catalog.in_roles(*INDEXED_ROLES).credits
    valid_credits = skew_join(credits, catalog.keys(PERSONS), "person_id", "left_semi")
    film_checks = {
        "no_genre_link": catalog.genre_links.select("film_work_id"),
        "no_people": valid_credits.select("film_work_id"),
    }
    gap_dfs = [_find_table_gaps(catalog, FILMS_TABLE, "title", film_checks)]
    for relation in RELATIONS:
        links = filter_to_existing_films(
            catalog, relation, catalog[relation.link_table]
        )
        relation_checks = {"unused": links.select(relation.link_column)}
        gap_dfs.append(
            _find_table_gaps(
                catalog, relation.table, relation.name_column, relation_checks
            )
        )
    return union_all(gap_dfs)


def _validate_links(catalog: Catalog, relation: Relation) -> DataFrame:
    raw_links = catalog[relation.link_table]
    links = raw_links.groupBy(*raw_links.columns).agg(expr("count(*) AS copies"))
    for keys, flag in (
        (catalog.film_keys(), "has_film"),
        (catalog.keys(relation), "has_other"),
    ):
        flagged_keys = keys.selectExpr("*", f"true AS {flag}")
        links = skew_join(
            links, flagged_keys, keys.columns, "left", keys_from=raw_links
        )
    has_role = "role" in raw_links.columns
    is_ignored_role = (
        f"({is_in('role', INDEXED_ROLES)}) IS NOT TRUE" if has_role else "false"
    )
    return links.selectExpr(
        f"'{relation.link_table}' AS link_table",
        "film_work_id",
        f"{relation.link_column} AS other_id",
        "role" if has_role else "string(NULL) AS role",
        "copies",
        "has_film IS NULL AS missing_film",
        "has_other IS NULL AS missing_other",
        f"{is_ignored_role} AS ignored_role",
    )


def _find_table_gaps(
    catalog: Catalog,
    table: str,
    name_column: str,
    passing_ids_by_check: dict[str, DataFrame],
) -> DataFrame:
    """Return one row per failed completeness check for each row of ``table``.

    ``passing_ids_by_check`` maps each gap name to the ids that pass its check, duplicates allowed.
    """
    df = catalog[table].selectExpr(
        "id",
        f"({name_column} RLIKE {_LETTER_OR_NUMBER}) IS NOT TRUE AS no_name",
        "updated_at IS NULL AS no_updated_at",
    )
    conditions = {"no_name": "no_name", "no_updated_at": "no_updated_at"}
    for gap, ids in passing_ids_by_check.items():
        passing_ids = (
            ids.toDF("id").distinct().selectExpr("id", f"true AS free_of_{gap}")
        )
        df = df.join(passing_ids, "id", "left")
        conditions[gap] = f"free_of_{gap} IS NULL"
    failed_checks = matching_names(conditions)
    return df.selectExpr(
        f"'{table}' AS source", "id", f"explode({failed_checks}) AS gap"
    )
