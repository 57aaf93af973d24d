"""Build a document's array fields from a film's collected ``(id, name)`` structs."""

from __future__ import annotations

from reelsync.functions.sql import let


def empty_if_null(values: str) -> str:
    return f"coalesce({values}, array())"


def null_if_empty(values: str) -> str:
    return let("list", values, "if(size(list) > 0, list, NULL)")


def known_names(members: str) -> str:
    """Return the distinct non-null names in ascending order."""
    return f"sort_array(array_except({members}.name, array(NULL)))"


def all_names(members: str) -> str:
    """Return the distinct names in ascending order, with null last if any name is missing."""
    return _sort_nulls_last(f"array_distinct({members}.name)", "sorted[0]")


def by_id(people: str) -> str:
    """Sort an array of distinct people by id, with the null id last."""
    return _sort_nulls_last(people, "sorted[0].id")


def deduplicate_by_name(people: str) -> str:
    """Deduplicate people by name, keeping the one with the lowest non-null id."""
    sort_keys = (
        f"transform({people}, p -> struct(p.name AS name, p.id IS NULL, p.id AS id))"
    )
    first_per_name = (
        "filter(named, (p, i) -> i = 0 OR NOT p.name <=> named[i - 1].name)"
    )
    deduplicated = (
        f"transform({first_per_name}, p -> struct(p.id AS id, p.name AS name))"
    )
    return let("named", f"sort_array({sort_keys})", deduplicated)


def _sort_nulls_last(distinct_values: str, first_key: str) -> str:
    # sort_array is several times faster than array_sort but puts nulls first. There is at most one
    # null, so rotate it to the end.
    rotated = "concat(slice(sorted, 2, size(sorted)), slice(sorted, 1, 1))"
    body = f"if(size(sorted) > 0 AND {first_key} IS NULL, {rotated}, sorted)"
    return let("sorted", f"sort_array({distinct_values})", body)
