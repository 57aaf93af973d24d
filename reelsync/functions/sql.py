"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal, preventing escape and variable substitution."""
    return f"'{text.translate(_ESCAPES)}'"


def is_in(value: str, candidates: Iterable[str]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``candidates`` is empty."""
    literals = ", ".join(map(quoted, candidates))
    return f"{value} IN ({literals})" if literals else "false"


def map_of(entries: Mapping[str | int, str]) -> str:
    """Build a map from literal keys and value expressions."""
    keys = (quoted(key) if isinstance(key, str) else key for key in entries)
    return f"map({', '.join(f'{key}, {value}' for key, value in zip(keys, entries.values()))})"


def matching_names(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in the given order."""
    names = (
        f"if({condition}, {quoted(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(names)}))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def transform_chain(values: str, name: str, steps: Iterable[str]) -> str:
    """Apply ``steps`` in order to each array element, using ``name`` as the lambda variable."""
    for step in steps:
        values = f"transform({values}, {name} -> {step})"
    return values
