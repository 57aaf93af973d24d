"""Validate raw JSON documents against a strict mapping and cast them to its schema.

The input has the JSON text in ``body``. Bodies are parsed in the scan stage, and only the derived
values are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.functions import json_values as json
from reelsync.functions.lists import empty_if_null
from reelsync.functions.sql import is_in, let, quoted
from reelsync.mapping import FLOAT, MOVIES_MAPPING, NESTED, Field, IndexMapping

# Verdicts in ascending severity. Error codes index into this tuple; the highest takes precedence.
_VERDICTS = ("ok", "bad_value", "unknown_field")
_OK, _BAD_VALUE, _UNKNOWN_FIELD = range(len(_VERDICTS))

# Maps the database's default field names for anonymous records to the mapping's field names.
_POSITIONAL_KEYS = {"f1": "id", "f2": "name"}


def with_verdicts(
    actions: DataFrame, mapping: IndexMapping = MOVIES_MAPPING
) -> DataFrame:
    """Validate each body, adding its ``verdict`` and its invalid top-level keys as ``bad_fields``.

    The verdict is, in order of precedence, malformed, unknown_field, bad_value or ok. Missing
    keys, nulls and a single value in place of a list are all valid.
    """
    json.allow_duplicate_keys(actions)
    verdicts = f"array({', '.join(map(quoted, _VERDICTS))})"
    verdict = f"if(faults IS NULL, 'malformed', {verdicts}[{_worst_error_expr('map_values(faults)')}])"
    invalid_keys = f"map_keys(map_filter(faults, (key, fault) -> fault != {_OK}))"
    bad_fields = f"sort_array({empty_if_null(json.restore_keys(invalid_keys, 'read.stand_ins'))})"
    error_codes = _member_errors_expr(json.get_members("read"), mapping.fields)
    result_expr = let(
        "faults",
        error_codes,
        f"struct({verdict} AS verdict, {bad_fields} AS bad_fields)",
    )
    return actions.selectExpr(
        "*", f"inline_outer(array({_parsed_body_expr(result_expr)}))"
    )


def parse_typed_documents(
    valid_df: DataFrame,
    keep: Sequence[str] = (),
    mapping: IndexMapping = MOVIES_MAPPING,
) -> DataFrame:
    """Parse valid bodies into rows with the mapping's schema, using ``doc_id`` as the ``id``.

    A single value in a repeated field is wrapped in a list. Numbers and booleans in text fields
    keep their original text representation.
    """

    def build_column_expr(field: Field) -> str:
        value = f"members['{field.name}']"
        normalized = json.as_list(value) if field.repeated else value
        cast = f"CAST({normalized} AS {field.data_type.simpleString()})"
        return f"if({json.is_absent(value)}, NULL, {cast}) AS {field.name}"

    json.allow_duplicate_keys(valid_df)
    quoted_body = json.quote_numbers("body")
    members = let("respelled", quoted_body, f"{json.parse_object('respelled')}.members")
    return valid_df.selectExpr("doc_id", *keep, f"{members} AS members").selectExpr(
        "doc_id AS id",
        *(build_column_expr(field) for field in mapping.fields if field.name != "id"),
        *keep,
    )


def find_unknown_fields(
    actions: DataFrame, mapping: IndexMapping = MOVIES_MAPPING
) -> DataFrame:
    """Return each unmapped ``path``, with action and document counts and first and last send times."""

    def unknown_keys_expr(members: str, fields: Sequence[Field]) -> str:
        is_known = is_in("key", [field.name for field in fields])
        unknown_keys = f"filter(map_keys({members}), key -> NOT {is_known})"
        return empty_if_null(json.restore_keys(unknown_keys, "read.stand_ins"))

    def nested_unknown_keys_expr(field: Field) -> str:
        elements = json.as_list(f"members['{field.name}']")
        child_keys = unknown_keys_expr(json.as_object("child"), field.children)
        keys = f"flatten(transform({elements}, child -> {child_keys}))"
        return f"transform({keys}, key -> concat('{field.name}.', key))"

    json.allow_duplicate_keys(actions)
    path_exprs = [
        unknown_keys_expr("members", mapping.fields),
        *map(nested_unknown_keys_expr, mapping.nested),
    ]
    paths = _parsed_body_expr(
        let("members", json.get_members("read"), f"concat({', '.join(path_exprs)})")
    )
    occurrences = actions.selectExpr(
        "action_id", "doc_id", "sent_at", f"explode({paths}) AS path"
    )
    return occurrences.groupBy("path").agg(
        expr("count(DISTINCT action_id) AS actions"),
        expr("count(DISTINCT doc_id) AS documents"),
        expr("min(sent_at) AS first_sent_at"),
        expr("max(sent_at) AS last_sent_at"),
    )


def normalize_people_fields(
    actions: DataFrame, mapping: IndexMapping = MOVIES_MAPPING
) -> DataFrame:
    """Replace each well-formed ``body`` with its people arrays, as ``id`` and ``name`` structs.

    A missing array becomes empty and non-object elements are dropped. ``renamed`` counts the
    people that had positional keys.
    """
    people_fields = [field.name for field in mapping.nested]
    person_schema = ", ".join(
        f"{key} string" for key in (*_POSITIONAL_KEYS, *_POSITIONAL_KEYS.values())
    )

    # Use the variant to distinguish objects from strings that look like objects, but read values
    # from the raw text, because a variant would reformat them.
    def parse_people_expr(name: str) -> str:
        value = f"members['{name}']"
        text = f"texts.{name}"
        parsed_array = json.parse_json(text, "array<string>")
        element_texts = (
            f"if({json.as_array(value)} IS NULL, array({text}), {parsed_array})"
        )
        person = f"if({json.as_object('element')} IS NULL, NULL, {json.parse_json('text', person_schema)})"
        persons = f"zip_with({json.as_list(value)}, {element_texts}, (element, text) -> {person})"
        return f"array_compact({persons})"

    json.allow_duplicate_keys(actions)
    passthrough_cols = [column for column in actions.columns if column != "body"]
    raw_schema = ", ".join(f"{name} string" for name in people_fields)
    body_struct = (
        f"struct({json.get_members('read')} AS members,"
        f" {json.parse_json('read.text', raw_schema)} AS texts, read.stand_ins AS stand_ins)"
    )
    objects = f"filter(array({_parsed_body_expr(body_struct)}), parts -> parts.members IS NOT NULL)"
    parsed_df = actions.selectExpr(*passthrough_cols, f"inline({objects})").selectExpr(
        *passthrough_cols,
        "stand_ins",
        *(f"{parse_people_expr(name)} AS {name}" for name in people_fields),
    )
    normalized_fields = ", ".join(
        f"{json.restore_text(f'coalesce(p.{old}, p.{new})', 'stand_ins')} AS {new}"
        for old, new in _POSITIONAL_KEYS.items()
    )
    has_positional_keys = " OR ".join(
        f"p.{old} IS NOT NULL" for old in _POSITIONAL_KEYS
    )
    return parsed_df.selectExpr(
        *passthrough_cols,
        *(
            f"transform({name}, p -> struct({normalized_fields})) AS {name}"
            for name in people_fields
        ),
        f"size(filter(concat({', '.join(people_fields)}), p -> {has_positional_keys})) AS renamed",
    )


def _parsed_body_expr(expression: str) -> str:
    """Bind the parsed ``body`` to ``read`` within ``expression``, so it is parsed only once."""
    return let("read", json.parse_object("body"), expression)


def _member_errors_expr(members: str, fields: Sequence[Field]) -> str:
    """Return a SQL expression mapping each key of an object to its value's error code."""
    when_clauses = " ".join(
        f"WHEN '{field.name}' THEN {_field_error_expr(field)}" for field in fields
    )
    error_code = f"CASE key {when_clauses} ELSE {_UNKNOWN_FIELD} END"
    return f"transform_values({members}, (key, member) -> {error_code})"


def _field_error_expr(field: Field) -> str:
    if not field.repeated:
        return _value_error_expr("member", field)
    error_code = _value_error_expr("element", field)
    return _worst_error_expr(
        f"transform({json.as_list('member')}, element -> {error_code})"
    )


def _value_error_expr(value: str, field: Field) -> str:
    if field.kind == NESTED:
        child_error = _worst_error_expr(
            f"map_values({_member_errors_expr(json.as_object(value), field.children)})"
        )
        error_code = f"coalesce({child_error}, {_BAD_VALUE})"
    else:
        is_valid_type = (
            json.is_numeric(value) if field.kind == FLOAT else json.is_scalar(value)
        )
        error_code = f"if({is_valid_type}, {_OK}, {_BAD_VALUE})"
    return f"if(is_variant_null({value}), {_OK}, {error_code})"


def _worst_error_expr(error_codes: str) -> str:
    return f"array_max(array_append({error_codes}, {_OK}))"
