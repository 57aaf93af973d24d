"""Parse and validate index definitions: the JSON settings and mappings a search server accepts.

A definition may override the settings and analyzers, switch string fields between text and keyword,
and add subfields. Its fields must match the document schema exactly. Options that would change the
indexed terms in a way this library cannot reproduce are rejected rather than ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from reelsync.files import FileSystemClient
from reelsync.mapping import (
    FILTER_DEFINITIONS,
    FLOAT,
    KEYWORD,
    MOVIES_MAPPING,
    NESTED,
    TEXT,
    Field,
    IndexMapping,
)
from reelsync.settings import load_settings

_SUPPORTED_FIELD_OPTIONS = {
    TEXT: ("type", "analyzer", "fields"),
    KEYWORD: ("type", "fields"),
    FLOAT: ("type",),
    NESTED: ("type", "dynamic", "properties"),
}


class InvalidDefinitionError(ValueError):
    """Raised when an index definition cannot be read or uses an unsupported feature."""


@dataclass(frozen=True)
class IndexSettings:
    """``spark.reelsync.index.*`` settings: the index ``name`` and the ``definition`` file path."""

    name: str = MOVIES_MAPPING.index
    definition: str | None = None


def load_configured_mapping(spark: SparkSession) -> IndexMapping:
    """Load the mapping from the configured definition file, defaulting to the built-in mapping."""
    settings = load_settings(spark, "index", IndexSettings)
    mapping = (
        read_definition(spark, settings.definition)
        if settings.definition
        else MOVIES_MAPPING
    )
    return replace(mapping, index=settings.name)


def read_definition(spark: SparkSession, path: str) -> IndexMapping:
    """Read an index mapping from a JSON definition file at any path Spark can read."""
    try:
        definition = json.loads(FileSystemClient(spark, path).read_text(path))
    except (ValueError, Py4JJavaError) as error:
        raise InvalidDefinitionError(f"Cannot read {path} as JSON") from error
    return parse_definition(definition)


def parse_definition(definition: object) -> IndexMapping:
    root = _validate_object(
        definition, "the definition", ("settings", "mappings", "aliases")
    )
    settings = _validate_object(root.get("settings", {}), "settings")
    settings = _validate_object(settings.get("index", {}), "settings.index") | settings
    if any("analysis." in key or key == "index.analysis" for key in settings):
        raise InvalidDefinitionError(
            "Write the analysis settings as nested objects, not dotted keys"
        )
    analysis = _validate_object(
        settings.get("analysis", {}), "analysis", ("filter", "analyzer")
    )
    analyzers = _parse_analyzers(analysis)
    mappings = _validate_object(
        root.get("mappings"), "mappings", ("dynamic", "properties", "_meta")
    )
    fields = _parse_properties(mappings, MOVIES_MAPPING.fields, analyzers)
    mapping = replace(MOVIES_MAPPING, fields=fields, declared=root)
    used_analyzers = {field.analyzer for _, _, field in mapping.indexed}
    return replace(
        mapping,
        analyzers={
            name: analyzers[name] for name in analyzers if name in used_analyzers
        },
    )


def _parse_analyzers(analysis: dict) -> dict[str, tuple[str, ...]]:
    """Map each analyzer to the built-in names of the token filters that follow ``lowercase``."""
    filters = _validate_object(analysis.get("filter", {}), "analysis.filter")

    def resolve_filter(name: object) -> str:
        for builtin_name, definition in FILTER_DEFINITIONS.items():
            if isinstance(name, str) and filters.get(name) == definition:
                return builtin_name
        raise InvalidDefinitionError(f"The token filter {name!r} is not supported")

    analyzers = {"standard": ()}
    for name, spec in _validate_object(
        analysis.get("analyzer", {}), "analysis.analyzer"
    ).items():
        match {"type": "custom"} | _validate_object(
            spec, name, ("type", "tokenizer", "filter")
        ):
            case {
                "type": "custom",
                "tokenizer": "standard",
                "filter": ["lowercase", *filter_names],
            }:
                analyzers[name] = tuple(map(resolve_filter, filter_names))
            case _:
                raise InvalidDefinitionError(
                    f"{name} must start with standard tokens in lower case"
                )
    return analyzers


def _parse_properties(
    parent: dict, expected_fields: tuple[Field, ...], analyzers: Mapping
) -> tuple[Field, ...]:
    properties = _validate_object(
        parent.get("properties"),
        "properties",
        (field.name for field in expected_fields),
    )
    return tuple(
        _parse_field(field, properties.get(field.name), analyzers)
        for field in expected_fields
    )


def _parse_field(expected: Field, spec: object, analyzers: Mapping) -> Field:
    """Parse a field definition, validating it against the ``expected`` document field."""
    kind = _validate_object(spec, expected.name).get("type")
    if kind not in (
        (TEXT, KEYWORD) if expected.kind in (TEXT, KEYWORD) else (expected.kind,)
    ):
        raise InvalidDefinitionError(f"{expected.name} cannot be indexed as {kind!r}")
    spec = _validate_object(spec, expected.name, _SUPPORTED_FIELD_OPTIONS[kind])
    if kind == NESTED:
        return replace(
            expected, children=_parse_properties(spec, expected.children, analyzers)
        )
    analyzer = str(
        spec.get("analyzer", "default" if "default" in analyzers else "standard")
    )
    if analyzer not in analyzers:
        raise InvalidDefinitionError(
            f"{expected.name} names the undeclared analyser {analyzer!r}"
        )
    subfields = tuple(
        _parse_field(
            Field(name, KEYWORD),
            _validate_object(subfield, name, ("type", "analyzer")),
            analyzers,
        )
        for name, subfield in _validate_object(spec.get("fields", {}), "fields").items()
    )
    return Field(
        expected.name,
        kind,
        analyzer if kind == TEXT else None,
        expected.repeated,
        subfields,
    )


def _validate_object(
    value: object, name: str, supported_keys: Iterable[str] | None = None
) -> dict:
    if not isinstance(value, dict):
        raise InvalidDefinitionError(f"An object is needed for {name}")
    if supported_keys is not None and (
        unsupported_keys := value.keys() - set(supported_keys)
    ):
        raise InvalidDefinitionError(
            f"Not supported in {name}: {', '.join(sorted(unsupported_keys))}"
        )
    return value
