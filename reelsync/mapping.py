"""The single source of truth for the index mapping.

The document schema, strict validation, the indexed fields and the definition sent to a search
server are all derived from it. :mod:`reelsync.definition` loads a custom mapping from a file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

KEYWORD = "keyword"
TEXT = "text"
FLOAT = "float"
NESTED = "nested"

# Token filters available to analyser chains, in the search server's definition format.
FILTER_DEFINITIONS = {
    "english_stop": {"type": "stop", "stopwords": "_english_"},
    "english_stemmer": {"type": "stemmer", "language": "english"},
    "english_possessive_stemmer": {"type": "stemmer", "language": "possessive_english"},
    "russian_stop": {"type": "stop", "stopwords": "_russian_"},
    "russian_stemmer": {"type": "stemmer", "language": "russian"},
}


@dataclass(frozen=True)
class Field:
    """A document field. ``subfields`` are multi-fields that index the same values differently."""

    name: str
    kind: str
    analyzer: str | None = None
    repeated: bool = False
    subfields: tuple[Field, ...] = ()
    children: tuple[Field, ...] = ()

    @property
    def data_type(self) -> DataType:
        if self.kind == NESTED:
            element_type = _to_struct_type(self.children)
        else:
            element_type = DoubleType() if self.kind == FLOAT else StringType()
        return ArrayType(element_type) if self.repeated else element_type

    def definition(self) -> dict:
        definition: dict = {"type": self.kind}
        if self.kind == TEXT:
            definition["analyzer"] = self.analyzer
        if self.subfields:
            definition["fields"] = {
                field.name: field.definition() for field in self.subfields
            }
        if self.kind == NESTED:
            definition |= _build_strict_mapping(self.children)
        return definition


class IndexedField(NamedTuple):
    """A ``field`` indexed under a dotted ``path``, with values from the document's ``source``."""

    path: str
    source: str
    field: Field


@dataclass(frozen=True)
class IndexMapping:
    """An index's fields and, for each analyser, the token filters applied after lower-casing.

    If the mapping was loaded from a file, ``declared`` holds that file's content.
    """

    index: str
    fields: tuple[Field, ...]
    analyzers: Mapping[str, tuple[str, ...]]
    declared: dict | None = None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return _to_struct_type(self.fields)

    @property
    def nested(self) -> list[Field]:
        return [field for field in self.fields if field.kind == NESTED]

    @property
    def indexed(self) -> list[IndexedField]:
        """All text and keyword fields, including nested fields and subfields."""
        flattened = []
        for root in self.fields:
            children = {f"{root.name}.{child.name}": child for child in root.children}
            for source, field in (children or {root.name: root}).items():
                flattened.append(IndexedField(source, source, field))
                flattened += [
                    IndexedField(f"{source}.{sub.name}", source, sub)
                    for sub in field.subfields
                ]
        return [
            indexed for indexed in flattened if indexed.field.kind in (TEXT, KEYWORD)
        ]

    def paths(self, kind: str) -> list[str]:
        """Return the dotted paths of the indexed fields of the given type."""
        return [path for path, _, field in self.indexed if field.kind == kind]

    def definition(self) -> dict:
        """Return the create-index request body for a search server."""
        if self.declared is not None:
            return self.declared
        chains = self.analyzers.items()
        analysis = {
            "filter": {
                name: FILTER_DEFINITIONS[name] for _, chain in chains for name in chain
            },
            "analyzer": {
                name: {"tokenizer": "standard", "filter": ["lowercase", *chain]}
                for name, chain in chains
            },
        }
        return {
            "settings": {"refresh_interval": "1s", "analysis": analysis},
            "mappings": _build_strict_mapping(self.fields),
        }


def _to_struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.data_type) for field in fields])


def _build_strict_mapping(fields: tuple[Field, ...]) -> dict:
    return {
        "dynamic": "strict",
        "properties": {field.name: field.definition() for field in fields},
    }


# The film index mapping: ten fields and a combined English and Russian analyser.
BILINGUAL_ANALYZER = "ru_en"
_PERSON_FIELDS = (Field("id", KEYWORD), Field("name", TEXT, BILINGUAL_ANALYZER))
MOVIES_MAPPING = IndexMapping(
    index="movies",
    fields=(
        Field("id", KEYWORD),
        Field("title", TEXT, BILINGUAL_ANALYZER, subfields=(Field("raw", KEYWORD),)),
        Field("description", TEXT, BILINGUAL_ANALYZER),
        Field("rating", FLOAT),
        Field("genre", KEYWORD, repeated=True),
        Field("actors", NESTED, repeated=True, children=_PERSON_FIELDS),
        Field("actors_names", TEXT, BILINGUAL_ANALYZER, repeated=True),
        Field("director", TEXT, BILINGUAL_ANALYZER, repeated=True),
        Field("writers", NESTED, repeated=True, children=_PERSON_FIELDS),
        Field("writers_names", TEXT, BILINGUAL_ANALYZER, repeated=True),
    ),
    analyzers={BILINGUAL_ANALYZER: tuple(FILTER_DEFINITIONS)},
)
