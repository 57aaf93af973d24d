"""Tests for loading index definitions from files. No connections are opened."""

import json
from collections import Counter
from dataclasses import replace
from functools import reduce
from pathlib import Path
from unittest import mock

import pytest

from reelsync.cli import main
from reelsync.definition import InvalidDefinitionError, parse_definition
from reelsync.mapping import MOVIES_MAPPING
from reelsync.plans.documents_sql import CANONICAL_DOCUMENTS
from reelsync.plans.indexing import index_from_definition
from reelsync.sinks.bulk_endpoint import SearchIndex
from reelsync.sinks.transports import HttpTransport, Response
from reelsync.workspace import session_settings
from tests.support import plain_text
from tests.support.compare import assert_same_rows, records

PLAIN_TEXT_FIELD = {"type": "text", "analyzer": "plain"}


def override_definition(**overrides):
    """Return a copy of the built-in definition with overrides at ``__``-separated key paths."""
    definition = json.loads(json.dumps(MOVIES_MAPPING.definition()))
    for path, value in overrides.items():
        *parents, leaf_key = path.replace("field__", "mappings__properties__").split(
            "__"
        )
        reduce(dict.get, parents, definition)[leaf_key] = value
    return definition


CUSTOM_DEFINITION = override_definition(
    settings__number_of_shards=2,
    settings__analysis__analyzer__plain={
        "tokenizer": "standard",
        "filter": ["lowercase"],
    },
    field__title__fields__words=PLAIN_TEXT_FIELD,
    field__director={"type": "keyword"},
    field__genre=PLAIN_TEXT_FIELD,
    field__writers__properties__name={
        "type": "keyword",
        "fields": {"words": {"type": "text"}},
    },
)


@pytest.fixture
def file(spark, tmp_path):
    path = tmp_path / "index.json"
    with session_settings(spark, {"spark.reelsync.index.definition": str(path)}):
        yield path


def test_printed_definition_round_trips_to_builtin_mapping(capsys):
    main(["definition"])
    assert (
        replace(parse_definition(json.loads(capsys.readouterr().out)), declared=None)
        == MOVIES_MAPPING
    )


def test_postings_match_definition_file(spark, data, file):
    stop_words = data.stop_words
    keyword_fields = "id title.raw director actors.id writers.id writers.name".split()
    unfiltered_fields = ["title.words", "genre", "writers.name.words"]
    analyzed_fields = "title description actors.name actors_names writers_names".split()
    expected = Counter()
    for document in records(data.sql(CANONICAL_DOCUMENTS)):
        for field in keyword_fields + unfiltered_fields + analyzed_fields:
            root, *subfields = field.split(".")
            values = (
                document[root] if isinstance(document[root], list) else [document[root]]
            )
            for value in (
                v[subfields[0]] if isinstance(v, dict) else v for v in values
            ):
                if field in analyzed_fields:
                    terms = [term for _, term in plain_text.terms(value, stop_words)]
                else:
                    terms = (
                        plain_text.tokens(value) if field in unfiltered_fields else []
                    )
                expected.update((field, "text", term, document["id"]) for term in terms)
                if field in keyword_fields and value is not None:
                    expected[field, "keyword", value, document["id"]] = 1

    file.write_text(json.dumps(CUSTOM_DEFINITION))
    postings = index_from_definition(spark, data.path)
    assert_same_rows(postings, [(*key, tf) for key, tf in expected.items()])


@pytest.mark.parametrize(
    "content",
    [
        None,
        '{"settings": ',
        [],
        override_definition(field__rating={"type": "text"}),
        override_definition(field__budget={"type": "float"}),
        override_definition(field__title=None),
        override_definition(field__title=PLAIN_TEXT_FIELD),
        override_definition(field__genre={"type": "keyword", "ignore_above": 10}),
        override_definition(settings__analysis__analyzer__ru_en__tokenizer="ngram"),
        override_definition(
            settings__analysis__filter__english_stemmer__language="german"
        ),
    ],
)
def test_invalid_definition_is_rejected_before_any_write(
    spark, small, work_dir, file, content
):
    if content is not None:
        file.write_text(content if isinstance(content, str) else json.dumps(content))
    with pytest.raises(InvalidDefinitionError):
        index_from_definition(spark, small.path, work_dir)
    assert not Path(work_dir).exists()


def test_sync_creates_index_from_definition_file(spark, small, work_dir, tmp_path):
    (tmp_path / "index.json").write_text(json.dumps(CUSTOM_DEFINITION))
    arguments = [
        "--data",
        small.path,
        "--work",
        work_dir,
        "--definition",
        f"{tmp_path}/index.json",
    ]
    with (
        session_settings(
            spark, {"spark.reelsync.endpoint.url": "http://search.invalid"}
        ),
        mock.patch.object(
            HttpTransport, "request", return_value=Response(200, "{}")
        ) as request,
        mock.patch.object(SearchIndex, "upsert"),
    ):
        main(["sync", *arguments])
    method, path, payload = request.call_args.args
    assert (method, path, json.loads(payload)) == ("PUT", "movies", CUSTOM_DEFINITION)
