"""Test the jobs that parse raw JSON bodies, using Python's JSON parser as the reference."""

import json
import random
import re
from collections import defaultdict

import pytest

from reelsync.mapping import MOVIES_MAPPING
from reelsync.operators.validation import with_verdicts
from reelsync.plans import loading
from reelsync.sinks.keyed_table import KeyedTable
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.data import TableFolder, at

PERSON_FIELDS = ("actors", "writers")
LIST_FIELDS = ("genre", "director", "actors_names", "writers_names")
JSON_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def parse_body(body, **options):
    try:
        value = json.loads(body or "", **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_list(value):
    return value if isinstance(value, list) else [value]


def extract_objects(value):
    return [element for element in as_list(value) if isinstance(element, dict)]


def is_scalar(value):
    return not isinstance(value, (list, dict))


def as_text(value):
    is_text = value is None or isinstance(value, str)
    return (
        value
        if is_text
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def find_unknown_paths(key, value):
    if key not in MOVIES_MAPPING.names:
        return {key}
    people = extract_objects(value) if key in PERSON_FIELDS else []
    return {
        f"{key}.{name}" for person in people for name in person.keys() - {"id", "name"}
    }


def matches_field_type(key, value):
    if key == "rating":
        return value is None or JSON_NUMBER_PATTERN.fullmatch(as_text(value))
    if key in PERSON_FIELDS:
        people = [person for person in as_list(value) if person is not None]
        return all(
            isinstance(p, dict) and all(map(is_scalar, p.values())) for p in people
        )
    return (
        all(map(is_scalar, as_list(value))) if key in LIST_FIELDS else is_scalar(value)
    )


def expected_verdict(body):
    document = parse_body(body)
    if document is None:
        return "malformed", []
    unknown_fields = {
        key for key, value in document.items() if find_unknown_paths(key, value)
    }
    invalid_fields = {
        key for key, value in document.items() if not matches_field_type(key, value)
    }
    return (
        "unknown_field" if unknown_fields else "bad_value" if invalid_fields else "ok"
    ), sorted(unknown_fields | invalid_fields)


def coerce_field_value(key, value):
    if value is None:
        return None
    if key == "rating":
        return float(value)
    if key in PERSON_FIELDS:
        return [
            None if p is None else (as_text(p.get("id")), as_text(p.get("name")))
            for p in as_list(value)
        ]
    return list(map(as_text, as_list(value))) if key in LIST_FIELDS else as_text(value)


def read_distinct_actions(data):
    return sorted(set(data.rows("bulk_actions")), key=lambda action: action.action_id)


def generate_random_actions(count):
    rng = random.Random(0)

    def generate_value(keys, depth):
        type_draw = rng.random() if depth else 0
        if type_draw < 0.6:
            return rng.choice(
                [None, True, 7, -0.5, "8.5", "", "ё\n", '{"a": [1]}', "\\"]
            )
        if type_draw < 0.8:
            return [generate_value(keys, depth - 1) for _ in range(rng.randrange(3))]
        return {
            key: generate_value(keys, depth - 1)
            for key in rng.sample(keys, rng.randrange(3))
        }

    def generate_body():
        keys = rng.sample([*MOVIES_MAPPING.names, "budget"], rng.randrange(4))
        text = json.dumps(
            {key: generate_value(["id", "name", "name", "age"], 3) for key in keys}
        )
        # Mutate about a third of the bodies by replacing, inserting or deleting one character.
        position = rng.randrange(len(text) + 1)
        char = rng.choice(["", *'{}[]",:\\0 \t\0'])
        mutated = text[:position] + char + text[position + rng.randrange(2) :]
        return rng.choice([text, text, mutated])

    return [(n, 1, at(1), f"f{n // 2}", generate_body()) for n in range(count)]


def generate_parser_limit_actions():
    """Generate well-formed and malformed bodies exceeding Spark's key length and nesting limits."""
    key = "k" * 51_000
    deep_array = "[" * 1100 + "]" * 1100
    mixed_nesting = '{"ё]\\"":[1,' * 600 + f'{{"{key}":"{{"}}' + "]}" * 600
    escaped_key = "\\u044f\\n" * 30_000
    well_formed = [
        f'{{"{key}": 1}}',
        f'{{"{key}" \n: null, "{key}x": 1, "title": "{key}", "a": 1, "{escaped_key}": 1}}',
        f'{{"actors": [{{"f1": "p", "{key}": 1}}], "writers": {{"id": {{"{key}":1}}}}}}',
        f'{{"title": {{"{key}": 1}}, "description": "\\"{key}\\": [[["}}',
        f'{{"genre": {deep_array}, "title": "Я"}}',
        f'{{"end": {deep_array}, "skipped": {mixed_nesting}, "rating": "7"}}',
        f'{{"actors": [{{"id": {deep_array}, "name": {mixed_nesting}}}, {deep_array}, {{"f2": "Ann"}}]}}',
        f'{{"director": {"[" * 100}[], {deep_array}, [], {deep_array}{"]" * 100}}}',
    ]
    malformed = [
        f'{{"{key}\\q": 1}}',
        f'{{"{key}\t": 1}}',
        f'{{"{key}:',
        f'["{key}":1]',
        deep_array,
    ]
    malformed += [
        f'{{"genre": {deep_array.replace("[]", inner)}}}'
        for inner in ("[,]", "[}", "[NaX]")
    ]
    malformed += [
        f"{body[:-1]}{suffix}"
        for body in well_formed
        for suffix in ("", "}}", '},"x":1', "},{}")
    ]
    return [
        (-n, 1, at(1), f"x{n}", body)
        for n, body in enumerate(well_formed + malformed, 1)
    ]


@pytest.fixture(params=["sample", "odd", "random"])
def data(request, tmp_path):
    if request.param == "random":
        synthetic_actions = (
            generate_random_actions(20_000) + generate_parser_limit_actions()
        )
        return TableFolder.create(tmp_path / "data", bulk_actions=synthetic_actions)
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_verdicts(spark, data):
    expected = [
        (action.action_id, action.doc_id, *expected_verdict(action.body))
        for action in read_distinct_actions(data)
    ]
    assert_same_rows(loading.strict_mapping(spark, data.path), expected)


def test_unknown_field_census(spark, data):
    actions_by_path = defaultdict(set)
    for action in read_distinct_actions(data):
        for key, value in (parse_body(action.body) or {}).items():
            for path in find_unknown_paths(key, value):
                actions_by_path[path].add(action)
    expected = []
    for path, actions in actions_by_path.items():
        timestamps = [action.sent_at for action in actions]
        expected.append(
            (
                path,
                len(actions),
                len({a.doc_id for a in actions}),
                min(timestamps),
                max(timestamps),
            )
        )
    assert_same_rows(loading.unknown_field_census(spark, data.path), expected)


def test_positional_keys_are_renamed(spark, data):
    def coalesce_fields(person, preferred, fallback):
        return as_text(
            person.get(fallback if person.get(preferred) is None else preferred)
        )

    expected = []
    for action in read_distinct_actions(data):
        if (document := parse_body(action.body)) is not None:
            actors, writers = (
                extract_objects(document.get(field)) for field in PERSON_FIELDS
            )
            normalized_people = (
                [
                    (coalesce_fields(p, "f1", "id"), coalesce_fields(p, "f2", "name"))
                    for p in people
                ]
                for people in (actors, writers)
            )
            renamed_count = sum(
                coalesce_fields(p, "f1", "f2") is not None for p in actors + writers
            )
            expected.append(
                (action.action_id, action.doc_id, *normalized_people, renamed_count)
            )
    assert_same_rows(loading.rename_nested_fields(spark, data.path), expected)


def test_validated_load_is_idempotent(spark, data, work_dir):
    expected, invalid_rows = {}, []
    for action in read_distinct_actions(data):
        verdict, _ = expected_verdict(action.body)
        if verdict == "ok":
            document = parse_body(action.body, parse_float=str, parse_int=str) | {
                "id": action.doc_id
            }
            expected[action.doc_id] = [
                coerce_field_value(name, document.get(name))
                for name in MOVIES_MAPPING.names
            ]
        else:
            invalid_rows.append((action.action_id, action.body, verdict))

    schema = "action_id bigint, body string, verdict string"
    quarantine = KeyedTable(spark, f"{work_dir}/quarantine", schema, ["action_id"])
    for _ in range(2):
        target_df = loading.validated_load(spark, data.path, work_dir)
        assert target_df.schema.simpleString() == MOVIES_MAPPING.schema.simpleString()
        assert_same_rows(target_df, expected.values())
        assert_same_rows(quarantine.read(), invalid_rows)


def test_late_arriving_action_does_not_overwrite_newer_record(spark, small, work_dir):
    small.write("bulk_actions", [(2, 1, at(2), "f1", '{"title": "newer"}')])
    loading.validated_load(spark, small.path, work_dir)
    small.write("bulk_actions", [(1, 1, at(1), "f1", '{"title": "older"}')])
    assert (
        collect_by_key(loading.validated_load(spark, small.path, work_dir))["f1"][
            "title"
        ]
        == "newer"
    )


def test_parses_very_long_strings_and_numbers(spark, small):
    title, digits = "x" * 20_100_000, "9" * 1100
    bodies = [
        f'{{"title": "{title}", "actors": [{{"name": "Ann"}}]}}',
        f'{{"rating": 0.{digits}, "description": {digits}}}',
        f'{{"budget": {digits}, "writers": {{"f1": {digits}}}}}',
    ]
    small.write(
        "bulk_actions", [(n, 1, at(1), f"f{n}", body) for n, body in enumerate(bodies)]
    )
    verdicts_df = loading.strict_mapping(spark, small.path).select(
        "action_id", "verdict"
    )
    assert_same_rows(verdicts_df, enumerate(["ok", "ok", "unknown_field"]))
    unknown_paths_df = loading.unknown_field_census(spark, small.path).select("path")
    assert_same_rows(unknown_paths_df, [["budget"], ["writers.f1"]])
    people_df = loading.rename_nested_fields(spark, small.path).select(
        "actors.name", "writers.id"
    )
    assert_same_rows(people_df, [(["Ann"], []), ([], []), ([], [digits])])
    target_df = loading.validated_load(spark, small.path)
    loaded_df = target_df.selectExpr("len(title)", "rating", "description")
    assert_same_rows(loaded_df, [(len(title), None, None), (None, 1.0, digits)])


def test_validates_very_long_keys_and_deep_nesting(spark, small):
    key = "k" * 51_000
    unclosed_body = '{"genre": ' + "[" * 100_000 + "]" * 100_000
    bodies = [f'{{"{key}": 1}}', unclosed_body + "}", unclosed_body]
    small.write(
        "bulk_actions", [(n, 1, at(1), "f1", body) for n, body in enumerate(bodies)]
    )
    assert_same_rows(
        loading.strict_mapping(spark, small.path).drop("doc_id"),
        [
            (0, "unknown_field", [key]),
            (1, "bad_value", ["genre"]),
            (2, "malformed", []),
        ],
    )


def test_body_exceeding_variant_size_limit_raises(spark):
    body_expr = """'{"title": "' || repeat('x', int(id)) || '"}' AS body"""
    oversized_df = spark.range(2**27, 2**27 + 1, numPartitions=1).selectExpr(body_expr)
    with pytest.raises(Exception, match="over 128 MiB cannot be read"):
        with_verdicts(oversized_df).select("verdict").collect()
