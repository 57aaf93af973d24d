"""Tests that compare approximate aggregations with exact results."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from reelsync.functions.analyzer import StopWords
from reelsync.operators import sketches
from reelsync.plans import estimates
from reelsync.plans.polling_sql import touched_films_sql
from tests.support import plain_text
from tests.support.compare import assert_same_rows, collect_by_key, records
from tests.support.data import at


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_reports_frequent_tokens(report_df, counts):
    total = counts.total()
    reported = collect_by_key(report_df, "token")
    assert {
        token for token, n in counts.items() if n >= 0.001 * total
    } <= reported.keys()
    for token, row in reported.items():
        assert row["total"] == total and counts[token] >= 0.0005 * total
        assert abs(row["count_estimate"] - counts[token]) <= 0.0005 * total


def test_field_cardinality(spark, data):
    films = data.rows("film_work")
    valid_credits = data.sound_credits()
    credits = [
        credit for credit in data.rows("person_film_work") if credit in valid_credits
    ]
    values_by_field = {
        "title": [token for film in films for token in plain_text.tokens(film.title)],
        "description": [
            token for film in films for token in plain_text.tokens(film.description)
        ],
        "title.raw": [film.title for film in films if film.title is not None],
        "actors.id": [credit.person_id for credit in credits if credit.role == "actor"],
        "writers.id": [
            credit.person_id for credit in credits if credit.role == "writer"
        ],
    }
    actual = estimates.approx_field_cardinality(spark, data.path).collect()
    expected = {
        field: (len(values), approx_count(len(set(values))))
        for field, values in values_by_field.items()
    }
    assert {row.field: row[1:] for row in actual} == expected


def test_empty_fields_have_zero_counts(spark, empty):
    actual_df = estimates.approx_field_cardinality(spark, empty.path)
    assert_same_rows(actual_df.drop("field"), [(0, 0)] * 5)


def test_rebuild_volume(spark, data):
    changes_by_day = defaultdict(set)
    films_by_day = defaultdict(set)
    for change in data.rows("row_changes"):
        changes_by_day[change.committed_at.date()].add(change.change_id)
    for row in records(
        data.sql(touched_films_sql("SELECT source, id, committed_at FROM row_changes"))
    ):
        films_by_day[row["committed_at"].date()].add(row["film_work_id"])
    cumulative_films, expected = set(), []
    for day in sorted(changes_by_day):
        cumulative_films |= films_by_day[day]
        expected.append(
            (
                day,
                len(changes_by_day[day]),
                approx_count(len(films_by_day[day])),
                approx_count(len(cumulative_films)),
            )
        )
    actual = estimates.approx_rebuild_volume(spark, data.path).collect()
    assert sorted(map(tuple, actual)) == expected


def test_rebuild_volume_is_zero_for_day_without_affected_films(spark, small):
    sources = {1: "studio", 2: "person", 3: "studio"}
    changes = [
        (day, at(day), source, "p1", *[None] * 5) for day, source in sources.items()
    ]
    small.write("row_changes", changes)
    volume_df = estimates.approx_rebuild_volume(spark, small.path).drop("day")
    assert_same_rows(volume_df, [(1, 0, 0), (1, 2, 2), (1, 0, 2)])


def test_commit_lag(spark, data):
    lags = defaultdict(list)
    sorted_lags_sql = """
        SELECT DISTINCT source, change_id, epoch_us(committed_at) - epoch_us(updated_at) AS lag
        FROM row_changes WHERE updated_at IS NOT NULL ORDER BY lag"""
    for row in records(data.sql(sorted_lags_sql)):
        lags[row["source"]].append(row["lag"])
    actual = estimates.approx_commit_lag(spark, data.path).collect()
    assert sorted(row[:2] for row in actual) == sorted(product(lags, (50, 90, 95, 99)))
    for source, percentile, count, lag in actual:
        ranks = [rank for rank, value in enumerate(lags[source], 1) if value == lag]
        assert count == len(lags[source])
        assert any(
            abs(rank - count * percentile / 100) <= 0.002 * count + 1 for rank in ranks
        )


def test_commit_lag_is_accurate_when_input_exceeds_sketch_size(spark):
    changes_df = spark.range(1, 500_001).selectExpr(
        "'person' AS source",
        "id AS change_id",
        "timestamp_micros(id) AS committed_at",
        "timestamp_micros(0) AS updated_at",
    )
    for row in sketches.estimate_commit_lags(changes_df).collect():
        assert row.lag_micros == pytest.approx(5000 * row.percent, abs=1001)


def test_frequent_tokens(spark, data):
    stop_words = set(data.stop_words.all)
    tokens = (
        t
        for film in data.rows("film_work")
        for t in plain_text.tokens(film.description)
    )
    counts = Counter(token for token in tokens if token not in stop_words)
    assert_reports_frequent_tokens(
        estimates.approx_frequent_tokens(spark, data.path), counts
    )


def test_finds_frequent_tokens_when_vocabulary_exceeds_sketch_size(spark):
    texts_df = spark.range(400_000).selectExpr(
        "concat('w', if(id % 1000 < 3, id % 1000, id)) AS text"
    )
    counts = Counter(f"w{n % 1000 if n % 1000 < 3 else n}" for n in range(400_000))
    assert_reports_frequent_tokens(
        sketches.find_frequent_tokens(texts_df, StopWords()), counts
    )
