"""Helpers for comparing results from different engines as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def records(result):
    """Return the rows of a DataFrame or Arrow table as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_by_key(result, key="id"):
    """Return the rows as dictionaries indexed by ``key``, asserting that the key is unique."""
    rows = records(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and rounding floats to nine decimal places."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {str(sorted(unexpected, key=repr)[:3])[:900]}\n"
        f"{len(missing)} missing rows, such as {str(sorted(missing, key=repr)[:3])[:900]}"
    )


def assert_matches_sql(actual, data, query):
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = data.sql(query)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)


def _to_multiset(rows):
    if isinstance(rows, (DataFrame, pa.Table)):
        rows = records(rows)
    return Counter(map(_normalize_value, rows))


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value
