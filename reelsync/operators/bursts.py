"""Sessionisation of changes into bursts: runs of edits to one row, at most a given gap apart."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.functions.instants import to_micros, micros_between, floor_timestamp
from reelsync.operators.ordering import OrderedRows, RunningAggregate
from reelsync.operators.skew import HotKeys
from reelsync.workspace import Materialize, materialize

BURST_SCHEMA = (
    "source string, id string, started_at timestamp, ended_at timestamp, changes bigint, "
    "last_change_id bigint"
)
BURST_KEY = ["source", "id", "started_at"]


def spans(changes: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate deduplicated changes into one span per row and tumbling window of length ``gap``.

    A burst boundary cannot fall within a window, so pre-aggregating before the sort is lossless.
    """
    grouped = changes.groupBy(
        "source", "id", expr(f"{floor_timestamp('committed_at', gap)} AS slot")
    )
    return grouped.agg(
        expr("min(committed_at) AS started_at"),
        expr("max(committed_at) AS ended_at"),
        expr("count(*) AS changes"),
        expr("max(change_id) AS last_change_id"),
    ).drop("slot")


def merge_spans(
    intervals: DataFrame, gap: timedelta, materialize_fn: Materialize = materialize
) -> DataFrame:
    """Merge each row's spans, or previously computed bursts, that are at most ``gap`` apart."""
    key_columns = ["source", "id"]
    exceeds_gap = f"{micros_between('reach', 'started_at')} > {to_micros(gap)}"
    ordered = (
        OrderedRows.of(
            intervals,
            key_columns,
            ["started_at", "last_change_id"],
            HotKeys.of(intervals, key_columns),
            materialize_fn,
        )
        .with_running(reach=RunningAggregate("max", "ended_at"))
        .with_running(pauses=RunningAggregate("sum", f"int({exceeds_gap})"))
    )
    return (
        ordered.rows.groupBy(
            *key_columns, expr(f"pauses + if({exceeds_gap}, 1, 0) AS burst")
        )
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(changes) AS changes"),
            expr("max(last_change_id) AS last_change_id"),
        )
        .drop("burst")
    )
