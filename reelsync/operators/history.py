"""Change log analysis: row version history and changes missed by polling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.catalog import Catalog
from reelsync.functions.instants import to_micros, micros_between, ceil_timestamp
from reelsync.functions.sql import map_of
from reelsync.operators.logs import CONTENT_TYPES, watched_changes, watched_rows
from reelsync.operators.ordering import OrderedRows, RunningAggregate
from reelsync.operators.skew import HotKeys, skew_join

LOOKBACK_SECONDS = (0, 1, 60, 3600, 86400)

_ROW_KEY = ["source", "id"]


def versions(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Return every version of each watched row with its validity period (SCD Type 2).

    A no-op write does not create a version and is counted in ``idle_writes``.
    """
    change_log = watched_changes(changes).drop("updated_at")
    snapshot = watched_rows(catalog).selectExpr(
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS committed_at",
        *_ROW_KEY,
        *CONTENT_TYPES,
    )
    changed_keys = change_log.select(*_ROW_KEY).distinct()
    entries = snapshot.join(changed_keys, _ROW_KEY, "left_semi").unionByName(
        change_log.distinct()
    )

    content_expr = f"struct({', '.join(CONTENT_TYPES)})"
    version_starts = (
        OrderedRows.of(entries, _ROW_KEY, ["change_id"], HotKeys.of(changes, _ROW_KEY))
        .with_running(
            previous=RunningAggregate(
                "max", f"struct(change_id, {content_expr} AS content)"
            ),
            later_writes=RunningAggregate("sum", "1", later=True),
        )
        .where(f"previous IS NULL OR previous.content != {content_expr}")
        .with_running(
            earlier_versions=RunningAggregate("sum", "1"),
            successor=RunningAggregate(
                "min", "struct(change_id, committed_at, later_writes)", later=True
            ),
        )
    )

    def to_versions(
        df: DataFrame, version: str, valid_to: str, idle_writes: str
    ) -> DataFrame:
        return df.selectExpr(
            *_ROW_KEY,
            f"int({version}) AS version",
            "change_id",
            "committed_at AS valid_from",
            f"{valid_to} AS valid_to",
            *CONTENT_TYPES,
            f"{idle_writes} AS idle_writes",
        )

    idle_writes_expr = "later_writes - coalesce(successor.later_writes + 1, 0)"
    changed_versions = to_versions(
        version_starts.rows,
        "earlier_versions + 1",
        "successor.committed_at",
        idle_writes_expr,
    )
    unchanged_rows = snapshot.join(changed_keys, _ROW_KEY, "left_anti")
    return changed_versions.unionByName(
        to_versions(unchanged_rows, "1", "timestamp(NULL)", "0L")
    )


def find_missed_by_clock_cursors(
    changes: DataFrame, poll_interval: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return the changes missed when each poll uses the previous poll's time as its cursor.

    ``healed`` indicates whether a later change to the same row is captured.
    """
    with_poll_time = changes.selectExpr(
        "change_id",
        *_ROW_KEY,
        "updated_at",
        f"{ceil_timestamp('committed_at', poll_interval)} AS poll_at",
    )
    lag_expr = f"{micros_between('updated_at', 'poll_at')} - {to_micros(poll_interval)}"
    with_lag = with_poll_time.selectExpr(
        "change_id", *_ROW_KEY, "poll_at", f"{lag_expr} AS behind_micros"
    )
    last_seen = (
        with_lag.where("behind_micros < 0")
        .groupBy(*_ROW_KEY)
        .agg(expr("max(change_id) AS last_seen"))
    )
    missed = with_lag.where("behind_micros IS NULL OR behind_micros >= 0").distinct()
    return skew_join(missed, last_seen, _ROW_KEY, "left", keys_from=changes).selectExpr(
        *with_lag.columns, "coalesce(last_seen > change_id, false) AS healed"
    )


def count_missed_by_lookback(
    changes: DataFrame, lookback_seconds: Sequence[int] = LOOKBACK_SECONDS
) -> DataFrame:
    """Count the changes missed per source and lookback window.

    A change is missed if its ``updated_at`` lags the watermark (the maximum ``updated_at`` of the
    source's earlier changes) by at least the lookback.
    """
    timestamps = changes.select("source", "change_id", "updated_at").distinct()
    with_watermark = OrderedRows.of(timestamps, ["source"], ["change_id"]).with_running(
        mark=RunningAggregate("max", "updated_at")
    )
    lag_expr = micros_between("updated_at", "mark")
    missed_count_exprs = {
        seconds: f"count_if({lag_expr} >= {to_micros(timedelta(seconds=seconds))})"
        for seconds in lookback_seconds
    }
    totals = with_watermark.rows.groupBy("source").agg(
        expr("count(*) AS changes"),
        expr("count_if(updated_at IS NULL) AS undated"),
        expr(f"{map_of(missed_count_exprs)} AS misses"),
    )
    return totals.selectExpr(
        "*", "explode(misses) AS (lookback_seconds, missed)"
    ).select("source", "lookback_seconds", "changes", "undated", "missed")
