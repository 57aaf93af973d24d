"""Streaming jobs over the row change log: rebuild queue, edit bursts and hourly change rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelsync.catalog import FILMS_TABLE, GENRES, PERSONS
from reelsync.functions.instants import micros_between, floor_timestamp
from reelsync.operators import bursts
from reelsync.sinks.keyed_table import MicroBatch, KeyedTable
from reelsync.sinks.link_index import LinkIndex
from reelsync.sources.streams import read_log_stream
from reelsync.sources.tables import read_catalog
from reelsync.streaming.runner import apply_batches_exactly_once, upsert_aggregates
from reelsync.workspace import ScratchSpace, resolve_work_folder

_CHANGE_COUNT_COLUMNS = {
    FILMS_TABLE: "film_changes",
    PERSONS.table: "person_changes",
    GENRES.table: "genre_changes",
}
_QUEUE_SCHEMA = (
    "id string, film_changes bigint, person_changes bigint, genre_changes bigint, "
    "first_committed_at timestamp, last_change_id bigint"
)


def stream_rebuild_queue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a queue with one entry per film to rebuild, with change counts by source table.

    Each batch is aggregated to one row per changed person or genre before joining to their links,
    so a frequently edited person with many films costs O(edits + films), not O(edits * films).
    The links are looked up in a stored index.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    index = LinkIndex(spark, f"{work_dir}/rebuild_queue/links")
    index.load(read_catalog(spark, data_dir))
    path = f"{work_dir}/rebuild_queue/table"
    queue = KeyedTable(spark, path, _QUEUE_SCHEMA, ["id"], looked_up_by=["id"])

    def aggregate_by_source_row(df: DataFrame) -> DataFrame:
        return df.groupBy("source", "id").agg(
            *(
                expr(f"count_if(source = '{table}') AS {name}")
                for table, name in _CHANGE_COUNT_COLUMNS.items()
            ),
            expr("min(committed_at) AS first_committed_at"),
            expr("max(change_id) AS last_change_id"),
        )

    def aggregate_by_film(entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy("id").agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in _CHANGE_COUNT_COLUMNS.values()
            ),
            expr("min(first_committed_at) AS first_committed_at"),
            expr("max(last_change_id) AS last_change_id"),
        )

    def enqueue(changed_df: DataFrame, batch: MicroBatch) -> None:
        affected_df = index.fan_out(changed_df).distinct()
        entries_df = affected_df.drop("source", "id").withColumnRenamed(
            "film_work_id", "id"
        )
        # Materialize because merge reads its input twice, which costs a lookup and two shuffles.
        with ScratchSpace(spark) as scratch:
            queue.merge(
                scratch.materialize(aggregate_by_film(entries_df)),
                aggregate_by_film,
                batch,
            )

    changes_df = _read_deduplicated_changes(spark, data_dir, work_dir)
    apply_batches_exactly_once(
        changes_df,
        f"{work_dir}/rebuild_queue/checkpoint",
        queue,
        aggregate_by_source_row,
        enqueue,
    )
    return queue.read()


def stream_edit_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Sessionize each row's edits into stored bursts, so that a burst triggers a single rebuild.

    A late change may extend a stored burst or merge two, regardless of their age.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    path = f"{work_dir}/edit_bursts/table"
    table = KeyedTable(
        spark,
        path,
        bursts.BURST_SCHEMA,
        bursts.BURST_KEY,
        looked_up_by=["source", "id"],
    )

    def upsert_bursts(spans_df: DataFrame, batch: MicroBatch) -> None:
        stored_df = table.read(spans_df.select("source", "id").distinct())
        with ScratchSpace(spark) as scratch:
            materialize = scratch.materialize
            merged_df = materialize(
                bursts.merge_spans(stored_df.unionByName(spans_df), gap, materialize)
            )
            table.upsert(
                merged_df,
                deleted=stored_df.join(merged_df, bursts.BURST_KEY, "left_anti"),
                batch=batch,
            )

    changes_df = _read_deduplicated_changes(spark, data_dir, work_dir)
    checkpoint = f"{work_dir}/edit_bursts/checkpoint"
    apply_batches_exactly_once(
        changes_df, checkpoint, table, lambda df: bursts.spans(df, gap), upsert_bursts
    )
    return table.read()


def stream_change_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain change counts, distinct changed rows and max timestamp lag per table and UTC hour."""
    work_dir = resolve_work_folder(spark, work_dir)
    group_keys = ["source", "hour_start"]
    changes_df = read_log_stream(spark, data_dir, "row_changes", work_dir).selectExpr(
        "source",
        f"{floor_timestamp('committed_at', timedelta(hours=1))} AS hour_start",
        "change_id",
        "id",
        f"{micros_between('updated_at', 'committed_at')} AS lag",
    )
    # Streaming aggregations do not support distinct counts, so deduplicate first and then count.
    distinct_changes_df = changes_df.drop("id").dropDuplicates(["change_id"])
    distinct_rows_df = changes_df.select(*group_keys, "id").dropDuplicates()
    rates_df = (
        distinct_changes_df.unionByName(distinct_rows_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            expr("count(change_id) AS changes"),
            expr("count(id) AS changed_rows"),
            expr("count(change_id) - count(lag) AS undated"),
            expr("max(lag) AS max_lag_micros"),
        )
    )
    return upsert_aggregates(rates_df, group_keys, f"{work_dir}/change_rates")


def _read_deduplicated_changes(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    changes_df = read_log_stream(spark, data_dir, "row_changes", work_dir)
    return changes_df.select(
        "change_id", "committed_at", "source", "id"
    ).dropDuplicates(["change_id"])
