"""Streaming jobs over the logs of bulk actions and search server responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelsync.functions.instants import micros_between
from reelsync.operators import responses
from reelsync.sinks.keyed_table import MicroBatch, KeyedTable
from reelsync.sources.streams import read_log_stream
from reelsync.sources.tables import read_table
from reelsync.streaming.runner import apply_batches_exactly_once, upsert_aggregates
from reelsync.workspace import resolve_work_folder

_LATEST_VERSION_SCHEMA = (
    "doc_id string, action_id bigint, sent_at timestamp, body string, versions bigint"
)
_DEAD_LETTER_SCHEMA = (
    "response_id bigint, item_no int, doc_id string, status int, error_type string, "
    "action_id bigint, body string"
)
_MAX_IN_LIST_REQUESTS = 100


def stream_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest submitted version and the version count of each document.

    The state store holds only action ids; document bodies are stored in the table.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    path = f"{work_dir}/latest_versions/table"
    table = KeyedTable(
        spark, path, _LATEST_VERSION_SCHEMA, ["doc_id"], looked_up_by=["doc_id"]
    )

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        latest_df = versions_df.groupBy("doc_id").agg(
            expr("max_by(struct(action_id, sent_at, body), action_id) AS winner"),
            expr("sum(versions) AS versions"),
        )
        return latest_df.select("doc_id", "winner.*", "versions")

    actions_df = read_log_stream(spark, data_dir, "bulk_actions", work_dir)
    apply_batches_exactly_once(
        actions_df.dropDuplicates(["action_id"]).selectExpr("*", "1L AS versions"),
        f"{work_dir}/latest_versions/checkpoint",
        table,
        get_latest_versions,
        lambda summary_df, batch: table.merge(summary_df, get_latest_versions, batch),
    )
    return table.read()


def stream_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each rejected item with the document that was sent for it, ready for replay."""
    work_dir = resolve_work_folder(spark, work_dir)
    actions_df = read_table(spark, data_dir, "bulk_actions")
    key = ["response_id", "item_no"]
    table = KeyedTable(
        spark, f"{work_dir}/dead_letters/table", _DEAD_LETTER_SCHEMA, key
    )

    # The upsert is idempotent for redelivered responses, so this stream needs no state.
    def upsert_dead_letters(items_df: DataFrame, batch: MicroBatch) -> None:
        dead_letters_df = responses.with_sent_documents(
            items_df, actions_df.where(_build_request_filter(items_df))
        )
        table.upsert(dead_letters_df.select(*table.schema.names), batch=batch)

    responses_df = read_log_stream(spark, data_dir, "bulk_responses", work_dir)
    apply_batches_exactly_once(
        responses_df,
        f"{work_dir}/dead_letters/checkpoint",
        table,
        responses.failed_items,
        upsert_dead_letters,
    )
    return table.read()


def stream_request_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each bulk request's state (answered, failing or silent) and its latency.

    The streams are unioned and aggregated rather than joined, so either side may arrive first or
    not at all.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    actions_df = read_log_stream(spark, data_dir, "bulk_actions", work_dir).select(
        "request_id", "action_id", "sent_at"
    )
    responses_df = read_log_stream(
        spark, data_dir, "bulk_responses", work_dir
    ).selectExpr(
        "request_id",
        "response_id",
        "if(http_status = 200, ended_at, NULL) AS answered_at",
    )
    requests_df = (
        actions_df.unionByName(responses_df, allowMissingColumns=True)
        .dropDuplicates(["action_id", "response_id"])
        .groupBy("request_id")
        .agg(
            expr("count(action_id) AS actions"),
            expr("count(response_id) AS attempts"),
            expr("min(sent_at) AS sent_at"),
            expr("min(answered_at) AS answered_at"),
        )
        .selectExpr(
            "*",
            f"{micros_between('sent_at', 'answered_at')} AS waited_micros",
            "if(answered_at IS NULL, if(attempts > 0, 'failing', 'silent'), 'answered') AS state",
        )
    )
    return upsert_aggregates(requests_df, ["request_id"], f"{work_dir}/request_status")


def _build_request_filter(items_df: DataFrame) -> Column:
    """Build a pushdown predicate covering the items' request ids, so scans skip unrelated data."""
    request_rows = (
        items_df.select("request_id")
        .distinct()
        .limit(_MAX_IN_LIST_REQUESTS + 1)
        .collect()
    )
    if len(request_rows) <= _MAX_IN_LIST_REQUESTS:
        return col("request_id").isin([request_id for (request_id,) in request_rows])
    return col("request_id").between(
        *items_df.agg(F.min("request_id"), F.max("request_id")).first()
    )
