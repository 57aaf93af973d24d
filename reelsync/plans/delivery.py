"""Jobs that read the delivery log: rejected items, documents to resend, and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelsync.definition import load_configured_mapping
from reelsync.operators import responses
from reelsync.operators.skew import skew_join
from reelsync.sinks.bulk_endpoint import send_commands
from reelsync.sinks.bulk_files import build_index_commands_from_json
from reelsync.sinks.journal import Journal
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sinks.stand_ins import HealthyServer
from reelsync.sinks.targets import configured_sender
from reelsync.sources.tables import read_table
from reelsync.workspace import ScratchSpace, run_concurrently, resolve_work_folder

_DEAD_LETTER_SCHEMA = (
    "response_id bigint, item_no int, request_id bigint, doc_id string, status int, "
    "error_type string, reason string, action_id bigint, body string, "
    "outcome string, replay_status int, settled boolean"
)


def bulk_item_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write failed items to a dead-letter table and quarantine unreadable responses."""
    work_dir = resolve_work_folder(spark, work_dir)
    response_log = read_table(spark, data_dir, "bulk_responses")
    failed = responses.failed_items(response_log)
    unreadable = responses.find_unreadable_responses(response_log)
    error_table = KeyedTable(
        spark, f"{work_dir}/item_errors", failed.schema, ["response_id", "item_no"]
    )
    quarantine_table = KeyedTable(
        spark, f"{work_dir}/set_aside", unreadable.schema, ["response_id"]
    )
    run_concurrently(
        spark,
        lambda: error_table.load(failed),
        lambda: quarantine_table.load(unreadable),
    )
    return error_table.read()


def unreadable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses with no parseable item results, with the problem type and body size."""
    unreadable = responses.find_unreadable_responses(
        read_table(spark, data_dir, "bulk_responses")
    )
    size_expr = "bigint(octet_length(body)) AS body_bytes"
    return unreadable.selectExpr(
        "response_id", "request_id", "http_status", "problem", size_expr
    )


def resend_queue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the queue of documents whose latest version the server never acknowledged."""
    actions = read_table(spark, data_dir, "bulk_actions")
    queue = responses.find_unacknowledged_documents(
        actions, read_table(spark, data_dir, "bulk_responses")
    )
    path = f"{resolve_work_folder(spark, work_dir)}/resend_queue"
    return KeyedTable(spark, path, queue.schema, ["doc_id"]).load(queue)


def replay_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resend rejected documents that are still eligible, and update their dead-letter records.

    A record is marked ``settled`` once its document is superseded or acknowledged. The rest keep
    their errors and are re-evaluated on the next run. Acknowledged actions are never resent.
    """
    folder = f"{resolve_work_folder(spark, work_dir)}/replay"
    actions = read_table(spark, data_dir, "bulk_actions")
    response_log = read_table(spark, data_dir, "bulk_responses")
    dead_letters = KeyedTable(
        spark, f"{folder}/dead_letters", _DEAD_LETTER_SCHEMA, ["response_id", "item_no"]
    )
    with ScratchSpace(spark) as scratch:
        new_failures = responses.failed_items(response_log).join(
            dead_letters.read(), dead_letters.key, "left_anti"
        )
        new_records = responses.with_sent_documents(
            scratch.materialize(new_failures), actions
        )
        default_cols = (
            "string(NULL) AS outcome",
            "int(NULL) AS replay_status",
            "false AS settled",
        )
        dead_letters.upsert(new_records.selectExpr("*", *default_cols))

        stored = dead_letters.read()
        unsettled = stored.where("NOT settled").select(*new_records.columns)
        classified = scratch.materialize(
            responses.with_replay_outcomes(unsettled, actions, response_log)
        )
        replay_results = scratch.materialize(
            _replay_actions(classified, stored.where("settled"), folder)
        )
        is_settled = "outcome IN ('superseded', 'acknowledged') OR settled IS TRUE"
        updates = skew_join(
            classified, replay_results, ["action_id", "outcome"], "left"
        )
        dead_letters.upsert(updates.withColumn("settled", expr(is_settled)))
    return dead_letters.read().selectExpr(
        *dead_letters.key, "doc_id", "action_id", "outcome", "replay_status AS status"
    )


def outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search server's outage periods and the number of failed attempts in each."""
    return responses.find_outages(read_table(spark, data_dir, "bulk_responses"))


def _replay_actions(
    classified: DataFrame, settled: DataFrame, folder: str
) -> DataFrame:
    """Send each pending action once and return the results, including those of earlier replays."""
    spark = classified.sparkSession
    result_cols = ("action_id", "outcome", "replay_status", "settled")
    previous_results = (
        settled.where("outcome = 'replayed'").select(*result_cols).distinct()
    )
    pending = classified.where("outcome = 'replayed'").dropDuplicates(["action_id"])
    pending = pending.join(
        previous_results, "action_id", "left_anti"
    ).withColumnRenamed("doc_id", "id")
    # Raw line breaks in well-formed JSON can only be whitespace, so they are safe to replace.
    bodies = pending.selectExpr("id", "translate(body, '\\r\\n', '  ') AS body")
    receipts = send_commands(
        build_index_commands_from_json(bodies, load_configured_mapping(spark).index),
        configured_sender(spark, HealthyServer),
        Journal(spark, f"{folder}/receipts"),
    )
    results = receipts.selectExpr(
        "id", "status AS replay_status", "error IS NULL AS settled"
    )
    return pending.join(results, "id").select(*result_cols).union(previous_results)
