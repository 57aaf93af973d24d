"""Parse a search server's bulk responses to find failed items, documents to retry and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelsync.functions import json_values as json
from reelsync.functions.sql import let
from reelsync.operators.ordering import (
    OrderedRows,
    RunningAggregate,
    get_latest_records,
)
from reelsync.operators.skew import skew_join
from reelsync.operators.validation import with_verdicts

_ITEMS_EXPR = json.as_array("read.members['items']")


def parse_response_items(responses: DataFrame) -> DataFrame:
    """Return one row per response item, with a 0-based ``item_no``.

    A body produces no rows if it exceeds 128 MiB or is not a complete JSON object with an
    ``items`` array. :func:`find_unreadable_responses` reports both cases.
    """

    def extract_field(path: str, data_type: str) -> str:
        value_expr = f"try_variant_get(item, '$.index.{path}', '{data_type}')"
        return (
            json.restore_text(value_expr, "stand_ins")
            if data_type == "string"
            else value_expr
        )

    json.allow_duplicate_keys(responses)
    payload_expr = f"array(struct({_ITEMS_EXPR} AS items, read.stand_ins AS stand_ins))"
    parsed = responses.selectExpr(
        "*", f"inline({let('read', json.parse_object('body'), payload_expr)})"
    )
    return parsed.selectExpr("*", "posexplode(items) AS (item_no, item)").selectExpr(
        "response_id",
        "item_no",
        "request_id",
        f"{extract_field('_id', 'string')} AS doc_id",
        f"{extract_field('status', 'int')} AS status",
        f"{extract_field('error.type', 'string')} AS error_type",
        f"{extract_field('error.reason', 'string')} AS reason",
        f"NOT {json.is_absent(extract_field('error', 'variant'))} AS failed",
    )


def find_unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct responses that :func:`parse_response_items` cannot parse.

    ``problem`` is one of ``no_body``, ``too_large``, ``malformed`` (not a single JSON object) or
    ``no_items``.
    """
    json.allow_duplicate_keys(responses)
    problem_expr = (
        "CASE WHEN body IS NULL THEN 'no_body' WHEN read.is_too_large THEN 'too_large'"
        f" WHEN read.members IS NULL THEN 'malformed' WHEN {_ITEMS_EXPR} IS NULL THEN 'no_items' END"
    )
    problem_array_expr = (
        f"array_compact(array({let('read', json.parse_object('body'), problem_expr)}))"
    )
    return responses.selectExpr(
        "*", f"explode({problem_array_expr}) AS problem"
    ).distinct()


def failed_items(responses: DataFrame) -> DataFrame:
    """Return the items that have an error, deduplicated within each response."""
    return parse_response_items(responses).where("failed").drop("failed").distinct()


def with_sent_documents(items: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the ``action_id`` and ``body`` last sent for each item's document in its request."""
    join_keys = ["request_id", "doc_id"]
    item_keys = items.select(*join_keys).distinct()
    matched_actions = skew_join(
        actions.select(*join_keys, "action_id", "body"),
        item_keys,
        join_keys,
        "left_semi",
    )
    return skew_join(
        items,
        get_latest_records(matched_actions, join_keys, "action_id"),
        join_keys,
        "left",
    )


def find_unacknowledged_documents(
    actions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the documents whose latest version is unacknowledged, with the body to resend."""
    items = parse_response_items(responses)
    ack_status = items.groupBy("request_id", "doc_id").agg(
        expr("bool_or(NOT failed) AS acknowledged"),
        expr("max_by(error_type, struct(response_id, item_no)) AS error_type"),
    )
    attempt_counts = responses.groupBy("request_id").agg(
        expr("count(DISTINCT response_id) AS attempts")
    )
    pending = (
        get_latest_records(actions, ["doc_id"], "action_id")
        .join(ack_status, ["request_id", "doc_id"], "left")
        .where("acknowledged IS NOT TRUE")
    )
    return skew_join(
        pending, attempt_counts, "request_id", "left", keys_from=actions
    ).selectExpr(
        "doc_id",
        "action_id",
        "request_id",
        "body",
        "if(acknowledged IS NULL, 'unanswered', 'rejected') AS state",
        "error_type",
        "coalesce(attempts, 0) AS attempts",
    )


def with_replay_outcomes(
    dead_letters: DataFrame, actions: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add a replay ``outcome`` to each dead letter, using the first of these that applies:

    ``no_document`` (no matching action), ``superseded`` (by a later action), ``acknowledged`` (in
    another response), ``unfit`` (fails mapping validation), and otherwise ``replayed``.
    """
    latest_actions = actions.groupBy("doc_id").agg(
        expr("max(action_id) AS newest_action")
    )
    successful_items = parse_response_items(responses).where("NOT failed")
    accepted = successful_items.selectExpr(
        "request_id", "doc_id", "true AS was_accepted"
    ).distinct()
    enriched = skew_join(
        with_verdicts(dead_letters),
        latest_actions,
        "doc_id",
        "left",
        keys_from=dead_letters,
    )
    enriched = skew_join(
        enriched, accepted, ["request_id", "doc_id"], "left", keys_from=dead_letters
    )
    return enriched.selectExpr(
        *dead_letters.columns,
        "CASE WHEN action_id IS NULL THEN 'no_document' WHEN action_id < newest_action"
        " THEN 'superseded' WHEN was_accepted THEN 'acknowledged' WHEN verdict != 'ok'"
        " THEN 'unfit' ELSE 'replayed' END AS outcome",
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failures, ordering all requests' attempts by end time."""
    attempts = responses.selectExpr(
        "response_id", "request_id", "ended_at", "http_status <=> 200 AS succeeded"
    ).distinct()
    # Gaps and islands: a run of failures and the success that ends it share a count of prior successes.
    with_run_id = OrderedRows.of(
        attempts, [], ["ended_at", "response_id"]
    ).with_running(run=RunningAggregate("sum", "int(succeeded)"))
    run_stats = with_run_id.rows.groupBy("run").agg(
        expr("min(if(succeeded, NULL, struct(ended_at, response_id))) AS onset"),
        expr("max(if(succeeded, NULL, ended_at)) AS last_failed_at"),
        expr("max(if(succeeded, ended_at, NULL)) AS recovered_at"),
        expr("count_if(NOT succeeded) AS attempts"),
        expr("count(DISTINCT if(succeeded, NULL, request_id)) AS requests"),
    )
    return run_stats.where("attempts > 0").selectExpr(
        "onset.response_id AS first_response_id",
        "onset.ended_at AS started_at",
        "last_failed_at",
        "recovered_at",
        "attempts",
        "requests",
    )
