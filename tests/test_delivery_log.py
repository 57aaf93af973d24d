"""Hand-computed test cases for the jobs that read the bulk action and bulk response logs."""

import json
from pathlib import Path
from unittest import mock

import pytest

from reelsync.cli import main
from reelsync.operators.responses import find_unreadable_responses
from reelsync.plans import delivery
from reelsync.sinks.bulk_endpoint import SearchIndex
from reelsync.sinks.stand_ins import FakeSearchServer
from reelsync.streaming.deliveries import stream_dead_letters
from reelsync.workspace import session_settings
from tests.support.compare import assert_same_rows
from tests.support.data import at


def make_bulk_response(response_id, request_id, **errors_by_doc_id):
    """Build a bulk response row from each document's error type (None means accepted)."""
    items = []
    for doc_id, error in errors_by_doc_id.items():
        outcome = (
            {"status": 400, "error": {"type": error}} if error else {"status": 201}
        )
        items.append({"index": {"_id": doc_id, **outcome}})
    return response_id, request_id, 1, at(1), 200, json.dumps({"items": items})


def read_sent_ids(spark, work_dir):
    receipt_dirs = map(str, Path(work_dir).glob("replay/receipts/data-*"))
    return sorted(row.id for row in spark.read.parquet(*receipt_dirs).collect())


def test_parses_response_with_duplicate_json_keys(spark, small):
    *metadata, body = make_bulk_response(1, 7, a=None, b="t")
    body = body.replace('"type": "t"', '"type": "t", "x": 1, "x": 2')
    small.write("bulk_responses", [(*metadata, body), (2, 7, 2, at(1), 200, body[:-1])])
    small.write("bulk_actions", [(1, 7, at(1), "a", "{}"), (2, 7, at(1), "b", "{}")])
    expected = {
        delivery.bulk_item_errors: (1, 1, 7, "b", 400, "t", None),
        delivery.resend_queue: ("b", 2, 7, "{}", "rejected", "t", 2),
        stream_dead_letters: (1, 1, "b", 400, "t", 2, "{}"),
        delivery.replay_dead_letters: (1, 1, "b", 2, "replayed", 201),
    }
    for job, row in expected.items():
        assert_same_rows(job(spark.newSession(), small.path), [row])


def test_edge_case_bodies_are_parsed_or_quarantined(spark, small, work_dir):
    *metadata, body = make_bulk_response(1, 7, a=None, b="t")
    nested = "[" * 1100 + "]" * 1100
    large_body = body.replace(
        '"type": "t"', f'"type": "t", "{"k" * 51_000}": 1, "reason": {nested}'
    )
    invalid_bodies = [f'{{"error": {nested}}}', large_body[:-1], None]
    responses = [
        (*metadata, large_body),
        *((n, 7, n, at(1), 200, text) for n, text in enumerate(invalid_bodies, 2)),
    ]
    small.write("bulk_responses", responses)
    errors_df = delivery.bulk_item_errors(spark, small.path, work_dir)
    assert_same_rows(errors_df, [(1, 1, 7, "b", 400, "t", nested)])
    quarantined_df = spark.read.parquet(f"{work_dir}/set_aside/data-*").select(
        "response_id", "problem"
    )
    assert_same_rows(
        quarantined_df, [(2, "no_items"), (3, "malformed"), (4, "no_body")]
    )


def test_body_exceeding_variant_size_limit_is_quarantined(spark):
    body_expr = """'{"items": ["' || repeat('x', int(id)) || '"]}' AS body"""
    oversized_df = spark.range(2**27, 2**27 + 1, numPartitions=1).selectExpr(body_expr)
    assert find_unreadable_responses(oversized_df).select("problem").collect() == [
        ("too_large",)
    ]


def test_queues_only_unacknowledged_latest_versions(spark, small):
    requests = {1: "abc", 2: "ab", 3: "d"}
    sent_docs = [
        (request_id, doc_id) for request_id, ids in requests.items() for doc_id in ids
    ]
    small.write(
        "bulk_actions",
        [(n, r, at(1), doc_id, "{}") for n, (r, doc_id) in enumerate(sent_docs)],
    )
    first = make_bulk_response(1, 1, a=None, b="old", c="busy")
    second = make_bulk_response(2, 1, c=None)
    small.write(
        "bulk_responses",
        [
            first,
            second,
            make_bulk_response(3, 2, a="x", b=None),
            make_bulk_response(4, 2, a="y"),
        ],
    )
    expected = [
        ("a", 3, 2, "{}", "rejected", "y", 2),
        ("d", 5, 3, "{}", "unanswered", None, 0),
    ]
    assert_same_rows(delivery.resend_queue(spark, small.path), expected)


def test_outages_group_consecutive_failures_across_requests(spark, small):
    attempts = [(1, 200), (2, None), (3, 503), (2, None), (2, 200), (3, 200), (4, 429)]
    responses = [
        (n, request_id, 1, at(n), status, None)
        for n, (request_id, status) in enumerate(attempts, 1)
    ]
    small.write("bulk_responses", responses[::-1] + responses[:3])
    expected = [(2, at(2), at(4), at(5), 3, 2), (7, at(7), at(7), None, 1, 1)]
    assert_same_rows(delivery.outage_spells(spark, small.path), expected)


def test_replay_reports_each_dead_letter_outcome_without_duplicate_sends(
    spark, small, work_dir
):
    bodies = {
        "old": "{}",
        "fine": "{}",
        "odd": '{"budget": 1}',
        "due": '{\n"title": "x"}',
    }
    actions = [(n, 1, at(1), *doc) for n, doc in enumerate(bodies.items())]
    small.write("bulk_actions", [*actions, (9, 2, at(2), "old", "not even JSON")])
    responses = [
        make_bulk_response(1, 1, lost="e", **dict.fromkeys(bodies, "e")),
        make_bulk_response(2, 1, fine=None, due="e"),
    ]
    expected = [
        (1, 0, "lost", None, "no_document", None),
        (1, 1, "old", 0, "superseded", None),
        (1, 2, "fine", 1, "acknowledged", None),
        (1, 3, "odd", 2, "unfit", None),
        (1, 4, "due", 3, "replayed", 201),
        (2, 1, "due", 3, "replayed", 201),
    ]
    small.write("bulk_responses", responses)
    assert_same_rows(
        delivery.replay_dead_letters(spark, small.path, work_dir), expected
    )

    small.write("bulk_responses", [*responses, make_bulk_response(3, 1, due="e")])
    expected.append((3, 0, "due", 3, "replayed", 201))
    assert_same_rows(
        delivery.replay_dead_letters(spark, small.path, work_dir), expected
    )
    assert read_sent_ids(spark, work_dir) == ["due"]


def test_rejected_replay_is_retried_on_next_run(spark, small, work_dir):
    small.write(
        "bulk_actions", [(1, 1, at(1), "long", json.dumps({"title": "x" * 40_000}))]
    )
    small.write("bulk_responses", [make_bulk_response(1, 1, long="e")])
    with mock.patch.object(delivery, "HealthyServer", FakeSearchServer):
        assert (
            delivery.replay_dead_letters(spark, small.path, work_dir).first().status
            == 400
        )
    assert (
        delivery.replay_dead_letters(spark, small.path, work_dir).first().status == 201
    )
    assert read_sent_ids(spark, work_dir) == ["long", "long"]


def test_replay_command_requires_endpoint_url(spark, work_dir):
    with pytest.raises(SystemExit, match="endpoint.url"):
        main(["replay", "--work", work_dir])
    with (
        session_settings(
            spark, {"spark.reelsync.endpoint.url": "http://search.invalid"}
        ),
        mock.patch.object(SearchIndex, "replay_dead_letters") as mock_replay,
    ):
        main(["replay", "--work", work_dir])
    mock_replay.assert_called_once()
