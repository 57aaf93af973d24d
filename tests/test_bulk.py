"""Tests for bulk file export and delivery. All servers are mocked; no connections are opened."""

import json
import shutil
from contextlib import nullcontext
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelsync import retry
from reelsync.cli import main
from reelsync.mapping import MOVIES_MAPPING
from reelsync.plans import loading, stages, sync
from reelsync.plans.documents import canonical_documents
from reelsync.plans.documents_sql import FIRST_LOAD_DOCUMENTS
from reelsync.plans.sync_sql import DOCUMENTS_OF_ALL_CHANGES
from reelsync.retry import Backoff
from reelsync.settings import load_settings
from reelsync.sinks import transports
from reelsync.sinks.bulk_endpoint import (
    BulkSender,
    EndpointSettings,
    NonRetryableRequestError,
    SearchIndex,
)
from reelsync.sinks.bulk_files import BulkExport
from reelsync.sinks.transports import Response
from reelsync.workspace import session_settings
from tests.support.compare import assert_same_rows, collect_by_key, records
from tests.support.small_catalog import TABLES

ACCEPTED_RESPONSE = Response(200, '{"items": [{"index": {"status": 201}}]}')


@dataclass
class ScriptedTransport:
    """A stub transport that returns or raises its queued responses and exceptions in order."""

    answers: list

    def request(self, method, path, payload=None):
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response


@pytest.fixture
def sleeps(monkeypatch):
    delays = []
    monkeypatch.setattr(retry, "time", mock.Mock(sleep=delays.append))
    return delays


def parse(body):
    return json.loads(body, parse_constant=pytest.fail)


def nullify_non_finite_ratings(query):
    """Wrap a query to replace NaN and infinite ratings with null, as JSON cannot represent them."""
    return f"SELECT * REPLACE (if(isfinite(rating), rating, NULL) AS rating) FROM ({query})"


def test_export_round_trips_documents(spark, data):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        pairs = loading.bulk_export(spark, data.path).collect()
    expected = data.sql(nullify_non_finite_ratings(FIRST_LOAD_DOCUMENTS))
    assert_same_rows([parse(pair.body_line) for pair in pairs], expected)
    for pair in pairs:
        body = parse(pair.body_line)
        assert list(body) == MOVIES_MAPPING.names and "\r" not in pair.body_line
        assert json.loads(pair.action_line) == {
            "index": {"_index": "movies", "_id": body["id"]}
        }
        assert (pair.id, pair.index_name) == (body["id"], "movies")
        assert pair.null_fields == sorted(
            field for field in body if body[field] is None
        )


def test_export_overwrites_previous_export(spark, small, work_dir):
    loading.bulk_export(spark, small.path, work_dir)
    small.write("film_work", TABLES["film_work"][:2])
    assert collect_by_key(loading.bulk_export(spark, small.path, work_dir)).keys() == {
        "f1",
        "f2",
    }
    assert (
        sum(file.read_text().count("\n") for file in Path(work_dir).rglob("part-*"))
        == 4
    )


def test_export_from_another_run_is_reported_not_deleted(
    spark, small, tmp_path, caplog, capsys
):
    loading.bulk_export(spark, small.path, f"{tmp_path}/first")
    (copied_dir,) = shutil.copytree(tmp_path / "first", tmp_path / "second").glob(
        "export/data-*"
    )
    loading.bulk_export(spark, small.path, f"{tmp_path}/second")
    assert copied_dir.exists() and str(copied_dir) in caplog.text
    main(["unused", f"{tmp_path}/second/export"])
    assert capsys.readouterr().out == f"{copied_dir}\n"


def test_files_contain_complete_pairs_and_end_with_newline(spark, small, work_dir):
    export = BulkExport(spark, work_dir)
    export.write(
        canonical_documents(spark, small.path).coalesce(1),
        "movies",
        documents_per_file=2,
    )
    texts = [file.read_text() for file in sorted(Path(export.folder()).glob("part-*"))]
    assert [text.count("\n") for text in texts] == [4, 4, 2]
    assert all(text.startswith('{"index":') and text.endswith("}\n") for text in texts)


def test_multi_document_files_respect_max_request_size(spark, sample, work_dir):
    with session_settings(spark, {"spark.reelsync.endpoint.max_bytes": "20000"}):
        manifest = loading.bulk_export_manifest(spark, sample.path, work_dir)
    files = {file.name: file.read_bytes() for file in Path(work_dir).rglob("part-*")}
    sizes = [
        (name, text.count(b"\n") // 2, len(text))
        for name, text in files.items()
        if text
    ]
    assert_same_rows(manifest, [(*size, size[2] <= 20_000) for size in sizes])
    assert {doc_count for _, doc_count, size in sizes if size > 20_000} == {1}
    assert sum(doc_count for _, doc_count, _ in sizes) == len(
        sample.sql(FIRST_LOAD_DOCUMENTS)
    )
    assert sum(min(size, 20_000) for *_, size in sizes) > 0.8 * 20_000 * len(sizes)


def test_serialization_stages_round_trip_documents(spark, odd):
    expected = odd.sql(nullify_non_finite_ratings(FIRST_LOAD_DOCUMENTS))
    bodies = [row.body for row in stages.documents_to_json(spark, odd.path).collect()]
    commands = [
        row.command.split("\n") for row in stages.bulk_ndjson(spark, odd.path).collect()
    ]
    assert_same_rows(map(parse, bodies), expected)
    assert_same_rows([parse(body) for _, body in commands], expected)


def test_request_size_and_connections_are_configurable(spark, odd):
    limits = {
        "spark.reelsync.endpoint.max_documents": "2",
        "spark.reelsync.endpoint.max_connections": "3",
    }
    with session_settings(spark, limits):
        requests = loading.bulk_sink(spark, odd.path).collect()
    sizes = [request.documents for request in requests]
    assert (max(sizes), sum(sizes)) == (2, odd.sql(FIRST_LOAD_DOCUMENTS).num_rows)
    # The fake endpoint drops each connection once.
    assert sum(request.attempts - 1 for request in requests) == 3


def test_creates_missing_index_with_mapping(spark, work_dir):
    transport = mock.Mock(**{"request.side_effect": [Response(200, "{}")]})
    index = SearchIndex(
        spark, work_dir, BulkSender(mock.Mock(connect=lambda _: transport))
    )
    with mock.patch.object(index, "upsert"):
        index.load(mock.sentinel.documents)
    method, path, payload = transport.request.call_args.args
    assert (method, path, json.loads(payload)) == (
        "PUT",
        "movies",
        MOVIES_MAPPING.definition(),
    )


@pytest.mark.parametrize("exists", [True, False])
def test_rejected_index_creation_raises_unless_index_exists(
    spark, work_dir, sleeps, exists
):
    responses = [
        ConnectionError(),
        Response(400, "no"),
        Response(200 if exists else 404, ""),
    ]
    transport = mock.Mock(**{"request.side_effect": responses})
    index = SearchIndex(
        spark, work_dir, BulkSender(mock.Mock(connect=lambda _: transport))
    )
    expectation = nullcontext() if exists else pytest.raises(NonRetryableRequestError)
    with mock.patch.object(index, "upsert"), expectation:
        index.load(mock.sentinel.documents)


@given(st.lists(st.integers(1, 30)))
def test_batching_preserves_commands_and_respects_limits(sizes):
    commands = [(str(number), b"x" * size) for number, size in enumerate(sizes)]
    requests = list(
        BulkSender(EndpointSettings(max_documents=3, max_bytes=20)).requests(commands)
    )
    assert [command for request in requests for command in request] == commands
    for request in requests:
        assert 1 <= len(request) <= 3
        assert len(request) == 1 or sum(len(lines) for _, lines in request) <= 20


def test_backoff_doubles_from_100ms_and_caps_at_10s(sleeps):
    transport = ScriptedTransport(
        [ConnectionError()] * 8 + [Response(503, "busy"), ACCEPTED_RESPONSE]
    )
    (receipt,) = BulkSender(EndpointSettings()).send(
        transport, [("f1", b"{}\n{}\n")], "request"
    )
    assert (receipt["status"], receipt["attempts"]) == (201, 10)
    assert sleeps == pytest.approx([0.1, 0.2, 0.4, 0.8, 1.6, 3.2, 6.4, 10, 10])


def test_retries_are_unlimited_by_default(sleeps):
    transport = ScriptedTransport([ConnectionError()] * 5000 + [ACCEPTED_RESPONSE])
    (receipt,) = BulkSender(EndpointSettings()).send(
        transport, [("f1", b"{}\n{}\n")], "request"
    )
    assert (receipt["status"], receipt["dropped"]) == (201, 5000)


def test_retries_only_throttled_items_and_splits_oversized_requests(sleeps):
    def make_response(*statuses):
        return Response(
            200, json.dumps({"items": [{"index": {"status": s}} for s in statuses]})
        )

    too_large = Response(413, "too large")
    responses = [
        too_large,
        too_large,
        make_response(201, 429),
        make_response(429),
        make_response(201),
    ]
    transport = mock.Mock(**{"request.side_effect": responses})
    commands = [(name, f"{name}\n".encode()) for name in "abc"]
    receipts = BulkSender(EndpointSettings()).send(transport, commands, "request")
    payloads = [
        call.args[2].replace(b"\n", b"") for call in transport.request.call_args_list
    ]
    assert payloads == [b"abc", b"a", b"bc", b"c", b"c"] and sleeps == [0.1, 0.2]
    outcomes = [(r["status"], r["busy_answers"], r["command"]) for r in receipts]
    assert outcomes == [(413, 0, "a"), (201, 0, None), (201, 2, None)]


def test_sync_handles_outages_throttling_and_oversized_documents(spark, data, work_dir):
    receipts = sync.sync_through_outages(spark, data.path, work_dir)
    documents_sql = nullify_non_finite_ratings(DOCUMENTS_OF_ALL_CHANGES)
    expected = data.sql(
        "SELECT id, if(len(actors) > 100, 413, 201) AS status,"
        f" if(status = 201 AND id LIKE '%0', 2, 0) FROM ({documents_sql})"
    )
    assert_same_rows(receipts.select("id", "status", "busy_answers"), expected)
    assert_same_rows(
        [parse(row.body) for row in receipts.collect()], data.sql(documents_sql)
    )
    assert max(row.dropped for row in receipts.collect()) >= 150
    rerun_receipts = sync.sync_through_outages(spark, data.path, work_dir)
    assert rerun_receipts.isEmpty() and rerun_receipts.dtypes == receipts.dtypes


def test_retries_can_be_limited(sleeps):
    sender = BulkSender(EndpointSettings(), Backoff(max_attempts=3))
    with pytest.raises(ConnectionError):
        sender.call(ScriptedTransport([ConnectionError()] * 3), "POST", "_bulk")
    assert len(sleeps) == 2


def test_unauthorized_request_is_not_retried(sleeps):
    with pytest.raises(NonRetryableRequestError, match="401"):
        BulkSender(EndpointSettings()).call(
            ScriptedTransport([Response(401, "")]), "POST", "_bulk"
        )
    assert not sleeps


def test_uses_http_transport_when_url_is_configured(spark):
    # The URL and token are dummy values.
    settings = {
        "spark.reelsync.endpoint.url": "https://search.invalid:9243/team/",
        "spark.reelsync.endpoint.auth_token": "ApiKey made-up",
    }
    https = mock.Mock()
    with session_settings(spark, settings), mock.patch.object(
        transports, "HTTPSConnection", https
    ):
        transport = load_settings(spark, "endpoint", EndpointSettings).connect()
    assert https.call_args.args == ("search.invalid", 9243)

    connection = https.return_value
    connection.getresponse.return_value = mock.Mock(status=200, read=lambda: b"{}")
    assert transport.request("POST", "_bulk", b"lines\n") == Response(200, "{}")
    *request, headers = connection.request.call_args.args
    assert request == ["POST", "/team/_bulk", b"lines\n"]
    assert headers["Authorization"] == "ApiKey made-up"

    connection.getresponse.side_effect = TimeoutError()
    with pytest.raises(ConnectionError):
        transport.request("POST", "_bulk", b"lines\n")
    connection.close.assert_called_once()
