"""Send documents to a search server's bulk endpoint directly from the executors.

Delivery is at-least-once: a retried task resends its documents, which is safe because indexing
by id is idempotent.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from reelsync.mapping import MOVIES_MAPPING, IndexMapping
from reelsync.retry import Backoff
from reelsync.sinks.bulk_files import (
    MAX_REQUEST_BYTES,
    build_delete_commands,
    build_index_commands,
    batch_commands,
)
from reelsync.sinks.journal import Journal
from reelsync.sinks.keyed_table import KeyedTable
from reelsync.sinks.stand_ins import FakeSearchServer
from reelsync.sinks.transports import HttpTransport, Response, Transport
from reelsync.workspace import store

# HTTP statuses that indicate throttling or a transient server or gateway failure.
_RETRYABLE_STATUSES = (429, 502, 503, 504)
_HTTP_PAYLOAD_TOO_LARGE = 413

_RECEIPT_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.string(),
        "status": pa.int32(),
        "request_key": pa.string(),
        "attempts": pa.int32(),
        "busy_answers": pa.int32(),
        "dropped": pa.int32(),
        "error": pa.string(),
        "command": pa.string(),
    }
)
RECEIPT_SCHEMA = from_arrow_schema(_RECEIPT_ARROW_SCHEMA)
_DEAD_LETTER_SCHEMA = "id string, status int, error string, command string"

Command = tuple[str, bytes]


class NonRetryableRequestError(RuntimeError):
    """Raised when the server returns an error that retrying would not resolve."""


@dataclass(frozen=True)
class EndpointSettings:
    """Settings under ``spark.reelsync.endpoint.*``. Without a ``url``, a fake server is used.

    Each running task opens one connection. Set ``max_connections`` to cap the total.
    """

    url: str | None = None
    auth_token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60.0
    max_documents: int = 200
    max_bytes: int = MAX_REQUEST_BYTES
    max_connections: int = 0

    def connect(
        self, fake_transport_cls: type[Transport] = FakeSearchServer
    ) -> Transport:
        if not self.url:
            return fake_transport_cls()
        return HttpTransport(self.url, self.auth_token, self.timeout_seconds)


@dataclass
class _DeliveryState:
    """An in-flight command with its latest status, error and retry counters."""

    id: str
    lines: bytes
    status: int | None = None
    error: object = None
    tally: Counter = field(default_factory=Counter)


@dataclass(frozen=True)
class BulkSender:
    """Sends a partition's commands in size-limited bulk requests over a single connection.

    Receipts include the command only if it was rejected, unless ``keep_commands`` is set.
    """

    settings: EndpointSettings
    backoff: Backoff = Backoff()
    stand_in: type[Transport] = FakeSearchServer
    keep_commands: bool = False

    def connect(self) -> closing[Transport]:
        return closing(self.settings.connect(self.stand_in))

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        commands = (
            (row["id"], f"{row['command']}\n".encode())
            for batch in batches
            for row in batch.to_pylist()
        )
        with self.connect() as transport:
            for request_index, request in enumerate(self.requests(commands)):
                receipts = self.send(
                    transport, request, f"{partition_id}-{request_index}"
                )
                yield pa.RecordBatch.from_pylist(receipts, _RECEIPT_ARROW_SCHEMA)

    def requests(self, commands: Iterable[Command]) -> Iterator[list[Command]]:
        """Batch commands by count and byte size. An oversized command gets its own request."""
        limits = self.settings.max_documents, self.settings.max_bytes
        return batch_commands(commands, lambda command: len(command[1]), *limits)

    def send(
        self, transport: Transport, request: list[Command], request_key: str
    ) -> list[dict]:
        """Send the commands, resending any with a retryable status, and return their receipts."""
        deliveries = pending = [_DeliveryState(*command) for command in request]
        for _ in self.backoff.attempts():
            self._post(transport, pending)
            pending = [
                delivery
                for delivery in pending
                if delivery.status in _RETRYABLE_STATUSES
            ]
            if not pending:
                return [self._receipt(delivery, request_key) for delivery in deliveries]
        raise ConnectionError(
            f"The server stayed too busy for {len(pending)} documents"
        )

    def call(
        self,
        transport: Transport,
        method: str,
        path: str,
        payload: bytes | None = None,
        expected: tuple[int, ...] = (HTTPStatus.OK,),
    ) -> tuple[Response, Counter]:
        """Send a request, retrying and counting connection errors and retryable statuses."""
        retry_counts = Counter()

        def send_request() -> Response:
            response = transport.request(method, path, payload)
            if response.status in _RETRYABLE_STATUSES:
                retry_counts["busy_answers"] += 1
                raise ConnectionError(f"The server is busy (status {response.status})")
            if response.status not in expected:
                raise NonRetryableRequestError(
                    f"{method} {path} gave {response.status}: {response.body}"
                )
            return response

        response, attempts = self.backoff.call(
            send_request, lambda e: isinstance(e, ConnectionError)
        )
        retry_counts.update(
            attempts=attempts, dropped=attempts - 1 - retry_counts["busy_answers"]
        )
        return response, retry_counts

    def _post(self, transport: Transport, deliveries: list[_DeliveryState]) -> None:
        """POST the commands and record each result. On HTTP 413, split the batch in half and recurse."""
        payload = b"".join(delivery.lines for delivery in deliveries)
        expected = (HTTPStatus.OK, _HTTP_PAYLOAD_TOO_LARGE)
        response, retry_counts = self.call(
            transport, "POST", "_bulk", payload, expected
        )
        for delivery in deliveries:
            delivery.tally.update(retry_counts)
        if response.status != _HTTP_PAYLOAD_TOO_LARGE:
            for delivery, item in zip(
                deliveries, json.loads(response.body)["items"], strict=True
            ):
                (result,) = item.values()
                delivery.status, delivery.error = result["status"], result.get("error")
                delivery.tally["busy_answers"] += delivery.status in _RETRYABLE_STATUSES
        elif midpoint := len(deliveries) // 2:
            self._post(transport, deliveries[:midpoint])
            self._post(transport, deliveries[midpoint:])
        else:
            deliveries[0].status = _HTTP_PAYLOAD_TOO_LARGE
            deliveries[0].error = {"type": "request_too_large", "reason": response.body}

    def _receipt(self, delivery: _DeliveryState, request_key: str) -> dict:
        is_rejected = delivery.error is not None
        return {
            "id": delivery.id,
            "status": delivery.status,
            "request_key": request_key,
            **{
                name: delivery.tally[name]
                for name in ("attempts", "busy_answers", "dropped")
            },
            "error": json.dumps(delivery.error) if is_rejected else None,
            "command": (
                delivery.lines.decode()[:-1]
                if is_rejected or self.keep_commands
                else None
            ),
        }


def send_commands(
    commands: DataFrame, sender: BulkSender, receipt_journal: Journal
) -> DataFrame:
    """Send ``(id, command)`` rows and return one receipt each, persisted in ``receipt_journal``."""
    if max_connections := sender.settings.max_connections:
        commands = commands.repartition(max_connections, "id")
    # Writing the receipts is the only action that sends requests; later actions read stored data.
    with receipt_journal.publishing() as folder:
        return store(commands.mapInArrow(sender, RECEIPT_SCHEMA), folder)


class SearchIndex:
    """Sync target backed by an index on a search server.

    ``path`` stores client-side state: a receipt for every document sent, dead letters for
    documents whose latest version was rejected, and a load completion marker.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sender: BulkSender,
        mapping: IndexMapping = MOVIES_MAPPING,
    ):
        self.dead_letters = KeyedTable(
            spark, f"{path}/dead_letters", _DEAD_LETTER_SCHEMA, ["id"]
        )
        self._journal = Journal(spark, f"{path}/deliveries")
        self._receipts = Journal(spark, f"{path}/receipts")
        self._sender = sender
        self._mapping = mapping

    def is_loaded(self) -> bool:
        """Return whether a full load has completed and the index still exists."""
        record = self._journal.current()
        return bool(record and record["loaded"]) and self._exists()

    def load(self, documents: DataFrame) -> DataFrame:
        """Create the index if it is missing, send all documents and return their receipts."""
        self._journal.publish({"loaded": False})
        self._create()
        receipts = self.upsert(documents)
        self._journal.publish({"loaded": True})
        return receipts

    def upsert(
        self, documents: DataFrame, deleted: DataFrame | None = None
    ) -> DataFrame:
        """Index ``documents``, delete the ids in ``deleted`` and return the receipts."""
        commands = build_index_commands(
            documents.select(*self._mapping.names), self._mapping.index
        )
        if deleted is not None:
            commands = commands.unionByName(
                build_delete_commands(deleted, self._mapping.index)
            )
        return self._deliver(commands)

    def replay_dead_letters(self) -> DataFrame:
        """Resend rejected commands and remove those that succeed from the dead-letter table."""
        return self._deliver(self.dead_letters.read().select("id", "command"))

    def _deliver(self, commands: DataFrame) -> DataFrame:
        receipts = send_commands(commands, self._sender, self._receipts)
        rejected_df = receipts.where("error IS NOT NULL").select(
            *self.dead_letters.schema.names
        )
        recovered_df = self.dead_letters.read(
            receipts.where("error IS NULL").select("id")
        )
        self.dead_letters.upsert(rejected_df, deleted=recovered_df)
        return receipts

    def _create(self) -> None:
        # Checking for the index up front is not enough: a PUT whose response was lost may have
        # created it before the retry.
        definition = json.dumps(self._mapping.definition()).encode()
        response = self._administer(
            "PUT", definition, (HTTPStatus.OK, HTTPStatus.BAD_REQUEST)
        )
        if response.status != HTTPStatus.OK and not self._exists():
            raise NonRetryableRequestError(
                f"The server refused the index definition: {response.body}"
            )

    def _exists(self) -> bool:
        expected = (HTTPStatus.OK, HTTPStatus.NOT_FOUND)
        return self._administer("HEAD", expected=expected).status == HTTPStatus.OK

    def _administer(
        self,
        method: str,
        payload: bytes | None = None,
        expected: tuple[int, ...] = (HTTPStatus.OK,),
    ) -> Response:
        path = quote(self._mapping.index, safe="")
        with self._sender.connect() as transport:
            return self._sender.call(transport, method, path, payload, expected)[0]


def build_request_log(receipts: DataFrame) -> DataFrame:
    """Aggregate receipts into document, rejection and attempt counts per request."""
    return receipts.groupBy("request_key").agg(
        expr("count(*) AS documents"),
        expr("count(error) AS rejected"),
        expr("max(attempts) AS attempts"),
    )
