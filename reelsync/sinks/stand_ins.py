"""Fake transports that simulate a search server without storing documents, for dry runs."""

from __future__ import annotations

import json
from collections import Counter
from http import HTTPStatus

from reelsync.sinks.transports import Response

# The longest value, in UTF-8 bytes, that a search server indexes as a keyword.
MAX_KEYWORD_BYTES = 32_766


class HealthyServer:
    """Accepts every document. Subclasses inject the failures that a job must tolerate."""

    lost_connections = 0

    def __init__(self) -> None:
        self._losses_left = self.lost_connections

    def request(self, method: str, path: str, payload: bytes | None = None) -> Response:
        if path != "_bulk":
            return Response(HTTPStatus.OK, "{}")
        if self._losses_left:
            self._losses_left -= 1
            raise ConnectionError("The stand-in dropped the connection")
        if not payload.endswith(b"\n"):
            return Response(
                HTTPStatus.BAD_REQUEST, "A bulk request must end in a newline"
            )
        lines = (json.loads(line, parse_int=float) for line in payload.splitlines())
        commands = [
            (operation, metadata, next(lines) if operation == "index" else {})
            for action in lines
            for operation, metadata in action.items()
        ]
        if any(self.is_too_large(document) for _, _, document in commands):
            return Response(
                HTTPStatus.REQUEST_ENTITY_TOO_LARGE, "The request is too large"
            )
        items = []
        for operation, metadata, document in commands:
            is_delete = operation == "delete"
            result = (
                {"status": 200}
                if is_delete
                else self.verdict(metadata["_id"], document)
            )
            items.append({operation: metadata | result})
        has_errors = any(
            "error" in outcome for item in items for outcome in item.values()
        )
        return Response(
            HTTPStatus.OK, json.dumps({"errors": has_errors, "items": items})
        )

    def close(self) -> None:
        """Do nothing, as there is no connection to release."""

    def is_too_large(self, document: dict) -> bool:
        return False

    def verdict(self, doc_id: str, document: dict) -> dict:
        return {"status": 201, "result": "created"}


class FakeSearchServer(HealthyServer):
    """Drops each connection once, and rejects titles too long to be indexed as keywords."""

    lost_connections = 1

    def verdict(self, doc_id: str, document: dict) -> dict:
        if len((document.get("title") or "").encode()) <= MAX_KEYWORD_BYTES:
            return super().verdict(doc_id, document)
        reason = f"title.raw is longer than {MAX_KEYWORD_BYTES} bytes"
        return {
            "status": 400,
            "error": {"type": "illegal_argument_exception", "reason": reason},
        }


class FlakySearchServer(HealthyServer):
    """Starts with a long outage, rejects requests with large actor lists, and throttles some ids."""

    lost_connections = 150

    def __init__(self) -> None:
        super().__init__()
        self._busy_answers = Counter()

    def is_too_large(self, document: dict) -> bool:
        return len(document.get("actors") or ()) > 100

    def verdict(self, doc_id: str, document: dict) -> dict:
        if not doc_id.endswith("0") or self._busy_answers[doc_id] == 2:
            return super().verdict(doc_id, document)
        self._busy_answers[doc_id] += 1
        return {
            "status": 429,
            "error": {"type": "rejected_execution", "reason": "Queue is full"},
        }
