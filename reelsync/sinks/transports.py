"""Connections to a search server."""

from __future__ import annotations

from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit


class Response(NamedTuple):
    status: int
    body: str


class Transport(Protocol):
    """A single connection, used by one task at a time."""

    def request(self, method: str, path: str, payload: bytes | None = None) -> Response:
        """Send a request. Raises ConnectionError if no complete response is received."""

    def close(self) -> None:
        """Release the connection."""


class HttpTransport:
    """A keep-alive HTTP connection that reconnects after a failure."""

    def __init__(self, url: str, auth_token: str | None, timeout_seconds: float):
        parsed_url = urlsplit(url)
        if parsed_url.scheme not in ("http", "https"):
            raise ValueError("The endpoint's url must start with http:// or https://")
        connection_type = (
            HTTPSConnection if parsed_url.scheme == "https" else HTTPConnection
        )
        self._connection = connection_type(
            parsed_url.hostname, parsed_url.port, timeout=timeout_seconds
        )
        self._prefix = parsed_url.path.rstrip("/")
        self._headers = {"Content-Type": "application/json"}
        if auth_token:
            self._headers["Authorization"] = auth_token

    def request(self, method: str, path: str, payload: bytes | None = None) -> Response:
        try:
            self._connection.request(
                method, f"{self._prefix}/{path}", payload, self._headers
            )
            response = self._connection.getresponse()
            return Response(response.status, response.read().decode(errors="replace"))
        except (OSError, HTTPException) as error:
            self.close()
            raise ConnectionError(f"{method} {path} got no answer: {error}") from error

    def close(self) -> None:
        self._connection.close()
