"""A transport for record stores with a JSON API over HTTPS."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from hourledger.remote.transport import (
    PageRequest,
    StoreResponse,
    Transport,
    WriteRequest,
)

_HTTP_METHODS = {"update": "PATCH", "create": "POST"}


@dataclass(frozen=True)
class WebTransport(Transport):
    """Lists with GET, updates with PATCH and creates with POST, at ``base_url/<table>``.

    ``tables`` maps each entity to its table name in the store. ``view`` is the default for requests
    that do not specify one. ``filters`` optionally maps an entity to query strings that split its
    view into disjoint segments.
    """

    base_url: str
    tables: Mapping[str, str]
    token: str = field(repr=False)
    view: str | None = None
    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)
    timeout_seconds: float = 30
    open_url: Callable = field(default=urlopen, repr=False)

    def send(self, request: WriteRequest) -> StoreResponse:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": request.idempotency_key,
        }
        url = self._url(request.entity)
        method = _HTTP_METHODS[request.action]
        return self._exchange(
            Request(url, request.body.encode(), headers, method=method)
        )

    def fetch(self, request: PageRequest) -> StoreResponse:
        params = {"view": request.view or self.view, "offset": request.token}
        query = urlencode(
            {name: value for name, value in params.items() if value is not None}
        )
        query = "&".join(filter(None, [query, request.stretch]))
        return self._exchange(Request(f"{self._url(request.entity)}?{query}"))

    def stretches(self, entity: str) -> Sequence[str]:
        return self.filters.get(entity) or []

    def _url(self, entity: str) -> str:
        return f"{self.base_url.rstrip('/')}/{quote(self.tables[entity], safe='')}"

    def _exchange(self, request: Request) -> StoreResponse:
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return StoreResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            body = error.read().decode(errors="replace")
            return StoreResponse(
                error.code,
                body,
                _parse_retry_after_ms(error.headers.get("Retry-After", "")),
            )
        except HTTPException as error:
            raise ConnectionError(repr(error)) from error


def _parse_retry_after_ms(retry_after: str) -> float | None:
    """Convert a Retry-After header (whole seconds or a date) to milliseconds; None if invalid."""
    if retry_after.strip().isdecimal():
        return 1000.0 * int(retry_after)
    try:
        retry_at = parsedate_to_datetime(retry_after)
    except ValueError:
        return None
    delay = retry_at.replace(tzinfo=retry_at.tzinfo or UTC) - datetime.now(UTC)
    return 1000 * max(delay.total_seconds(), 0)
