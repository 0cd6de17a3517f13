"""The interface between the jobs and a record store."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

HTTP_OK = 200
HTTP_UNPROCESSABLE_ENTITY = 422
HTTP_TOO_MANY_REQUESTS = 429


class WriteRequest(NamedTuple):
    """One batch of updates or creates. Retries reuse the same ``idempotency_key``."""

    entity: str
    action: str
    body: str
    idempotency_key: str


class PageRequest(NamedTuple):
    """A request for one page of a view segment (``stretch``). The first page has no ``token``.

    If ``view`` is not set, the transport uses its configured default.
    """

    entity: str
    stretch: str | None
    token: str | None
    view: str | None = None


class StoreResponse(NamedTuple):
    """The store's response. ``status`` is None if no response was received.

    A throttled response may include ``retry_after_ms``, the delay before the next request.
    """

    status: int | None
    body: str | None
    retry_after_ms: float | None = None


class Transport:
    """Sends requests to a store. Each task gets its own pickled copy.

    An ``OSError`` from ``send`` or ``fetch`` counts as a request with no response. Any other
    exception is treated as a bug and fails the job.
    """

    def send(self, request: WriteRequest) -> StoreResponse:
        """Write a batch. A success body is ``{"records": [{"id": ...}, ...]}`` in request order."""
        raise NotImplementedError

    def fetch(self, request: PageRequest) -> StoreResponse:
        """Read a page. A success body is ``{"records": [...], "offset": <next page token>}``."""
        raise NotImplementedError

    def stretches(self, entity: str) -> Sequence[str]:
        """Return the disjoint segments of the entity's view in scan order; empty if not split."""
        return []

    def close(self) -> None:
        """Release any resources opened by this task's copy."""
