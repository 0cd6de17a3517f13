"""Executor-side ``mapInArrow`` functions that send requests to a record store."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from itertools import count
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext

from hourledger.remote.files import TaskFolder
from hourledger.remote.journal import Lease, open_journal
from hourledger.remote.pacing import RateLimit, RateLimiter
from hourledger.remote.transport import (
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    PageRequest,
    StoreResponse,
    Transport,
    WriteRequest,
)

RESPONSE_SCHEMA = "sent_at timestamp_ntz, latency_ms int, http_status int, reply string"
FETCH_SCHEMA = f"entity string, page_no bigint, page_token string, {RESPONSE_SCHEMA}"

_RESPONSE_FIELDS = [
    ("sent_at", pa.timestamp("us")),
    ("latency_ms", pa.int32()),
    ("http_status", pa.int32()),
    ("reply", pa.string()),
]
_PAGE_FIELDS = [
    ("entity", pa.string()),
    ("page_no", pa.int64()),
    ("page_token", pa.string()),
]


class ViewSegment(NamedTuple):
    """An independently paginated segment of an entity's view."""

    entity: str
    name: str | None
    first_page_no: int
    view: str | None = None


class DispatchContext(NamedTuple):
    """The coordination directories, lease term and start time shared by a job's writers."""

    journal: str
    leases: str
    term: int
    schedules: str
    not_before: float


def send_requests(
    transport: Transport,
    pace: RateLimit,
    dispatch: DispatchContext,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send each row's request and replace ``body`` with its ``tries``, journaled tries first."""
    task_context = TaskContext.get()
    writer = task_context.partitionId()
    attempt = task_context.taskAttemptId()
    lease = Lease(dispatch.leases, dispatch.term, writer, attempt)
    journal = open_journal(dispatch.journal, dispatch.term, writer, attempt)
    limiter = RateLimiter(
        pace, writer, dispatch.not_before, TaskFolder(dispatch.schedules)
    )

    def is_finished(tries: list[dict[str, Any]]) -> bool:
        has_final_result = (
            bool(tries) and tries[-1]["http_status"] != HTTP_TOO_MANY_REQUESTS
        )
        return has_final_result or len(tries) > pace.throttle_retries

    def send_with_retries(batch_no: int, request: WriteRequest) -> list[dict[str, Any]]:
        tries = journal.tries(batch_no, request.idempotency_key)
        while not is_finished(tries):
            limiter.wait(lease.check)
            response = _execute_request(transport.send, request, limiter)
            limiter.pass_on()
            journal.record(batch_no, request.idempotency_key, len(tries), response)
            tries.append(response)
        return tries

    clock_sync = pace.clock.shared(
        f"stage-{task_context.stageId()}", writer, pace.writers
    )
    with closing(transport), closing(journal), clock_sync:
        for batch in batches:
            rows = batch.select(["batch_no", *WriteRequest._fields]).to_pylist()
            tries = [
                send_with_retries(row.pop("batch_no"), WriteRequest(**row))
                for row in rows
            ]
            tries_column = pa.array(tries, pa.list_(pa.struct(_RESPONSE_FIELDS)))
            yield batch.drop_columns(["body"]).append_column("tries", tries_column)


def fetch_stretches(
    transport: Transport,
    stretches: list[ViewSegment],
    pace: RateLimit,
    attempts: int,
    schedules: str,
    reader_numbers: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Paginate the segments assigned to this reader, yielding each fetch as it completes."""
    (reader,) = [
        number for batch in reader_numbers for number in batch["id"].to_pylist()
    ]
    limiter = RateLimiter(pace, reader, schedules=TaskFolder(schedules))
    schema = pa.schema([*_PAGE_FIELDS, *_RESPONSE_FIELDS])
    with closing(transport):
        for segment in stretches[reader :: pace.writers]:
            for fetch in paginate_segment(transport, segment, limiter, attempts):
                yield pa.RecordBatch.from_pylist([fetch], schema)


def paginate_segment(
    transport: Transport, segment: ViewSegment, limiter: RateLimiter, attempts: int
) -> Iterator[dict[str, Any]]:
    """Yield every fetch attempt for one segment.

    Pagination stops early if the attempts are exhausted or a page token repeats. In both cases the
    last page has no valid response and the scan is incomplete.
    """
    token, seen_tokens = None, set()
    for page_no in count(segment.first_page_no):
        page_info = {"entity": segment.entity, "page_no": page_no, "page_token": token}
        if token in seen_tokens:
            detected_at = _to_utc_datetime(limiter.clock.now())
            yield {
                **page_info,
                "sent_at": detected_at,
                "reply": "the page tokens run in a circle",
            }
            return
        seen_tokens.add(token)
        request = PageRequest(segment.entity, segment.name, token, segment.view)
        for _ in limiter.attempts(attempts):
            limiter.wait()
            fetch = _execute_request(transport.fetch, request, limiter)
            yield page_info | fetch
            if page := parse_page_body(fetch):
                break
        if not page or page.get("offset") is None:
            return
        token = str(page["offset"])


def parse_page_body(fetch: dict[str, Any]) -> dict[str, Any] | None:
    """Return the parsed response body, or None if the fetch failed or the body is malformed."""
    try:
        page = json.loads(fetch["reply"] or "")
    except ValueError:
        return None
    has_records = isinstance(page, dict) and isinstance(page.get("records"), list)
    return page if has_records and fetch["http_status"] == HTTP_OK else None


def _execute_request(
    method: Callable[[Any], StoreResponse], request: Any, limiter: RateLimiter
) -> dict[str, Any]:
    started_at = limiter.clock.now()
    try:
        response = method(request)
    except OSError as error:
        response = StoreResponse(None, repr(error))
    latency_ms = (
        None
        if response.status is None
        else round((limiter.clock.now() - started_at) * 1000)
    )
    if response.status == HTTP_TOO_MANY_REQUESTS:
        limiter.slow_down(response.retry_after_ms)
    return {
        "sent_at": _to_utc_datetime(started_at),
        "latency_ms": latency_ms,
        "http_status": response.status,
        "reply": response.body,
    }


def _to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC).replace(tzinfo=None)
