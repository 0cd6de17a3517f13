"""Record store test doubles for fault injection. All responses are synthetic."""

import json
import sys
import time
import uuid
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from hourledger.remote.rehearsal import AlwaysSucceedTransport, RecordingTransport
from hourledger.remote.transport import StoreResponse, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def page(*records, offset=None) -> str:
    body = {
        "records": [
            {"id": record_id, "fields": fields} for record_id, fields in records
        ]
    }
    return json.dumps(body | ({"offset": offset} if offset else {}))


def read_recorded_requests(folder: Path) -> list[dict]:
    """Read the requests saved by a ``RecordingTransport``, parsing each body into ``records``."""
    lines = [
        line for path in folder.glob("*.json") for line in path.read_text().splitlines()
    ]
    return [request | json.loads(request["body"]) for request in map(json.loads, lines)]


class ScriptedPageStore(AlwaysSucceedTransport):
    """Returns scripted responses in order per ``(entity, stretch, token)``, repeating the last."""

    def __init__(self, script: dict[tuple, list[StoreResponse]]):
        self.script = script

    def stretches(self, entity):
        return sorted(
            {
                name
                for entity_name, name, _ in self.script
                if entity_name == entity and name
            }
        )

    def fetch(self, request):
        responses = self.script.get(request[:3], [StoreResponse(200, page())])
        return responses.pop(0) if len(responses) > 1 else responses[0]


class FailOnMarkerStore(AlwaysSucceedTransport):
    """Fails requests whose body contains ``marker`` with ``status``, or a timeout if it is None."""

    def __init__(self, marker: str, status: int | None):
        self.marker = marker
        self.status = status

    def send(self, request):
        if self.marker not in request.body:
            return super().send(request)
        if self.status is None:
            raise TimeoutError("no reply in time")
        return StoreResponse(self.status, "not like this")


class CrashOnceTransport(RecordingTransport):
    """Fails the first attempt of each task after sending one request."""

    def send(self, request):
        response = super().send(request)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")
        return response


class ThrottlingStore(AlwaysSucceedTransport):
    """Throttles the first two requests of each task."""

    calls = 0

    def send(self, request):
        self.calls += 1
        return (
            StoreResponse(429, "slow down")
            if self.calls <= 2
            else super().send(request)
        )


class LoggingTransport(Transport):
    """Logs each request and its timestamp to a local directory, then delegates to ``inner``."""

    def __init__(self, inner: Transport, folder: Path):
        folder.mkdir(exist_ok=True)
        self.inner = inner
        self.folder = folder

    def send(self, request):
        return self.inner.send(self._noted(request))

    def fetch(self, request):
        return self.inner.fetch(self._noted(request))

    def stretches(self, entity):
        return self.inner.stretches(entity)

    def requests(self) -> list[dict]:
        logged_requests = [
            json.loads(path.read_text()) for path in self.folder.glob("*.json")
        ]
        return sorted(logged_requests, key=lambda request: request["at"])

    def _noted(self, request):
        temp_path = self.folder / uuid.uuid4().hex
        temp_path.write_text(json.dumps(request._asdict() | {"at": time.time()}))
        temp_path.rename(temp_path.with_suffix(".json"))
        return request


class CrashOnMarkerStore(AlwaysSucceedTransport):
    """Raises on requests containing ``marker`` during the first ``attempts`` task attempts."""

    def __init__(self, marker: str, attempts: int = 99, latency_seconds: float = 0):
        self.marker = marker
        self.attempts = attempts
        self.latency_seconds = latency_seconds

    def send(self, request):
        time.sleep(self.latency_seconds)
        if (
            self.marker in request.body
            and TaskContext.get().attemptNumber() < self.attempts
        ):
            raise RuntimeError("the executor is gone")
        return super().send(request)


class RetryAfterStore(AlwaysSucceedTransport):
    """Throttles the first request containing ``marker`` with a retry-after delay."""

    def __init__(self, marker: str, retry_after_ms: int):
        self.marker = marker
        self.replies = [StoreResponse(429, "slow down", retry_after_ms)]

    def send(self, request):
        if self.marker in request.body and self.replies:
            return self.replies.pop()
        return super().send(request)
