"""Transports for dry runs that do not write to a real store."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from hourledger.remote.files import resolve_filesystem
from hourledger.remote.transport import (
    HTTP_OK,
    HTTP_UNPROCESSABLE_ENTITY,
    PageRequest,
    StoreResponse,
    Transport,
    WriteRequest,
)


class AlwaysSucceedTransport(Transport):
    """Accepts every write. New records get deterministic IDs that are stable across retries."""

    def send(self, request: WriteRequest) -> StoreResponse:
        record_ids = [
            record.get("id") or _fake_record_id(request, position)
            for position, record in enumerate(json.loads(request.body)["records"])
        ]
        return StoreResponse(
            HTTP_OK,
            json.dumps({"records": [{"id": record_id} for record_id in record_ids]}),
        )


class LinkValidatingTransport(AlwaysSucceedTransport):
    """Rejects the whole request if any link is unresolved, without identifying the link."""

    def send(self, request: WriteRequest) -> StoreResponse:
        if any(
            [None] in r["fields"].values() for r in json.loads(request.body)["records"]
        ):
            return StoreResponse(
                HTTP_UNPROCESSABLE_ENTITY, '{"error": "a link names no record"}'
            )
        return super().send(request)


class RecordingTransport(AlwaysSucceedTransport):
    """Accepts every write and records the requests as JSON Lines in a shared directory.

    Each task writes one file, named after its first request's idempotency key. The directory is
    created eagerly, so an inaccessible path fails the run before the first request.
    """

    def __init__(self, folder: str):
        filesystem, path = resolve_filesystem(folder)
        filesystem.create_dir(path)
        self.folder = folder
        self._file = None

    def send(self, request: WriteRequest) -> StoreResponse:
        if self._file is None:
            filesystem, path = resolve_filesystem(self.folder)
            self._file = filesystem.open_output_stream(
                f"{path}/{request.idempotency_key}.json"
            )
        self._file.write(json.dumps(request._asdict()).encode() + b"\n")
        return super().send(request)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None


class DryRunTransport(RecordingTransport):
    """Reads from a real store through ``reader``, but records writes to a directory."""

    def __init__(self, reader: Transport, folder: str):
        super().__init__(folder)
        self.reader = reader

    def fetch(self, request: PageRequest) -> StoreResponse:
        return self.reader.fetch(request)

    def stretches(self, entity: str) -> Sequence[str]:
        return self.reader.stretches(entity)

    def close(self) -> None:
        super().close()
        self.reader.close()


def _fake_record_id(request: WriteRequest, position: int) -> str:
    return (
        "rec"
        + hashlib.sha256(f"{request.idempotency_key}:{position}".encode()).hexdigest()[
            :28
        ]
    )
