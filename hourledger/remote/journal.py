"""Writer failover, using a response journal and a lease on each writer's partition of requests.

A writer persists each response before its next request and checks the journal before sending, so
its replacement repeats only the in-flight request. Spark may abandon a task that is still running,
so a writer also verifies before each request that it has not been replaced.
"""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count
from typing import Any

from hourledger.remote.files import DurableLineLog, TaskFolder

# Split entries into segment subdirectories so directory size does not grow with the request count.
_BATCHES_PER_SEGMENT = 10_000


class LeaseLostError(RuntimeError):
    """Raised when the send was stopped or another task attempt has replaced this writer."""


class Journal:
    """Stores responses to a request list as one JSON file per try, as object stores cannot append.

    Entries are keyed by request rather than by writer, so a job can resume with any writer count.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._shelves: dict[int, TaskFolder] = {}

    def tries(self, batch_no: int, idempotency_key: str) -> list[dict[str, Any]]:
        """Return the recorded tries of a request. A truncated entry counts as still in flight."""
        responses = []
        for try_no in count():
            response = self._find(batch_no, idempotency_key, try_no)
            if response is None:
                break
            responses.append(
                response | {"sent_at": datetime.fromisoformat(response["sent_at"])}
            )
        return responses

    def record(
        self, batch_no: int, idempotency_key: str, try_no: int, response: dict[str, Any]
    ) -> None:
        entry = {
            "idempotency_key": idempotency_key,
            "try_no": try_no,
            "answer": response,
        }
        entry_json = json.dumps(entry, default=datetime.isoformat)
        self._store(batch_no, idempotency_key, try_no, entry_json.encode())

    def close(self) -> None:
        """Close any open journal file."""

    def _find(
        self, batch_no: int, idempotency_key: str, try_no: int
    ) -> dict[str, Any] | None:
        entry = _parse_entry(
            self._shelf(batch_no).read(f"{idempotency_key}.{try_no}.json") or b""
        )
        return entry and entry["answer"]

    def _store(
        self, batch_no: int, idempotency_key: str, try_no: int, entry: bytes
    ) -> None:
        self._shelf(batch_no).write(f"{idempotency_key}.{try_no}.json", entry)

    def _shelf(self, batch_no: int) -> TaskFolder:
        segment_no = batch_no // _BATCHES_PER_SEGMENT
        if segment_no not in self._shelves:
            self._shelves = {segment_no: TaskFolder(f"{self._folder}/{segment_no}")}
        return self._shelves[segment_no]


class AppendOnlyJournal(Journal):
    """A journal for mounted directories, with one JSON Lines file per segment and writer attempt.

    Each line is synced to disk when recorded. A writer reads a segment only once, on reaching it:
    it holds the lease by then, so an earlier attempt can add only its in-flight request.
    """

    def __init__(self, folder: str, term: int, writer: int, attempt: int):
        super().__init__(folder)
        self._of_term = f"{term}_"
        self._of_writer = f"{term}_{writer}_"
        self._name = f"{self._of_writer}{attempt}.json"
        self._current: TaskFolder | None = None
        self._answers: dict[tuple[str, int], dict[str, Any]] = {}
        self._own: dict[tuple[str, int], bytes] = {}
        self._log: DurableLineLog | None = None

    def close(self) -> None:
        if self._log is not None:
            self._log.close()
            self._log = None

    def _find(
        self, batch_no: int, idempotency_key: str, try_no: int
    ) -> dict[str, Any] | None:
        self._turn_to(batch_no)
        own_entry = self._own.get((idempotency_key, try_no))
        return (
            json.loads(own_entry)["answer"]
            if own_entry
            else self._answers.get((idempotency_key, try_no))
        )

    def _store(
        self, batch_no: int, idempotency_key: str, try_no: int, entry: bytes
    ) -> None:
        self._turn_to(batch_no)
        if self._log is None:
            self._log = self._current.start_log(self._name)
        self._log.add(entry)
        self._own[idempotency_key, try_no] = entry

    def _turn_to(self, batch_no: int) -> None:
        segment = self._shelf(batch_no)
        if segment is self._current:
            return
        self.close()
        # Skip files from other writers in this term, since they handle different requests.
        log_names = [
            name
            for name in segment.names()
            if name.startswith(self._of_writer) or not name.startswith(self._of_term)
        ]
        lines = (
            line
            for name in log_names
            for line in (segment.read(name) or b"").splitlines()
        )
        # Both a writer and its replacement may record an in-flight request. Keep the latest entry.
        entries = sorted(
            filter(None, map(_parse_entry, lines)), key=lambda e: e["answer"]["sent_at"]
        )
        self._answers = {
            (e["idempotency_key"], e["try_no"]): e["answer"] for e in entries
        }
        self._current, self._own = segment, {}


def open_journal(folder: str, term: int, writer: int, attempt: int) -> Journal:
    """Open the journal for a writer attempt, using append-only logs if the directory is mounted."""
    if TaskFolder(folder).is_mounted:
        return AppendOnlyJournal(folder, term, writer, attempt)
    return Journal(folder)


def _parse_entry(entry: bytes) -> dict[str, Any] | None:
    try:
        return json.loads(entry)
    except ValueError:
        return None


def start_new_term(folder: str) -> int:
    """Revoke all leases in ``folder`` and return the term number for acquiring new ones."""
    terms_dir = TaskFolder(f"{folder}/terms")
    term = len(terms_dir.names())
    terms_dir.write(str(term))
    return term


class Lease:
    """A lease on one writer ID. It is lost when its term ends or a later attempt acquires it."""

    def __init__(self, folder: str, term: int, writer: int, attempt: int):
        self._terms = TaskFolder(f"{folder}/terms")
        self._holders = TaskFolder(f"{folder}/holders/{term}-{writer}")
        self._term = term
        self._attempt = attempt
        self._holders.write(str(attempt))

    def check(self) -> None:
        is_superseded = max(map(int, self._holders.names())) > self._attempt
        if is_superseded or self._terms.holds(str(self._term + 1)):
            raise LeaseLostError(
                f"attempt {self._attempt} of term {self._term} may not call any more"
            )
