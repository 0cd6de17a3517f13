"""An adaptive rate limit shared by all writers, which backs off when throttled and then recovers.

Time is divided into slots ("turns"), assigned to writers round-robin. A slot is one interval plus
a short grace period, and a writer sends only during the grace period at the start of its own
slots. Missed slots are dropped, so late tasks, retried tasks and later jobs cannot cause a burst.
Requests are sent in order unless a writer misses a slot, which puts it one rotation behind.
Executor clock skew must be within one millisecond, or the interval must be increased by the skew.

A throttled writer publishes a new schedule to a shared directory. The schedule starts after the
store's Retry-After delay, at a fraction of the rate, and ramps up linearly. Every writer polls the
directory just before its slot, so one throttled response pauses all writers. A schedule defines
its own ramp-up, so nothing is published while the store is accepting requests.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from hourledger.remote.files import TaskFolder

# The store allows five requests per second.
CALL_INTERVAL_MS = 200

_GRACE_FRACTION = 0.06
_MIN_GRACE_MS = 4
_CLOCK_TOLERANCE_MS = 1

# Each throttled response multiplies the rate by _RATE_DECREASE_FACTOR, down to _MIN_RATE_FRACTION
# of the full rate. Ramping up from zero to the full rate takes _RECOVERY_SLOTS slot durations.
_RATE_DECREASE_FACTOR = 0.75
_MIN_RATE_FRACTION = 1 / 64
_RECOVERY_SLOTS = 300


class Clock:
    """The wall clock, in seconds. Each task gets its own pickled copy."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)

    def will_sleep(self, seconds: float) -> None:
        """Signal the next ``sleep`` in advance, so synchronized copies need not block on it."""

    def shared(self, job: str, writer: int, num_writers: int) -> AbstractContextManager:
        """Return a context manager for a writer task, for clocks that synchronize their copies."""
        return nullcontext()


class RateLimit(NamedTuple):
    """The minimum interval between requests and the number of tasks that share the limit.

    The full rate is reached as long as latency stays below ``writers`` intervals. With a zero
    interval, writers wait only when throttled. Only throttled writes are retried, up to
    ``throttle_retries`` times, because they are known not to have been applied.
    """

    interval_ms: float = CALL_INTERVAL_MS
    writers: int = 8
    throttle_retries: int = 30
    clock: Clock = Clock()

    @property
    def grace_seconds(self) -> float:
        return max(self.interval_ms * _GRACE_FRACTION, _MIN_GRACE_MS) / 1000

    @property
    def turn_seconds(self) -> float:
        return (self.interval_ms + _CLOCK_TOLERANCE_MS) / 1000 + self.grace_seconds

    def at_most(self, max_writers: int) -> RateLimit:
        """Cap the writer count, since unscheduled or idle writers would waste their time slots."""
        return self._replace(writers=max(1, min(self.writers, max_writers)))


NO_RATE_LIMIT = RateLimit(interval_ms=0, writers=4096)


class RampUpSchedule(NamedTuple):
    """A slot schedule that ramps linearly from ``share`` of the full rate at ``start`` to 100%."""

    start: float
    share: float = 1.0
    first_writer: int = 0

    @classmethod
    def named(cls, name: str) -> RampUpSchedule:
        start, rate_fraction, first_writer = name.split("_")
        return cls(float(start), float(rate_fraction), int(first_writer))

    @property
    def name(self) -> str:
        return "_".join(map(repr, self))

    def share_at(self, timestamp: float, slot_seconds: float) -> float:
        return min(
            1.0,
            self.share
            + max(timestamp - self.start, 0) / slot_seconds / _RECOVERY_SLOTS,
        )

    def turns_until(self, timestamp: float, slot_seconds: float) -> float:
        elapsed = (timestamp - self.start) / slot_seconds
        ramp_elapsed = min(max(elapsed, 0), (1 - self.share) * _RECOVERY_SLOTS)
        return ramp_elapsed * (self.share + ramp_elapsed / (2 * _RECOVERY_SLOTS)) + (
            elapsed - ramp_elapsed
        )

    def time_of(self, slot: int, slot_seconds: float) -> float:
        """Return the start time of a slot. This is the inverse of ``turns_until``."""
        ramp_slots = min(slot, (1 - self.share**2) * _RECOVERY_SLOTS / 2)
        rate_fraction = math.sqrt(self.share**2 + 2 * ramp_slots / _RECOVERY_SLOTS)
        elapsed = (rate_fraction - self.share) * _RECOVERY_SLOTS + (slot - ramp_slots)
        return self.start + elapsed * slot_seconds


class RateLimiter:
    """The rate limiter for one writer. The first rotation starts at ``not_before``, with writer 0.

    Writers that share a ``schedules`` directory back off together, including across jobs.
    """

    def __init__(
        self,
        pace: RateLimit,
        writer: int,
        not_before: float = 0,
        schedules: TaskFolder | None = None,
    ):
        self.clock = pace.clock
        self._pace = pace
        self._writer = writer
        self._schedules = schedules
        self._opening = math.ceil(not_before / pace.turn_seconds) * pace.turn_seconds
        self._newest = RampUpSchedule(-math.inf)
        self._posted: RampUpSchedule | None = None
        self._seen: set[str] = set()
        self._rotation: int | None = None
        self._lead_seconds = pace.turn_seconds / 2

    def attempts(self, max_attempts: int) -> Iterator[int]:
        """Yield attempt numbers for one request, skipping slots for exponential backoff."""
        for attempt in range(max_attempts):
            for _ in range(2**attempt - 1):
                self.wait()
            yield attempt

    def wait(self, last_check: Callable[[], None] = lambda: None) -> None:
        """Block until the writer's next slot, skipping any slot whose grace period is missed.

        ``last_check`` runs shortly before the slot and may raise to cancel the request.
        """
        if not self._pace.interval_ms:
            while self._look(last_check) or self._newest.start > self.clock.now():
                self._sleep_until(self._newest.start + _CLOCK_TOLERANCE_MS / 1000)
            return
        while True:
            self._rotation, slot_start = self._next_turn()
            self._sleep_until(slot_start - self._lead_seconds)
            if not self._look(last_check):
                self._sleep_until(slot_start)
                if self.clock.now() - slot_start <= self._pace.grace_seconds:
                    return

    def pass_on(self) -> None:
        """Release the slot. Nothing this writer does before its next ``wait`` affects others."""
        if self._pace.interval_ms:
            _, slot_start = self._next_turn()
            self.clock.will_sleep(
                max(slot_start - self._lead_seconds - self.clock.now(), 0)
            )

    def slow_down(self, retry_after_ms: float | None) -> None:
        """Handle throttling: pause all writers, lower the rate, and claim the first new slot."""
        now = self.clock.now()
        slot_seconds = self._pace.turn_seconds
        rate_fraction = max(
            self._newest.share_at(now, slot_seconds) * _RATE_DECREASE_FACTOR,
            _MIN_RATE_FRACTION,
        )
        retry_after_seconds = ((retry_after_ms or 0) + _CLOCK_TOLERANCE_MS) / 1000
        new_schedule = RampUpSchedule(
            now + max(retry_after_seconds, 2 * slot_seconds / rate_fraction),
            rate_fraction,
            self._writer,
        )
        self._adopt(new_schedule)
        if self._schedules and new_schedule == self._newest:
            self._schedules.write(new_schedule.name)
            if self._posted:
                self._schedules.remove(self._posted.name)
            self._posted = new_schedule

    def _look(self, last_check: Callable[[], None]) -> bool:
        """Poll and return whether a newer schedule was adopted. After a slow poll, poll earlier."""
        started_at = self.clock.now()
        last_check()
        names = set(self._schedules.names() if self._schedules else [])
        changed = self._adopt(
            max(map(RampUpSchedule.named, names - self._seen), default=self._newest)
        )
        self._seen = names
        self._lead_seconds = max(
            self._pace.turn_seconds / 2, 2 * (self.clock.now() - started_at)
        )
        return changed

    def _adopt(self, schedule: RampUpSchedule) -> bool:
        if is_newer := schedule > self._newest:
            self._newest, self._rotation = schedule, -1
        return is_newer

    def _next_turn(self) -> tuple[int, float]:
        """Return the rotation number and start time of the writer's next slot."""
        pace, schedule = self._pace, self._newest
        if schedule.start < self._opening:
            schedule = RampUpSchedule(
                self._opening, schedule.share_at(self._opening, pace.turn_seconds)
            )
        slot_offset = (self._writer - schedule.first_writer) % pace.writers
        elapsed_slots = schedule.turns_until(self.clock.now(), pace.turn_seconds)
        if self._rotation is None:
            # A writer joins only at the start of a rotation, to preserve request order.
            rotation = max(0, math.ceil(elapsed_slots / pace.writers))
        else:
            rotation = max(
                self._rotation + 1,
                math.ceil((elapsed_slots - slot_offset) / pace.writers),
            )
        return rotation, schedule.time_of(
            rotation * pace.writers + slot_offset, pace.turn_seconds
        )

    def _sleep_until(self, timestamp: float) -> None:
        self.clock.sleep(max(timestamp - self.clock.now(), 0))
