"""Tests for rate limiting with a fake clock and the web transport with a fake connection."""

from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from http.client import IncompleteRead
from io import BytesIO
from itertools import pairwise
from urllib.error import HTTPError

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hourledger.remote.files import TaskFolder, to_arrow_uri
from hourledger.remote.pacing import (
    NO_RATE_LIMIT,
    Clock,
    RateLimit,
    RampUpSchedule,
    RateLimiter,
)
from hourledger.remote.transport import PageRequest, StoreResponse, WriteRequest
from hourledger.remote.web import WebTransport

# Dummy token used only in these tests.
TOKEN = "not-a-real-token"


class FakeClock(Clock):
    def __init__(self, time, oversleeps=()):
        self.time = time
        self.oversleeps = list(oversleeps)

    def now(self):
        return self.time

    def sleep(self, seconds):
        self.time += seconds + (self.oversleeps.pop() if self.oversleeps else 0)


def simulate_call_times(rate_limit, writer_id, clock, latencies):
    limiter = RateLimiter(rate_limit._replace(clock=clock), writer_id)
    times = []
    for latency in latencies:
        limiter.wait()
        times.append(clock.time)
        clock.time += latency
    return times


def next_call_time(limiter):
    limiter.wait()
    return limiter.clock.now()


seconds = st.floats(0, 3)


@given(
    st.lists(
        st.tuples(seconds, st.lists(seconds), st.lists(seconds)), min_size=1, max_size=6
    )
)
def test_minimum_call_interval_holds_with_late_or_slow_writers(writers):
    rate_limit = RateLimit(writers=len(writers))
    times = [
        time
        for writer_id, (start, oversleeps, latencies) in enumerate(writers)
        for time in simulate_call_times(
            rate_limit, writer_id, FakeClock(1e9 + start, oversleeps), latencies
        )
    ]
    assert all(next_time - time > 0.2 for time, next_time in pairwise(sorted(times)))


def test_multiple_writers_reach_full_rate_despite_slow_responses():
    rate_limit = RateLimit(writers=5)
    times = [
        t
        for writer_id in range(5)
        for t in simulate_call_times(rate_limit, writer_id, FakeClock(1000), [0.9] * 10)
    ]
    assert max(times) - min(times) == pytest.approx(49 * rate_limit.turn_seconds)
    assert rate_limit.turn_seconds < 1.07 * 0.2


def test_writers_start_in_order_regardless_of_ready_time():
    rate_limit, start_times = RateLimit(writers=4), []
    for writer_id, ready_at in enumerate([1000.9, 1000.0, 1000.5, 1000.1]):
        limiter = RateLimiter(
            rate_limit._replace(clock=FakeClock(ready_at)), writer_id, not_before=1001
        )
        start_times.append(next_call_time(limiter))
    assert [
        next_start - start for start, next_start in pairwise(start_times)
    ] == pytest.approx([0.213] * 3)


@given(st.floats(0.01, 1), st.integers(0, 1000))
def test_schedule_ramps_up_without_exceeding_full_rate(rate_fraction, slot):
    schedule = RampUpSchedule(50.0, rate_fraction)
    first, second, third = (schedule.time_of(slot + offset, 0.2) for offset in range(3))
    assert second - first + 1e-9 >= third - second >= 0.2 - 1e-9
    assert schedule.turns_until(first, 0.2) == pytest.approx(slot, abs=1e-6)


def test_backoff_applies_to_all_writers_and_the_next_job(tmp_path):
    def make_limiter(writer_id, not_before):
        rate_limit = RateLimit(writers=2, clock=FakeClock(not_before))
        return RateLimiter(rate_limit, writer_id, not_before, TaskFolder(str(tmp_path)))

    other = make_limiter(0, 100)
    throttled = make_limiter(1, 100)
    next_call_time(other)
    throttled_at = next_call_time(throttled)
    throttled.slow_down(30_000)

    retry_at = next_call_time(throttled)
    other_call_at = next_call_time(other)
    assert retry_at == pytest.approx(throttled_at + 30.001)
    assert other_call_at - retry_at == pytest.approx(0.213 / 0.75, rel=0.01)
    assert next_call_time(make_limiter(0, 101)) == other_call_at
    recovering = make_limiter(0, 135)
    recovered = make_limiter(0, 200)
    assert -(next_call_time(recovering) - next_call_time(recovering)) > 1.15 * 2 * 0.213
    assert -(next_call_time(recovered) - next_call_time(recovered)) == pytest.approx(
        2 * 0.213
    )


def test_repeated_throttling_leaves_one_schedule_file_per_writer(tmp_path):
    limiter = RateLimiter(
        RateLimit(clock=FakeClock(0)), 0, schedules=TaskFolder(str(tmp_path))
    )
    for _ in range(5):
        limiter.wait()
        limiter.slow_down(None)
    assert len(list(tmp_path.iterdir())) == 1


def test_rate_settles_below_lowered_limit_and_recovers_when_lifted():
    limiter = RateLimiter(RateLimit(writers=1, clock=FakeClock(0)), 0)
    accepted_times = [-9, -9]
    throttled_count = 0
    while (now := next_call_time(limiter)) < 400:
        if now < 300 and now - accepted_times[-2] < 1:
            throttled_count += 1
            limiter.slow_down(1000)
        else:
            accepted_times.append(now)
    accepted_while_limited = sum(0 <= time < 300 for time in accepted_times)
    assert (
        accepted_while_limited > 0.75 * 2 * 300
        and throttled_count < accepted_while_limited / 10
    )
    assert accepted_times[-1] - accepted_times[-2] == pytest.approx(0.213)


def test_pass_on_reports_next_sleep_without_changing_call_times():
    class RecordingClock(FakeClock):
        def will_sleep(self, seconds):
            sleep_durations.append(seconds)

        def sleep(self, seconds):
            sleep_durations.append(seconds)
            super().sleep(seconds)

    baseline, limiter = (
        RateLimiter(RateLimit(writers=4, clock=clock_cls(0)), 1)
        for clock_cls in (FakeClock, RecordingClock)
    )
    sleep_durations = []
    assert next_call_time(limiter) == next_call_time(baseline)
    for is_throttled in (False, True, False):
        if is_throttled:
            baseline.slow_down(1000)
            limiter.slow_down(1000)
        sleep_durations.clear()
        limiter.pass_on()
        assert next_call_time(limiter) == next_call_time(baseline)
        assert sleep_durations[0] == sleep_durations[1] > 0


def test_slow_shared_storage_does_not_cause_missed_slots():
    limiter = RateLimiter(RateLimit(writers=4, clock=FakeClock(0)), 0)
    times = []
    for _ in range(4):
        limiter.wait(last_check=lambda: limiter.clock.sleep(0.3))
        times.append(limiter.clock.now())
    assert [next_time - time for time, next_time in pairwise(times)] == pytest.approx(
        [4 * 0.213] * 3
    )


def test_retry_after_is_honored_without_rate_limit():
    limiter = RateLimiter(NO_RATE_LIMIT._replace(clock=FakeClock(10)), 0)
    limiter.slow_down(5000)
    assert (
        next_call_time(limiter)
        == next_call_time(limiter)
        == pytest.approx(15, abs=0.01)
    )


@pytest.mark.parametrize(
    ("location", "uri"),
    [
        ("file:/runs/my run 100%", "file:///runs/my%20run%20100%25"),
        ("/runs/a#b?c", "file:///runs/a%23b%3Fc"),
        ("s3a://made-up-bucket/my run", "s3://made-up-bucket/my%20run"),
        ("hdfs://names.invalid:8020/runs", "hdfs://names.invalid:8020/runs"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(location, uri):
    assert to_arrow_uri(location) == uri


def test_calls_are_not_delayed_without_rate_limit():
    assert simulate_call_times(NO_RATE_LIMIT, 3, FakeClock(1000.1), [0, 0]) == [
        1000.1,
        1000.1,
    ]


class FakeResponse(BytesIO):
    status = 200


def make_web_transport(open_url, **settings):
    tables = {"clients": "Our Clients/2"}
    return WebTransport(
        "https://store.invalid/v1/", tables, TOKEN, open_url=open_url, **settings
    )


@pytest.fixture
def opened():
    return []


@pytest.fixture
def open_url(opened):
    def fake_open_url(request, timeout):
        opened.append(request)
        return FakeResponse(b'{"records": []}')

    return fake_open_url


@pytest.mark.parametrize(
    ("action", "method"), [("update", "PATCH"), ("create", "POST")]
)
def test_write_sends_one_authorized_request(open_url, opened, action, method):
    response = make_web_transport(open_url).send(
        WriteRequest("clients", action, '{"é": 1}', "key-1")
    )

    assert response == StoreResponse(200, '{"records": []}')
    (request,) = opened
    assert (request.method, request.data) == (method, '{"é": 1}'.encode())
    assert request.full_url == "https://store.invalid/v1/Our%20Clients%2F2"
    assert request.get_header("Authorization") == f"Bearer {TOKEN}"
    assert request.get_header("Idempotency-key") == "key-1"


def test_fetch_url_includes_view_page_token_and_partition_filter(open_url, opened):
    transport = make_web_transport(
        open_url, view="All rows", filters={"clients": ["part=1", "part=2"]}
    )
    transport.fetch(PageRequest("clients", transport.stretches("clients")[1], "a/b"))
    assert opened[0].full_url.endswith("?view=All+rows&offset=a%2Fb&part=2")


def fetch_error_response(headers):
    def raise_too_many_requests(request, timeout):
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", headers, BytesIO(b"slow down")
        )

    return make_web_transport(raise_too_many_requests).fetch(
        PageRequest("clients", None, None)
    )


def test_http_error_is_returned_as_response():
    assert fetch_error_response({}) == StoreResponse(429, "slow down")


def test_parses_retry_after_as_seconds_or_http_date():
    retry_date = format_datetime(datetime.now(UTC) + timedelta(seconds=60), usegmt=True)
    cases = {
        "30": 30_000,
        retry_date: pytest.approx(60_000, abs=5000),
        "-1": None,
        "later": None,
    }
    for header, expected_ms in (cases | {"Thu, 01 Jan 1970 00:00:00 GMT": 0}).items():
        assert (
            fetch_error_response({"Retry-After": header}).retry_after_ms == expected_ms
        )


def test_request_can_override_default_view(open_url, opened):
    make_web_transport(open_url, view="All rows").fetch(
        PageRequest("clients", None, None, "Mine")
    )
    assert opened[0].full_url.endswith("?view=Mine")


def test_truncated_response_raises_os_error():
    def raise_incomplete_read(request, timeout):
        raise IncompleteRead(b"{")

    with pytest.raises(OSError):
        make_web_transport(raise_incomplete_read).fetch(
            PageRequest("clients", None, None)
        )


def test_repr_omits_auth_token(open_url):
    assert TOKEN not in repr(make_web_transport(open_url))
