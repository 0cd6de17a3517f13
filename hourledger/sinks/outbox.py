"""A durable outbox that persists API write calls before sending, so delivery can be resumed.

All delivery state lives in the outbox folder, so it survives executor loss, job failure and
session loss. Each call list has these subdirectories::

    requests   the calls, each with an idempotency key that is reused on every retry
    journal    every response, persisted by its writer before the next call
    leases     which task currently owns each writer slot
    log        the calls with their responses, published once the list is complete

Resuming after an interruption resends at most one in-flight call per writer. A store that honours
idempotency keys will not apply those calls twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.operators.payloads import request_body
from hourledger.remote.journal import start_new_term
from hourledger.remote.pacing import RateLimit
from hourledger.remote.tasks import RESPONSE_SCHEMA, DispatchContext, send_requests
from hourledger.remote.transport import Transport
from hourledger.session import run_concurrently, get_task_slots
from hourledger.workspace import (
    list_child_names,
    empty_table,
    exists,
    publish_atomically,
)

_CALL_SCHEMA = (
    "entity string, action string, batch_no bigint, call_no bigint, records_sent bigint, "
    "members array<struct<record_key string, record_id string, payload string>>, "
    "idempotency_key string"
)
_COMPLETED_CALL_SCHEMA = f"{_CALL_SCHEMA}, tries array<struct<{RESPONSE_SCHEMA}>>"
_JOURNAL_ENTRY_SCHEMA = (
    f"idempotency_key string, try_no int, answer struct<{RESPONSE_SCHEMA}>"
)
# Startup grace period, in rate-limit intervals, so all writers are ready for the first round.
_STARTUP_INTERVALS = 5


@dataclass(frozen=True)
class Outbox:
    """Call lists stored in ``folder`` and sent in FIFO order."""

    spark: SparkSession
    folder: str

    def add(self, calls_by_name: Mapping[str, DataFrame]) -> None:
        """Persist named call lists atomically. Each row is one call from ``write_calls``."""
        if not calls_by_name:
            return
        added_at = time.time_ns()
        staging_path = f"{self.folder}/staged/{added_at}"
        write_actions = [
            partial(
                CallList(self.spark, f"{staging_path}/{index:04d}-{name}").store, calls
            )
            for index, (name, calls) in enumerate(calls_by_name.items())
        ]
        run_concurrently(self.spark, *write_actions)
        sequence_no = len(list_child_names(self.spark, f"{self.folder}/lists"))
        publish_atomically(
            self.spark,
            staging_path,
            f"{self.folder}/lists/{sequence_no:04d}-{added_at}",
        )

    def lists(self) -> list[CallList]:
        root = f"{self.folder}/lists"
        return [
            CallList(self.spark, f"{root}/{group}/{name}")
            for group in sorted(list_child_names(self.spark, root))
            for name in sorted(list_child_names(self.spark, f"{root}/{group}"))
        ]

    def send(self, transport: Transport, rate_limit: RateLimit = RateLimit()) -> None:
        """Send every call that has no stored response, completing each list before the next.

        A failed call counts as completed and does not block the rest. If this method raises, call
        it again to resume.
        """
        for call_list in self.lists():
            call_list.send(transport, rate_limit, f"{self.folder}/schedules")

    def planned(self) -> DataFrame:
        """Return all calls, whether or not they have been sent."""
        dfs = [call_list.requests() for call_list in self.lists()]
        return reduce(DataFrame.union, dfs, empty_table(self.spark, _CALL_SCHEMA))

    def answered(self) -> DataFrame:
        """Return the calls with a response, with all their ``tries`` and the last one flattened."""
        dfs = [call_list.answered() for call_list in self.lists()]
        return with_last_response(
            reduce(
                DataFrame.union, dfs, empty_table(self.spark, _COMPLETED_CALL_SCHEMA)
            )
        )

    def unanswered(self) -> DataFrame:
        """Return the pending calls.

        After an interruption, the store may already have received one of them per writer.
        """
        return self.planned().join(self.answered(), "idempotency_key", "left_anti")

    def run_id(self) -> int:
        """Return the epoch second when the first list was added, which is stable across restarts."""
        first_group = min(
            list_child_names(self.spark, f"{self.folder}/lists"), default="0-0"
        )
        return int(first_group.partition("-")[2]) // 10**9


@dataclass(frozen=True)
class CallList:
    """A list of outbox calls sent by one Spark job. Batches are assigned to writers round-robin."""

    spark: SparkSession
    folder: str

    def store(self, calls: DataFrame) -> None:
        first_key_hash = F.hex(F.xxhash64(F.col("members")[0]["record_key"]))
        idempotency_key = F.concat_ws(
            "-", F.lit(uuid.uuid4().hex), "batch_no", first_key_hash
        )
        calls.withColumn("idempotency_key", idempotency_key).write.parquet(
            f"{self.folder}/requests"
        )

    def requests(self) -> DataFrame:
        return self.spark.read.schema(_CALL_SCHEMA).parquet(f"{self.folder}/requests")

    def is_finished(self) -> bool:
        return exists(self.spark, f"{self.folder}/log")

    def answered(self) -> DataFrame:
        """Return the final log if it exists, otherwise a partial log rebuilt from the journal."""
        if self.is_finished():
            return self.spark.read.schema(_COMPLETED_CALL_SCHEMA).parquet(
                f"{self.folder}/log"
            )
        if not exists(self.spark, f"{self.folder}/journal"):
            return empty_table(self.spark, _COMPLETED_CALL_SCHEMA)
        entries = self.spark.read.json(
            f"{self.folder}/journal",
            _JOURNAL_ENTRY_SCHEMA,
            mode="DROPMALFORMED",
            recursiveFileLookup=True,
        )
        # A writer and its replacement may both record an in-flight call. Keep the later response.
        latest = entries.groupBy("idempotency_key", "try_no").agg(
            F.max("answer").alias("answer")
        )
        sorted_tries = F.sort_array(F.collect_list(F.struct("try_no", "answer")))
        tries = latest.groupBy("idempotency_key").agg(
            sorted_tries["answer"].alias("tries")
        )
        requests = self.requests()
        return requests.join(tries, "idempotency_key").select(
            *requests.columns, "tries"
        )

    def send(
        self, transport: Transport, rate_limit: RateLimit, schedules_path: str
    ) -> None:
        if self.is_finished():
            return
        leases_path = f"{self.folder}/leases"
        rate_limit = rate_limit.at_most(get_task_slots(self.spark))
        term = start_new_term(leases_path)
        partitioned = (
            self.requests()
            .repartitionById(
                rate_limit.writers, (F.col("batch_no") % rate_limit.writers).cast("int")
            )
            .sortWithinPartitions("batch_no")
            .withColumn("body", request_body(F.col("members")["payload"]))
        )
        not_before = _warm_up_writers(self.spark, rate_limit)
        context = DispatchContext(
            f"{self.folder}/journal", leases_path, term, schedules_path, not_before
        )
        log = partitioned.mapInArrow(
            partial(send_requests, transport, rate_limit, context),
            _COMPLETED_CALL_SCHEMA,
        )
        try:
            log.write.parquet(f"{self.folder}/log-{term}")
        finally:
            # Fence off zombie tasks: Spark reports a job failure before its other tasks have stopped.
            start_new_term(leases_path)
        publish_atomically(
            self.spark, f"{self.folder}/log-{term}", f"{self.folder}/log"
        )


def with_last_response(calls: DataFrame) -> DataFrame:
    """Flatten the last element of each call's ``tries`` into top-level columns."""
    return calls.withColumn("last", F.element_at("tries", -1)).select(
        *calls.columns, "last.*"
    )


def _warm_up_writers(spark: SparkSession, rate_limit: RateLimit) -> float:
    """Start a Python worker per writer and return the time by which all should be ready to send."""
    if not rate_limit.interval_ms:
        return 0
    warmup_df = spark.range(rate_limit.writers, numPartitions=rate_limit.writers)
    warmup_df.mapInArrow(lambda batches: batches, warmup_df.schema).collect()
    return rate_limit.clock.now() + _STARTUP_INTERVALS * rate_limit.turn_seconds
