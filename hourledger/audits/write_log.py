"""Audit previous runs using the write call log. Duplicate log entries are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import (
    CLIENTS,
    CREATE,
    PROJECT_DETAILS,
    union_entities,
    with_common_names,
)
from hourledger.functions.times import seconds_between
from hourledger.operators.joins import lookup
from hourledger.operators.latest import earliest
from hourledger.operators.ordering import (
    sort_into_slices,
    last_before,
    apply_split_window,
    sum_before,
)
from hourledger.plans.dry_runs import planned_rows
from hourledger.remote.pacing import CALL_INTERVAL_MS
from hourledger.remote.transport import HTTP_TOO_MANY_REQUESTS
from hourledger.sinks.store_api import accepted
from hourledger.sources.tables import Tables

CALLS_PER_SECOND = 1000 // CALL_INTERVAL_MS

_KEY = ["entity", "record_key"]
_WRITE_GROUP_COLUMNS = ["run_id", "entity", "write_kind"]


def failed_write_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-plan the keys whose last write failed, so that a replay does not create duplicates."""
    tables = Tables(spark, data_dir)
    entity_plans = [
        with_common_names(planned_rows(tables, e), e)
        for e in (CLIENTS, PROJECT_DETAILS)
    ]
    plan = union_entities(*entity_plans).select(
        *_KEY, F.col("action").alias("next_action"), "record_id"
    )
    unwritten = find_unwritten_keys(tables.write_calls)
    return unwritten.join(plan, _KEY, "left").fillna({"next_action": "drop"})


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged call with its trailing one-second call count and an over-limit flag."""
    return audit_rates(Tables(spark, data_dir).write_calls)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures, written records and re-created keys per run, entity and write kind."""
    return summarize_runs(Tables(spark, data_dir).write_calls)


def find_unwritten_keys(calls: DataFrame) -> DataFrame:
    """Return keys whose last call failed, with that call and the failures since the last success."""
    attempts = _attempts(calls, "http_status")
    key_states = attempts.groupBy(*_KEY).agg(
        F.max(F.when(accepted(), F.col("call"))).alias("success"),
        F.max(F.when(~accepted(), F.struct("call", "http_status"))).alias("failure"),
    )
    failed_keys = key_states.filter(_is_after_last_success("failure.call"))
    failures = attempts.filter(~accepted()).select(*_KEY, "call")
    return (
        lookup(failures.distinct(), failed_keys, _KEY, "inner", row_id="call")
        .filter(_is_after_last_success("call"))
        .groupBy(*_KEY)
        .agg(
            F.max("failure.call.call_id").alias("last_call_id"),
            F.max("failure.http_status").alias("last_status"),
            F.count("*").alias("failures"),
            F.max("success.sent_at").alias("last_written_at"),
        )
    )


def audit_rates(calls: DataFrame, limit: int = CALLS_PER_SECOND) -> DataFrame:
    """For each call, count the same run's calls in the one-second window ending at that call.

    A single run may account for most of the log, so this uses a sweep line distributed across
    many tasks. Each call emits +1 when it is sent and -1 a second later, and reads the running
    total after all other events at its timestamp.
    """
    sent_at = F.col("sent_at")
    events = F.array(
        _sweep_event(sent_at, change=1),
        _sweep_event(sent_at + F.expr("INTERVAL 1 SECOND"), change=-1),
        _sweep_event(sent_at, change=0),
    )
    call_events = (
        calls.select("call_id", "run_id", "sent_at", "http_status")
        .distinct()
        .select("call_id", "run_id", "http_status", F.inline(events))
    )
    running_counts = apply_split_window(
        sort_into_slices(call_events, "run_id", "at", "reads", "call_id", "change"),
        "run_id",
        calls_in_second=sum_before(F.col("change")),
        previous_at=last_before(F.when(F.col("reads"), F.col("at"))),
    )
    gap_ms = F.floor(seconds_between(F.col("previous_at"), F.col("at")) * 1000)
    return running_counts.filter("reads").select(
        "call_id",
        "run_id",
        "calls_in_second",
        (F.col("calls_in_second") > limit).alias("over_limit"),
        gap_ms.cast("long").alias("gap_ms"),
        F.col("http_status").eqNullSafe(HTTP_TOO_MANY_REQUESTS).alias("throttled"),
    )


def summarize_runs(calls: DataFrame) -> DataFrame:
    """Aggregate call statistics per run, entity and write kind."""
    batch_size = F.size("record_keys").alias("size")
    call_stats = (
        calls.select(
            "call_id",
            *_WRITE_GROUP_COLUMNS,
            "sent_at",
            "latency_ms",
            "http_status",
            batch_size,
        )
        .distinct()
        .groupBy(*_WRITE_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~accepted()).alias("failed_calls"),
            F.sum("size").alias("records_sent"),
            F.sum(F.when(accepted(), F.col("size")).otherwise(0)).alias(
                "records_written"
            ),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
    )
    return call_stats.join(
        _count_duplicate_creates(calls), _WRITE_GROUP_COLUMNS, "left"
    ).fillna({"recreated": 0})


def _count_duplicate_creates(calls: DataFrame) -> DataFrame:
    """Count keys created per run and entity, minus those the run created first and only once."""
    creates = _attempts(
        calls.filter(accepted() & (F.col("write_kind") == CREATE)), "run_id"
    )
    creates_per_run = creates.groupBy(*_KEY, "run_id").agg(
        F.min("call").alias("first"), (F.min("call") == F.max("call")).alias("once")
    )
    original_creates = earliest(creates_per_run, _KEY, ["first"]).filter("once")
    return (
        creates_per_run.withColumn("weight", F.lit(1))
        .unionByName(original_creates.withColumn("weight", F.lit(-1)))
        .groupBy("run_id", "entity", F.lit(CREATE).alias("write_kind"))
        .agg(F.sum("weight").alias("recreated"))
    )


def _attempts(calls: DataFrame, *columns: str) -> DataFrame:
    """Explode calls into one row per key sent. The ``call`` struct sorts chronologically."""
    call = F.struct("sent_at", "call_id").alias("call")
    exploded = calls.select(
        "entity", F.explode("record_keys").alias("record_key"), call, *columns
    )
    return exploded.dropna(subset="record_key")


def _is_after_last_success(call_col: str) -> Column:
    return F.col("success").isNull() | (F.col(call_col) > F.col("success"))


def _sweep_event(event_time: Column, change: int) -> Column:
    return F.struct(
        event_time.alias("at"),
        F.lit(change).alias("change"),
        F.lit(not change).alias("reads"),
    )
