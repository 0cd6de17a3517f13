"""Streaming jobs that index the record store's page fetches and monitor its write call log."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hourledger.operators.latest import latest
from hourledger.remote.transport import HTTP_TOO_MANY_REQUESTS
from hourledger.session import run_concurrently
from hourledger.sinks.keyed_table import KeyedTable
from hourledger.sinks.store_api import accepted
from hourledger.sources.pages import (
    PAGE_KEY,
    filter_synced_entities,
    parse_fetches,
    parse_records,
    is_readable,
    get_latest_readable_fetches,
)
from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.streaming.job import (
    StreamJob,
    deduplicate_stream,
    foreach_micro_batch,
    replay,
)
from hourledger.workspace import empty_table, resolve_output_folder

WINDOW_DURATION = "60 seconds"
WINDOW_SLIDE = "30 seconds"
ALERT_CALLS_PER_FAILURE = 10

_KEY = ["entity", "record_key"]
_OCCURRENCE_KEY = [*PAGE_KEY, "record_key"]


def stream_key_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the store's raw pages and return the index from key to record id."""
    job = KeyIndex(resolve_output_folder(spark, out_dir, "key-index"), spark)
    return replay(job, Tables(spark, data_dir).fetches)


def stream_write_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the write log and return failure metrics per run and one-minute sliding window."""
    job = WriteMonitor(resolve_output_folder(spark, out_dir, "write-monitor"), spark)
    return replay(job, Tables(spark, data_dir).write_calls)


class KeyIndex(StreamJob):
    """Maintains an index of the last record for each key from a stream of page fetches.

    A later fetch replaces the entire page, which can remove an occurrence of a key. The job
    therefore stores key occurrences per page, indexed both by page and by key, and recomputes
    only the keys on the pages in each micro-batch. Unreadable fetches are written to
    ``quarantine``.
    """

    feeds = ("dest_pages",)

    def __init__(self, folder: str, spark: SparkSession):
        super().__init__(folder)
        empty_fetches = empty_table(spark, SCHEMAS["dest_pages"])
        empty_occurrences = _extract_key_occurrences(empty_fetches)
        self.quarantine = KeyedTable(
            f"{folder}/quarantine", ["fetch_id"], _get_unreadable_fetches(empty_fetches)
        )
        self.by_page = KeyedTable(
            f"{folder}/by-page", _OCCURRENCE_KEY, empty_occurrences, found_by=PAGE_KEY
        )
        self.by_key = KeyedTable(
            f"{folder}/by-key", _OCCURRENCE_KEY, empty_occurrences, found_by=_KEY
        )
        self.index = KeyedTable(
            f"{folder}/index", _KEY, _get_latest_occurrences(empty_occurrences)
        )

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, tables.spark)

    def writer(self, fetches: DataFrame) -> DataStreamWriter:
        return foreach_micro_batch(filter_synced_entities(fetches), self.apply)

    def apply(self, fetches: DataFrame, batch_id: int) -> None:
        run_concurrently(
            fetches.sparkSession,
            lambda: self.quarantine.upsert(_get_unreadable_fetches(fetches), batch_id),
            lambda: self._index_pages(fetches, batch_id),
        )

    def result(self) -> DataFrame:
        return self.index.read().filter(F.col("occurrences") > 0)

    def _index_pages(self, fetches: DataFrame, batch_id: int) -> None:
        existing = self.by_page.read(
            before=batch_id, among=fetches.select(*PAGE_KEY).distinct()
        )
        merged = latest(
            existing.unionByName(_extract_key_occurrences(fetches)),
            _OCCURRENCE_KEY,
            ["fetch_id"],
        )
        in_latest_fetch = F.col("fetch_id") == F.max("fetch_id").over(
            Window.partitionBy(*PAGE_KEY)
        )
        current_count = F.when(in_latest_fetch, F.col("occurrences")).otherwise(0)
        upserted = self.by_page.upsert(
            merged.withColumn("occurrences", current_count), batch_id
        )
        self.by_key.upsert(upserted.dropna(subset="record_key"), batch_id)
        key_occurrences = self.by_key.read(among=upserted.select(*_KEY).distinct())
        self.index.upsert(_get_latest_occurrences(key_occurrences), batch_id)


class WriteMonitor(StreamJob):
    """Aggregates logged write calls over sliding windows and flags high failure rates."""

    feeds = ("write_calls",)

    def __init__(self, folder: str, spark: SparkSession):
        super().__init__(folder)
        empty_windows = _aggregate_call_windows(
            _with_batch_size(empty_table(spark, SCHEMAS["write_calls"]))
        )
        self.windows = KeyedTable(
            f"{folder}/windows", ["run_id", "window_start"], empty_windows
        )

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, tables.spark)

    def writer(self, calls: DataFrame) -> DataStreamWriter:
        update_writer = _aggregate_call_windows(
            deduplicate_stream(_with_batch_size(calls), "call_id")
        ).writeStream.outputMode("update")
        return update_writer.foreachBatch(self.windows.upsert)

    def result(self) -> DataFrame:
        return self.windows.read()


def _get_unreadable_fetches(fetches: DataFrame) -> DataFrame:
    return (
        parse_fetches(fetches)
        .filter(~is_readable())
        .select(*fetches.columns, "problem")
    )


def _extract_key_occurrences(fetches: DataFrame) -> DataFrame:
    """Return each key's last record and count per page. A page without keys yields a null key."""
    exploded = get_latest_readable_fetches(fetches).select(
        *PAGE_KEY, "fetch_id", F.posexplode_outer("records").alias("place", "json")
    )
    valid_key = F.when(F.col("record_id").isNotNull(), F.col("record_key")).alias(
        "record_key"
    )
    return (
        parse_records(exploded, "json")
        .groupBy(*PAGE_KEY, valid_key, "fetch_id")
        .agg(
            F.max_by("record_id", "place").alias("record_id"),
            F.count("*").alias("occurrences"),
        )
    )


def _get_latest_occurrences(occurrences: DataFrame) -> DataFrame:
    active_page_no = F.when(F.col("occurrences") > 0, F.col("page_no"))
    return occurrences.groupBy(*_KEY).agg(
        F.max_by("record_id", active_page_no).alias("record_id"),
        F.max(active_page_no).alias("page_no"),
        F.sum("occurrences").alias("occurrences"),
    )


def _with_batch_size(calls: DataFrame) -> DataFrame:
    size = F.size("record_keys").alias("size")
    return calls.select(
        "call_id", "run_id", "sent_at", "latency_ms", "http_status", size
    )


def _aggregate_call_windows(calls: DataFrame) -> DataFrame:
    metrics = {
        "calls": F.count("*"),
        "failed_calls": F.count_if(~accepted()),
        "throttled_calls": F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS),
        "records_failed": F.sum(F.when(accepted(), 0).otherwise(F.col("size"))),
        "max_latency_ms": F.max("latency_ms"),
    }
    alert = F.col("failed_calls") * ALERT_CALLS_PER_FAILURE > F.col("calls")
    return (
        calls.groupBy("run_id", F.window("sent_at", WINDOW_DURATION, WINDOW_SLIDE))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("run_id", F.col("window.start").alias("window_start"), *metrics)
        .withColumn("alert", alert)
    )
