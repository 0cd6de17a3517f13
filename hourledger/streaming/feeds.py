"""Streaming jobs that ingest the entry change feed and join it to the project change feed."""

from __future__ import annotations

import logging
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hourledger.functions.times import seconds_between
from hourledger.operators.joins import lookup
from hourledger.operators.latest import earliest
from hourledger.sinks.keyed_table import KeyedTable
from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.streaming.job import (
    StreamJob,
    deduplicate_stream,
    foreach_micro_batch,
    align_stream_id_types,
    replay,
)
from hourledger.streaming.totals import CHANGE_COLUMNS
from hourledger.workspace import empty_table, exists, resolve_output_folder, save

log = logging.getLogger(__name__)

_CHANGE_ID_BITS_PER_FILE = 20


def stream_change_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated entry changes into daily partitions and return them with load delays."""
    job = ChangeIngestionJob(
        resolve_output_folder(spark, out_dir, "change-landing"), spark
    )
    delay = F.floor(seconds_between(F.col("changed_at"), F.col("loaded_at"))).cast(
        "long"
    )
    return replay(job, Tables(spark, data_dir).entry_changes).select(
        *CHANGE_COLUMNS,
        "notes",
        "changed_at",
        "change_date",
        delay.alias("delay_seconds"),
    )


def stream_entries_with_projects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each entry change with its project's client, buffering it until the project arrives.

    Changes that are still unmatched at the end are written to a report.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "joined-feeds")
    job = EntryProjectJoin.over(tables, folder)
    common_columns = ["change_id", "project_id", "is_deleted", "loaded_at"]
    matched = replay(
        job,
        tables.entry_changes.select(*common_columns, "entry_id"),
        tables.project_changes.select(*common_columns, "client_id"),
    )
    report_path = f"{folder}/still-waiting"
    if pending_count := save(job.waiting(), report_path).count():
        log.warning(
            "%d entry changes still wait for their project; see %s",
            pending_count,
            report_path,
        )
    return matched


class ChangeIngestionJob(StreamJob):
    """Appends each entry change, with all its columns, to its date partition exactly once.

    Deduplication state retains every change id unless ``forget_after`` sets the maximum
    interval between duplicates.
    """

    feeds = ("entry_changes",)

    def __init__(
        self, folder: str, spark: SparkSession, forget_after: str | None = None
    ):
        super().__init__(folder)
        self.forget_after = forget_after
        self.spark = spark
        self.path = f"{folder}/changes"

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, tables.spark)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        deduplicated = self._dated(
            deduplicate_stream(changes, "change_id", self.forget_after)
        )
        # Bucket by change id range so small days produce few files and large days span tasks.
        id_bucket = F.shiftright("change_id", _CHANGE_ID_BITS_PER_FILE)
        parquet_writer = deduplicated.repartition(
            "change_date", id_bucket
        ).writeStream.format("parquet")
        return parquet_writer.option("path", self.path).partitionBy("change_date")

    def result(self) -> DataFrame:
        empty_changes = self._dated(empty_table(self.spark, SCHEMAS["entry_changes"]))
        if not exists(self.spark, self.path):
            return empty_changes
        if self.spark.read.schema(empty_changes.schema).parquet(self.path).isEmpty():
            return empty_changes
        # Infer the schema from the files, since ids may be stored as numbers or strings.
        stored = self._dated(self.spark.read.parquet(self.path))
        return self.spark.read.schema(stored.schema).parquet(self.path)

    @staticmethod
    def _dated(changes: DataFrame) -> DataFrame:
        return changes.withColumn("change_date", F.col("changed_at").cast("date"))


class EntryProjectJoin(StreamJob):
    """Joins a stream of entry changes to the earliest version of their project.

    That version comes from the static ``projects`` table, or else from the project's earliest
    loaded change. An entry may be buffered indefinitely, and is re-emitted if an earlier change
    to its project arrives late. A stream-stream join supports neither, so both sides are stored
    as tables. Set ``entry_id_type`` to ``string`` if the source uses string entry ids.
    """

    feeds = ("entry_changes", "project_changes")
    _ENTRY = ("change_id", "entry_id", "project_id", "loaded_at")

    def __init__(self, folder: str, projects: DataFrame, entry_id_type: str = "long"):
        super().__init__(folder)
        # Nulls sort first, so a row from the static table always precedes any change.
        static_projects = projects.select(
            F.col("id").alias("project_id"),
            "client_id",
            F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
            F.lit(None).cast("long").alias("change_id"),
        )
        empty_entries = empty_table(
            projects.sparkSession,
            f"change_id long, entry_id {entry_id_type}, project_id long, loaded_at timestamp_ntz, "
            "client_id long, released_at timestamp_ntz",
        )
        empty_entries = align_stream_id_types(
            empty_entries, static_projects, "project_id", "client_id"
        )
        self._ids = empty_entries.select("entry_id", "project_id", "client_id")
        project_key = ["project_id"]
        self.arrivals = KeyedTable(
            f"{folder}/projects", project_key, static_projects, found_by=project_key
        )
        self.entries = KeyedTable(
            f"{folder}/entries", ["change_id"], empty_entries, found_by=project_key
        )

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, tables.projects, dict(tables.entries.dtypes)["id"])

    def writer(
        self, entry_changes: DataFrame, project_changes: DataFrame
    ) -> DataStreamWriter:
        is_joinable = ~F.col("is_deleted") & F.col("project_id").isNotNull()
        entry_changes = align_stream_id_types(
            entry_changes, self._ids, "entry_id", "project_id"
        )
        project_changes = align_stream_id_types(
            project_changes, self._ids, "project_id", "client_id"
        )
        entries = entry_changes.filter(is_joinable).select(*self._ENTRY)
        projects = project_changes.filter(is_joinable).select(*self.arrivals.columns)
        combined = entries.unionByName(projects, allowMissingColumns=True)
        return foreach_micro_batch(combined, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_entry = F.col("entry_id").isNotNull()
        upserted_projects = self._note_arrivals(
            batch_df.filter(~is_entry).select(*self.arrivals.columns), batch_id
        )
        affected_entries = self.entries.read(
            before=batch_id, among=upserted_projects.select("project_id")
        )
        entries_to_join = (
            batch_df.filter(is_entry)
            .select(*self._ENTRY)
            .union(affected_entries.select(*self._ENTRY))
            .distinct()
        )
        projects = self.arrivals.read(
            among=entries_to_join.select("project_id").distinct()
        ).select("project_id", F.struct("client_id", "loaded_at").alias("project"))
        latest_loaded_at = F.greatest("loaded_at", "project.loaded_at")
        released_at = F.when(F.col("project").isNotNull(), latest_loaded_at)
        joined = lookup(
            entries_to_join, projects, "project_id", row_id="change_id"
        ).withColumns(
            {"client_id": F.col("project.client_id"), "released_at": released_at}
        )
        self.entries.upsert(joined, batch_id)

    def result(self) -> DataFrame:
        waited = F.col("released_at") > F.col("loaded_at")
        matched = self.entries.read().filter(F.col("released_at").isNotNull())
        return matched.withColumn("waited", waited).drop("loaded_at")

    def waiting(self) -> DataFrame:
        """Return the entry changes whose project has not arrived yet."""
        return (
            self.entries.read()
            .filter(F.col("released_at").isNull())
            .select(*self._ENTRY)
        )

    def _note_arrivals(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return projects that are new or have a version earlier than the stored one."""
        existing = self.arrivals.read(
            before=batch_id, among=changes.select("project_id").distinct()
        )
        incoming = changes.withColumn("new", F.lit(True))
        candidates = existing.withColumn("new", F.lit(False)).unionByName(incoming)
        earliest_versions = earliest(
            candidates, ["project_id"], ["loaded_at", "change_id", "new"]
        )
        return self.arrivals.upsert(earliest_versions.filter("new"), batch_id)
