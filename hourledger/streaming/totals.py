"""Streaming jobs that incrementally update totals from new time entries or entry changes."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hourledger.entities import TOTALS
from hourledger.functions.money import money_columns
from hourledger.operators.balances import (
    CONTRIBUTION_COLUMNS,
    balances,
    change_versions,
    entry_versions,
    get_latest_versions,
    opening_balances,
    postings,
    finalize_balances,
)
from hourledger.operators.financials import (
    MEASURES,
    PRICING_COLUMNS,
    entry_sums,
    project_owners,
    project_totals,
    sum_columns,
    synced_projects,
)
from hourledger.sinks.keyed_table import KeyedTable
from hourledger.sinks.ledger import Ledger
from hourledger.sources.schemas import SCHEMAS
from hourledger.sources.tables import Tables
from hourledger.streaming.job import (
    StreamJob,
    foreach_micro_batch,
    align_stream_id_types,
    replay,
)
from hourledger.workspace import cached, empty_table, resolve_output_folder, materialize

CHANGE_COLUMNS = ("change_id", "entry_id", "is_deleted", *PRICING_COLUMNS)

_PROJECT_KEY = ["project_id"]
_ENTRY = ["entry_id"]


def stream_project_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the time entries and return the totals for each synced project."""
    tables = Tables(spark, data_dir)
    job = ProjectTotals.over(
        tables, resolve_output_folder(spark, out_dir, "project-totals")
    )
    return replay(job, tables.entries.select(*PRICING_COLUMNS))


def stream_daily_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the time entries and return hours, cost and billing per client and booking date."""
    tables = Tables(spark, data_dir)
    job = DailyTotals.over(
        tables, resolve_output_folder(spark, out_dir, "daily-totals")
    )
    return replay(job, tables.entries.select(*PRICING_COLUMNS, "created_at"))


def stream_corrected_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream entry updates, reassignments and deletes, and return the corrected project totals."""
    tables = Tables(spark, data_dir)
    job = CorrectedTotals.over(
        tables, resolve_output_folder(spark, out_dir, "corrected-totals")
    )
    return replay(job, tables.entry_changes.select(*CHANGE_COLUMNS))


class ProjectTotals(StreamJob):
    """Aggregates a stream of new time entries by project, with one state store row per project."""

    feeds = ("time_entries",)

    def __init__(self, folder: str, projects: DataFrame):
        super().__init__(folder)
        self.projects = projects
        empty_entries = empty_table(projects.sparkSession, SCHEMAS["time_entries"])
        self.totals = KeyedTable(
            f"{folder}/totals", _PROJECT_KEY, self._per_project(empty_entries)
        )

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, synced_projects(tables.projects, tables.clients))

    def writer(self, entries: DataFrame) -> DataStreamWriter:
        update_writer = self._per_project(entries).writeStream.outputMode("update")
        return update_writer.foreachBatch(self.totals.upsert)

    def result(self) -> DataFrame:
        totals = self.totals.read().withColumns(money_columns(*TOTALS))
        projects = self.projects.select("project_id", "client_id", "project_name")
        return projects.join(totals, "project_id", "left").fillna({"entries": 0})

    def _per_project(self, entries: DataFrame) -> DataFrame:
        return project_totals(
            align_stream_id_types(entries, self.projects, "project_id")
        )


class DailyTotals(StreamJob):
    """Aggregates a stream of new time entries by client and booking date.

    Each micro-batch is pre-aggregated by project before joining ``owners``, which a stream-static
    join cannot do, and is then added to the stored daily totals.
    """

    feeds = ("time_entries",)
    _KEY = ("client_id", "booked_date")

    def __init__(self, folder: str, owners: DataFrame):
        super().__init__(folder)
        self._ids = owners.select("project_id")
        self.owners = KeyedTable(
            f"{folder}/owners", _PROJECT_KEY, owners, found_by=_PROJECT_KEY
        )
        empty_entries = empty_table(owners.sparkSession, SCHEMAS["time_entries"])
        empty_totals = self._per_client(
            self._per_project(empty_entries).join(owners, "project_id")
        )
        self.days = KeyedTable(
            f"{folder}/days", self._KEY, empty_totals, found_by=self._KEY
        )

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, project_owners(tables.projects, tables.clients))

    def writer(self, entries: DataFrame) -> DataStreamWriter:
        dated_entries = entries.select(*PRICING_COLUMNS, "created_at").dropna(
            subset="created_at"
        )
        return foreach_micro_batch(dated_entries, self.add)

    def add(self, entries: DataFrame, batch_id: int) -> None:
        subtotals = materialize(self._per_project(entries), "subtotals")
        owners = self.owners.read(among=subtotals.select("project_id").distinct())
        with cached(
            self._per_client(subtotals.join(owners, "project_id"))
        ) as batch_totals:
            existing = self.days.read(
                before=batch_id, among=batch_totals.select(*self._KEY)
            )
            self.days.upsert(
                self._per_client(existing.unionByName(batch_totals)), batch_id
            )

    def result(self) -> DataFrame:
        return self.days.read().withColumns(money_columns(*MEASURES))

    def _per_project(self, entries: DataFrame) -> DataFrame:
        booked_date = F.col("created_at").cast("date").alias("booked_date")
        return (
            align_stream_id_types(entries, self._ids, "project_id")
            .groupBy("project_id", booked_date)
            .agg(*entry_sums())
        )

    def _per_client(self, subtotals: DataFrame) -> DataFrame:
        return subtotals.groupBy(*self._KEY).agg(*sum_columns("entries", *MEASURES))


class CorrectedTotals(StreamJob):
    """Incrementally updates the totals of the static ``entries`` table from its change feed.

    A change applies only if it is newer than the entry's stored version. The stored version's
    contribution is retracted and the new one is added, so projects are never fully recomputed.
    Each micro-batch reads only the affected buckets and writes only the changed rows.
    """

    feeds = ("entry_changes",)

    def __init__(self, folder: str, entries: DataFrame):
        super().__init__(folder)
        self.ledger = Ledger(
            f"{folder}/balances", opening_balances(entries), many_steps=True
        )
        null_contribution = F.when(F.lit(False), F.struct(*CONTRIBUTION_COLUMNS))
        initial_versions = entry_versions(entries).withColumn(
            "replaced", null_contribution
        )
        self._ids = initial_versions.select("entry_id", "project_id")
        self.versions = KeyedTable(
            f"{folder}/versions", _ENTRY, initial_versions, found_by=_ENTRY
        )

    @classmethod
    def over(cls, tables: Tables, folder: str) -> Self:
        return cls(folder, tables.entries)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        versions = change_versions(
            align_stream_id_types(changes, self._ids, "entry_id", "project_id")
        )
        return foreach_micro_batch(versions, self.correct)

    def correct(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Apply one micro-batch and return the updated balances of the affected projects."""
        incoming = get_latest_versions(versions)
        existing = self.versions.read(
            before=batch_id, among=incoming.select("entry_id")
        ).select(
            "entry_id",
            F.col("change_id").alias("known_id"),
            F.struct(*CONTRIBUTION_COLUMNS).alias("replaced"),
        )
        is_newer = F.col("known_id").isNull() | (F.col("change_id") > F.col("known_id"))
        upserted = self.versions.upsert(
            incoming.join(existing, "entry_id", "left").filter(is_newer), batch_id
        )
        return self.ledger.post(
            balances(postings(upserted, upserted.select("replaced.*"))), batch_id
        )

    def result(self) -> DataFrame:
        return finalize_balances(self.ledger.read()).filter(F.col("entries") > 0)
