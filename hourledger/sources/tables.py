"""Read landed tables from a folder that holds each one as a ``NAME.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from hourledger.entities import CLIENTS, PROJECTS, Entity
from hourledger.errors import SchemaMismatchError
from hourledger.functions.keys import id_to_key
from hourledger.session import run_concurrently
from hourledger.sources.schemas import (
    FEEDS,
    SCHEMAS,
    SYNCED_COLUMNS,
    resolve_source_type,
)
from hourledger.workspace import exists

# The subfolder to which an extraction atomically publishes the three source tables.
SOURCE_SNAPSHOT = "source-snapshot"


class Tables:
    """Lazily reads the tables in one folder with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._listed: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self._source_folder if table in SYNCED_COLUMNS else self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table, caching its file listing so that every use sees the same files.

        Parquet reads a missing column as nulls, which would silently blank totals or hide records,
        so the stored schema is validated first. A source table may lack columns that a sync does
        not read; these are omitted, and any job that needs one fails.
        """
        if table not in self._listed:
            reader = self.spark.read.schema(self._checked_schema(table))
            self._listed.setdefault(table, reader.parquet(self.path(table)))
        return self._listed[table]

    def records(self, entity: Entity) -> DataFrame:
        """Read the destination snapshot of one entity, including hidden records."""
        return self.read(entity.table)

    def changes_to(self, table: str) -> DataFrame:
        """Read a source table's change feed, casting ids to strings wherever the table uses them."""
        feed_name, id_columns = FEEDS[table]
        return align_feed_id_types(
            self.read(feed_name), feed_name, self.read(table), id_columns
        )

    @property
    def clients(self) -> DataFrame:
        return self.read("src_clients")

    @property
    def projects(self) -> DataFrame:
        return self.read("src_projects")

    @property
    def entries(self) -> DataFrame:
        return self.read("time_entries")

    @property
    def entry_changes(self) -> DataFrame:
        return self.read("entry_changes")

    @property
    def project_changes(self) -> DataFrame:
        return self.read("project_changes")

    @property
    def client_records(self) -> DataFrame:
        return self.records(CLIENTS)

    @property
    def project_records(self) -> DataFrame:
        return self.records(PROJECTS)

    @property
    def fetches(self) -> DataFrame:
        return self.read("dest_pages")

    @property
    def replies(self) -> DataFrame:
        return self.read("store_replies")

    @property
    def write_calls(self) -> DataFrame:
        return self.read("write_calls")

    def require(self, *tables: str) -> None:
        """Validate several tables concurrently, so that a job fails before it writes anything."""
        run_concurrently(self.spark, *(partial(self.read, table) for table in tables))

    @cached_property
    def _source_folder(self) -> str:
        snapshot_path = f"{self.folder}/{SOURCE_SNAPSHOT}"
        return snapshot_path if exists(self.spark, snapshot_path) else self.folder

    def _checked_schema(self, table: str) -> StructType:
        stored_schema = self.spark.read.parquet(self.path(table)).schema
        stored_types = {field.name.lower(): field.dataType for field in stored_schema}
        required_columns = SYNCED_COLUMNS.get(table, SCHEMAS[table].names)
        errors = [
            f"{table}.{name} is missing"
            for name in required_columns
            if name not in stored_types
        ]
        expected_types = {
            name: resolve_source_type(table, name, stored_types[name])
            for name in SCHEMAS[table].names
            if name in stored_types
        }
        errors += [
            f"{table}.{name} should be {data_type.simpleString()} but is {stored_types[name].simpleString()}"
            for name, data_type in expected_types.items()
            if not _is_compatible_type(stored_types[name], data_type)
        ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))
        return StructType(
            [StructField(name, data_type) for name, data_type in expected_types.items()]
        )


def align_feed_id_types(
    feed: DataFrame, feed_name: str, source: DataFrame, id_columns: Mapping[str, str]
) -> DataFrame:
    """Cast the ids in ``feed`` to strings wherever ``source`` uses string ids.

    ``id_columns`` maps source column names to feed column names. Spark compares a string with a
    number numerically, so '035' would match 35. For the same reason, a string id in the feed is
    rejected if the source id is numeric.
    """
    for source_col, feed_col in id_columns.items():
        if dict(source.dtypes)[source_col] == "string":
            feed = feed.withColumn(feed_col, id_to_key(feed_col))
        elif dict(feed.dtypes)[feed_col] == "string":
            raise SchemaMismatchError(
                f"{feed_name}.{feed_col} is text but the source's {source_col} is not"
            )
    return feed


def _is_compatible_type(stored_type: DataType, expected_type: DataType) -> bool:
    type_names = stored_type.simpleString(), expected_type.simpleString()
    widenings = {("int", "bigint"), ("float", "double"), ("timestamp", "timestamp_ntz")}
    return type_names[0] == type_names[1] or type_names in widenings
