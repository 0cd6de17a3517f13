"""Validate the source tables and extract the rows to sync."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.entities import CLIENTS, ENTITIES, PROJECT_DETAILS, PROJECTS, Entity
from hourledger.errors import DuplicateIdsError, SchemaMismatchError
from hourledger.operators.financials import project_totals, synced_projects, with_totals
from hourledger.operators.matching import client_rows, project_rows
from hourledger.session import run_concurrently
from hourledger.sources.tables import Tables

SourceFrames = dict[Entity, DataFrame]

_REQUIRED_TABLES = {
    CLIENTS: ["src_clients"],
    PROJECT_DETAILS: ["src_clients", "src_projects"],
    PROJECTS: ["src_clients", "src_projects", "time_entries"],
}
_FOREIGN_KEYS = {
    "src_projects": ("client_id", "src_clients"),
    "time_entries": ("project_id", "src_projects"),
}


def extract(tables: Tables, *entities: Entity) -> SourceFrames:
    """Validate the source and return the rows of each entity (clients and projects by default)."""
    entities = entities or ENTITIES
    validate_source(tables, *entities)
    return {entity: source_rows(tables, entity) for entity in entities}


def source_rows(tables: Tables, entity: Entity) -> DataFrame:
    """Return all clients or all synced projects. ``PROJECT_DETAILS`` reads no time entries."""
    if entity is CLIENTS:
        return client_rows(tables.clients)
    projects_df = synced_projects(tables.projects, tables.clients)
    if entity is PROJECTS:
        projects_df = with_totals(projects_df, project_totals(tables.entries))
    return project_rows(projects_df)


def source_id_from_key(tables: Tables, entity: Entity, key_column: str) -> Column:
    """Cast a key written by the sync back to the source id type. String ids are unchanged."""
    source_df = tables.clients if entity is CLIENTS else tables.projects
    return F.col(key_column).cast(source_df.schema["id"].dataType)


def validate_source(tables: Tables, *entities: Entity) -> None:
    """Check required columns, foreign key types, and uniqueness of client and project ids."""
    table_names = sorted(
        {name for entity in entities for name in _REQUIRED_TABLES[entity]}
    )
    tables.require(*table_names)
    for name in _FOREIGN_KEYS.keys() & table_names:
        column, parent = _FOREIGN_KEYS[name]
        # Spark implicitly casts strings when comparing them to numbers, so '035' would match 35.
        if (
            tables.read(name).schema[column].dataType
            != tables.read(parent).schema["id"].dataType
        ):
            raise SchemaMismatchError(
                f"{name}.{column} and {parent}.id must have the same type"
            )
    checks = [
        partial(require_unique_ids, tables.read(name), name)
        for name in table_names
        if name != "time_entries"
    ]
    run_concurrently(tables.spark, *checks)


def require_unique_ids(rows: DataFrame, table: str) -> None:
    id_counts_df = rows.groupBy("id").count()
    if invalid_rows := id_counts_df.filter(
        (F.col("count") > 1) | F.col("id").isNull()
    ).take(5):
        raise DuplicateIdsError(
            f"{table} has repeated or null ids, among them {[r.id for r in invalid_rows]}"
        )
