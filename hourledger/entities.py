"""Synced entities: the key, field mappings and write order of each destination table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATE = "update"
CREATE = "create"
KEEP = "keep"
WRITE_ORDER = (UPDATE, CREATE)


@dataclass(frozen=True)
class Field:
    """A sync-managed field, mapping a table column to its label in the record store."""

    column: str
    label: str
    create_only: bool = False
    is_link: bool = False


@dataclass(frozen=True)
class Entity:
    """A destination table. Columns outside ``fields`` are user-managed and never written."""

    name: str
    table: str
    key: str
    name_column: str
    fields: tuple[Field, ...]
    sort_column: str
    descending: bool = False

    def order(self, collation: str | None = None) -> list[Column]:
        """Return the sort expressions that define the write order of source rows.

        Nulls sort as the greatest value, and ties are broken by source id. Names are compared as
        bytes unless a ``collation`` such as ``UNICODE`` is given.
        """
        sort_key = F.col(self.sort_column)
        if collation and self.sort_column == self.name_column:
            sort_key = F.collate(sort_key, collation)
        sort_order = (
            sort_key.desc_nulls_first()
            if self.descending
            else sort_key.asc_nulls_last()
        )
        return [sort_order, F.asc("source_id")]

    def fields_for(self, action: str) -> list[Field]:
        return [
            field for field in self.fields if action == CREATE or not field.create_only
        ]

    @property
    def value_columns(self) -> list[str]:
        """The updatable columns: all mapped columns except the key."""
        return [field.column for field in self.fields if field.column != self.key]

    @property
    def common_names(self) -> dict[str, str]:
        """Aliases of the key and name columns in tables that hold both entities."""
        return {self.key: "record_key", self.name_column: "name"}

    @property
    def links_to_clients(self) -> bool:
        return any(field.is_link for field in self.fields)

    def without(self, *columns: str) -> Entity:
        """Return a copy without the given mapped columns, so that a sync does not write them."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.column not in columns)
        )


# The labels are the record store's own field names.
CLIENTS = Entity(
    name="clients",
    table="dest_clients",
    key="client_id",
    name_column="name",
    fields=(
        Field("name", "Name"),
        Field("client_id", "client_id"),
        Field("is_active", "Is Active?"),
    ),
    sort_column="name",
)
PROJECTS = Entity(
    name="projects",
    table="dest_projects",
    key="project_id",
    name_column="project_name",
    fields=(
        Field("project_id", "project_id", create_only=True),
        Field("project_name", "Project Name"),
        Field("client_record_id", "Client Name", is_link=True),
        Field("is_active", "Is Active?"),
        Field("client_id", "client_id"),
        Field("total_cost", "total_cost"),
        Field("total_billing", "total_billing"),
    ),
    sort_column="created_at",
    descending=True,
)
NOTES = Field("notes", "Notes")

TOTALS = ("total_cost", "total_billing")
PROJECT_DETAILS = PROJECTS.without(*TOTALS)
ENTITIES = (CLIENTS, PROJECTS)


def union_entities(clients: DataFrame, projects: DataFrame) -> DataFrame:
    """Union both tables with a leading ``entity`` column, filling missing columns with null."""
    clients = clients.select(F.lit(CLIENTS.name).alias("entity"), "*")
    projects = projects.select(F.lit(PROJECTS.name).alias("entity"), "*")
    return clients.unionByName(projects, allowMissingColumns=True)


def build_per_entity(build: Callable[[Entity], DataFrame]) -> DataFrame:
    """Build a DataFrame for each entity and union the results."""
    return union_entities(build(CLIENTS), build(PROJECTS))


def with_common_names(df: DataFrame, entity: Entity) -> DataFrame:
    """Rename the key and name columns to ``record_key`` and ``name`` for cross-entity unions."""
    return df.withColumnsRenamed(entity.common_names)
