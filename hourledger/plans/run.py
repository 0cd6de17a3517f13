"""A single sync run, shared by table and remote store destinations.

Each source row is upserted: it updates the record with a matching key or creates a new one. Only
mapped fields are written and nothing is deleted. An interrupted run is safe to restart: it
rereads the destination, matches the records already created and creates the rest.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import (
    CLIENTS,
    CREATE,
    UPDATE,
    Entity,
    build_per_entity,
    with_common_names,
)
from hourledger.errors import CallBudgetExceededError, MissingRecordKeyError
from hourledger.operators.matching import (
    drop_noop_updates,
    compare_records,
    match_records,
    visible,
)
from hourledger.operators.mutations import BATCH_SIZE, MutationPlan
from hourledger.plans.extract import SourceFrames
from hourledger.session import run_concurrently
from hourledger.sinks.destination import Destination
from hourledger.workspace import literal_table, save

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncOptions:
    """Configuration for a sync run.

    Attributes:
        skip_keyless: Report visible records with a null key and continue. By default they fail the
            run before any write, since each may be a client or project about to be duplicated.
        link_new_clients: Link projects to clients created in the same run. By default links are
            resolved before any write, and the next run backfills the missing ones.
        changed_only: Update only changed records, and send only their changed fields.
        max_calls: Raise ``CallBudgetExceededError`` if batches remain after this many calls. With
            ``changed_only``, each such run resumes where the previous one stopped.
        batch_size: Number of records per batch.
        name_collation: Collation for sorting client names, such as ``UNICODE``; binary by default.
    """

    skip_keyless: bool = False
    link_new_clients: bool = False
    changed_only: bool = False
    max_calls: int | None = None
    batch_size: int = BATCH_SIZE
    name_collation: str | None = None


LENIENT_OPTIONS = SyncOptions(skip_keyless=True)


@dataclass(frozen=True)
class EntityReport:
    """Counts of records read and mutations submitted to the destination for one entity."""

    entity: str
    records_read: int
    keyless: int
    updates: int
    creates: int


def sync(
    spark: SparkSession,
    source: SourceFrames,
    destination: Destination,
    options: SyncOptions = SyncOptions(),
) -> list[EntityReport]:
    """Write client updates, client creates, project updates and project creates, in that order."""
    entities = sorted(source, key=lambda entity: entity.links_to_clients)
    record_counts = _validate_keys(
        destination, dict.fromkeys([CLIENTS, *entities]), options
    )
    planners = [
        partial(plan_entity, source[e], e, destination, options) for e in entities
    ]
    if options.link_new_clients:
        # Use a generator so that projects are planned only after the clients are written.
        stages = ([planner()] for planner in planners)
    else:
        stages = [run_concurrently(spark, *planners)]

    reports = []
    remaining_calls = math.inf if options.max_calls is None else options.max_calls
    for plans in stages:
        capped_plans = []
        for plan in plans:
            within_budget = plan.calls() <= remaining_calls
            capped_plans.append(
                plan if within_budget else plan.first_calls(max(remaining_calls, 0))
            )
            remaining_calls -= plan.calls()
        destination.write_all(capped_plans)
        if remaining_calls < 0:
            raise CallBudgetExceededError(f"stopped after {options.max_calls} calls")
        for plan in plans:
            write_counts = {
                "updates": plan.counts[UPDATE],
                "creates": plan.counts[CREATE],
            }
            reports.append(
                EntityReport(**record_counts[plan.entity.name].asDict(), **write_counts)
            )
            log.info("synced %s", reports[-1])
    return reports


def save_report(
    spark: SparkSession,
    reports: list[EntityReport],
    destination: Destination,
    folder: str,
) -> None:
    """Write a completed run's ``counts`` table and its ``skipped`` table of null-key records."""

    def get_keyless_records(entity: Entity) -> DataFrame:
        records_df = with_common_names(visible(destination.read(entity)), entity)
        return records_df.filter(F.col("record_key").isNull()).select(
            "record_id", "scan_pos", "name"
        )

    run_concurrently(
        spark,
        lambda: save_counts(spark, reports, folder),
        lambda: save(build_per_entity(get_keyless_records), f"{folder}/skipped"),
    )


def save_counts(spark: SparkSession, reports: list[EntityReport], folder: str) -> None:
    """Write the ``counts`` table of a run's report without reading the destination."""
    schema = "entity string, records_read bigint, keyless bigint, updates bigint, creates bigint"
    save(
        literal_table(spark, schema, [astuple(report) for report in reports]),
        f"{folder}/counts",
    )


def plan_entity(
    rows: DataFrame,
    entity: Entity,
    destination: Destination,
    options: SyncOptions = SyncOptions(),
) -> MutationPlan:
    """Plan an update or create for each source row against the destination's current state."""
    if entity.links_to_clients:
        rows = destination.with_links(rows)
    candidates_df = destination.candidates(entity)
    if options.changed_only:
        matched_df = drop_noop_updates(
            compare_records(rows, candidates_df, entity), entity
        )
    else:
        matched_df = match_records(rows, candidates_df, entity)
    return MutationPlan.plan(
        matched_df, entity, options.batch_size, options.name_collation
    )


def _validate_keys(
    destination: Destination, entities: Iterable[Entity], options: SyncOptions
) -> dict[str, Row]:
    count_dfs = [
        visible(destination.read(entity)).agg(
            F.lit(entity.name).alias("entity"),
            F.count("*").alias("records_read"),
            F.count_if(F.col(entity.key).isNull()).alias("keyless"),
        )
        for entity in entities
    ]
    record_counts = {
        row.entity: row for row in reduce(DataFrame.unionByName, count_dfs).collect()
    }
    if keyless_counts := {
        name: row.keyless for name, row in record_counts.items() if row.keyless
    }:
        if not options.skip_keyless:
            raise MissingRecordKeyError(
                f"visible records without a key: {keyless_counts}"
            )
        log.warning("skipping visible records without a key: %s", keyless_counts)
    return record_counts
