"""Control totals: record counts and monetary sums collected while a run writes its output.

The metrics are observed in the write stage, so they need no extra scan. Spark only collects them
from successful task attempts, and a failed write is retried with a new observation, so failed
attempts are never counted.
"""

from __future__ import annotations

import logging
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import CREATE, KEEP, TOTALS, UPDATE, Entity
from hourledger.functions.money import as_money, exact_sum, finite_or_null
from hourledger.operators.mutations import MutationPlan
from hourledger.sinks.record_tables import RecordTables, apply_mutations
from hourledger.sources.tables import Tables
from hourledger.workspace import literal_table

log = logging.getLogger(__name__)

_ACTIONS = UPDATE, CREATE, KEEP
_EMPTY_METRICS = {
    "records": 0,
    "unlinked": 0,
    "null_totals": 0,
    **dict.fromkeys(TOTALS),
}
_SCHEMA = (
    "entity string, action string, records bigint, unlinked bigint, null_totals bigint, "
    "total_cost double, total_billing double"
)


class AuditedTables(RecordTables):
    """Record tables that collect metrics on each write and try it up to ``attempts`` times.

    A table is written even if the plan is empty, since unchanged records are also counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snapshot: Tables | None = None,
        attempts: int = 2,
    ):
        super().__init__(spark, folder, snapshot)
        self.attempts = attempts
        self._observed: dict[str, dict] = {}

    def write(self, mutations: MutationPlan) -> None:
        entity = mutations.entity
        records = apply_mutations(self.read(entity), mutations)
        for attempt in count(1):
            observation = Observation()
            try:
                self.store(
                    records.observe(observation, *_build_observation_metrics(entity)),
                    entity,
                )
            except (Py4JJavaError, PySparkException):
                if attempt >= self.attempts:
                    raise
                log.warning("writing the %s failed; trying again", entity.name)
            else:
                self._observed[entity.name] = observation.get
                return

    def control_totals(self) -> DataFrame:
        """Return the metrics from each table's last write, with one row per action.

        ``unlinked`` counts projects without a client link, and ``null_totals`` counts projects
        where either total is null. Sums ignore non-finite values and are null if no values remain.
        """
        rows = [
            (entity, action, *_get_action_metrics(action, metrics))
            for entity, metrics in self._observed.items()
            for action in _ACTIONS
        ]
        return literal_table(self.spark, _SCHEMA, rows)


def _build_observation_metrics(entity: Entity) -> list[Column]:
    """Build separate metric columns per action, since observations do not support grouping."""
    return [
        aggregate.alias(f"{action}_{name}")
        for action in _ACTIONS
        for name, aggregate in _build_aggregates(
            entity, F.col("action") == action
        ).items()
    ]


def _get_action_metrics(action: str, metrics: dict) -> list:
    return [
        metrics.get(f"{action}_{name}", default)
        for name, default in _EMPTY_METRICS.items()
    ]


def _build_aggregates(entity: Entity, condition: Column) -> dict[str, Column]:
    aggregates = {"records": F.count_if(condition)}
    if entity.links_to_clients:
        cost, billing = map(F.col, TOTALS)
        aggregates["unlinked"] = F.count_if(
            condition & F.col("client_record_id").isNull()
        )
        aggregates["null_totals"] = F.count_if(
            condition & (cost.isNull() | billing.isNull())
        )
        aggregates |= {
            name: as_money(exact_sum(F.when(condition, finite_or_null(name))))
            for name in TOTALS
        }
    return aggregates
