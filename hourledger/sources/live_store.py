"""Query a live record store as a table, without landing its pages first.

The table has one row per listed record. Its ``view`` column acts like a partition column: it holds
the name of the listed view, or null for a full-table listing. Filters on ``view``, ``entity`` and
``stretch_no`` are pushed down to the store, so excluded records are never fetched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.entities import ENTITIES, Entity
from hourledger.operators.ordering import with_position
from hourledger.remote.listing import PageChain, StoreConnection, make_store_data_source
from hourledger.remote.pacing import RateLimit
from hourledger.remote.transport import Transport
from hourledger.session import get_task_slots
from hourledger.sources.pages import to_destination_table, parse_records
from hourledger.workspace import new_scratch_path, materialize

# Spark rejects Python data sources with filter pushdown unless this is on. Other reads are unaffected.
_FILTER_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"


class LiveStore:
    """Registers a store as a ``spark.read`` data source named ``format``. ``views`` lists its views."""

    def __init__(
        self,
        spark: SparkSession,
        transport: Transport,
        views: Sequence[str] = (),
        pace: RateLimit = RateLimit(),
        attempts: int = 5,
    ):
        self.spark = spark
        self.format = f"record_store_{uuid.uuid4().hex[:12]}"
        chains = [
            PageChain(entity.name, view, segment_no, segment)
            for entity in ENTITIES
            for view in (None, *views)
            for segment_no, segment in enumerate(
                transport.stretches(entity.name) or [None]
            )
        ]
        pace = pace.at_most(get_task_slots(spark))
        schedules_path = new_scratch_path(spark, "schedules")
        connection = StoreConnection(transport, chains, pace, attempts, schedules_path)
        spark.conf.set(_FILTER_PUSHDOWN_SETTING, "true")
        spark.dataSource.register(make_store_data_source(self.format, connection))

    def records(self) -> DataFrame:
        """Return the ``parse_records`` columns plus sort keys ``stretch_no``, ``page_no``, ``place``.

        Every action re-reads the store. Use a separate DataFrame for each side of a join or union,
        since Spark keeps one set of pushed filters per DataFrame.
        """
        raw_df = self.spark.read.format(self.format).load()
        # Always push a filter; otherwise Spark would reuse the previous query's filters.
        return parse_records(raw_df.filter(F.col("entity").isNotNull()), "record")

    def snapshot(self, entity: Entity, view: str) -> DataFrame:
        """Return the entity's destination table: visible records in view order, then hidden ones."""

        def read_listing(view_name: str | None) -> DataFrame:
            predicate = (F.col("entity") == entity.name) & F.col("view").eqNullSafe(
                view_name
            )
            return materialize(self.records().filter(predicate), "listing")

        visible_df = read_listing(view)
        hidden_df = read_listing(None).join(visible_df, "record_id", "left_anti")
        combined_df = visible_df.unionByName(hidden_df).withColumn(
            "in_view", F.col("view").isNotNull()
        )
        positioned_df = with_position(
            combined_df, F.desc("in_view"), "stretch_no", "page_no", "place"
        )
        return to_destination_table(
            positioned_df.withColumn("scan_pos", F.col("position") - 1), entity
        )
