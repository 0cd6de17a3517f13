"""Order an entity's updates and creates and split them into batches."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.entities import CREATE, UPDATE, WRITE_ORDER, Entity
from hourledger.operators.ordering import with_list_positions

# Maximum number of records the store accepts per write call.
BATCH_SIZE = 10


@dataclass(frozen=True)
class MutationPlan:
    """Matched source rows, each numbered with its ``position`` within its action.

    The plan is materialized, so writes to the destination cannot change it.
    """

    entity: Entity
    numbered: DataFrame
    counts: Counter[str]
    batch_size: int = BATCH_SIZE

    @classmethod
    def plan(
        cls,
        matched_df: DataFrame,
        entity: Entity,
        batch_size: int = BATCH_SIZE,
        collation: str | None = None,
    ) -> MutationPlan:
        """Build a plan by sorting rows with an ``action`` column into the entity's write order."""
        numbered_df, counts = with_list_positions(
            matched_df, "action", entity.order(collation)
        )
        return cls(entity, numbered_df, counts, batch_size)

    def rows(self, action: str | None = None) -> DataFrame:
        """Return the mutations for one or both actions, with a 0-based ``batch_no`` per action."""
        batch_no = F.call_function("div", F.col("position") - 1, F.lit(self.batch_size))
        mutations = self.numbered.withColumn("batch_no", batch_no)
        return mutations.filter(F.col("action") == action) if action else mutations

    def batches(self, member: Column, action: str | None = None) -> DataFrame:
        """Return one row per batch, collecting ``member`` into a ``members`` array ordered by position."""
        members_with_position = F.collect_list(
            F.struct("position", member.alias("member"))
        )
        return (
            self.rows(action)
            .groupBy("action", "batch_no")
            .agg(F.sort_array(members_with_position)["member"].alias("members"))
        )

    def calls(self, action: str | None = None) -> int:
        """Return the number of write calls needed for one or both actions."""
        actions = [action] if action else WRITE_ORDER
        return sum(-(-self.counts[name] // self.batch_size) for name in actions)

    def only(self, action: str) -> MutationPlan:
        """Return a plan containing only the mutations for ``action``."""
        return self._shortened(Counter({action: self.counts[action]}))

    def first_calls(self, max_calls: int) -> MutationPlan:
        """Truncate the plan to at most ``max_calls`` write calls, taking updates before creates."""
        create_calls = max(max_calls - self.calls(UPDATE), 0)
        row_limits = Counter(
            {
                UPDATE: max_calls * self.batch_size,
                CREATE: create_calls * self.batch_size,
            }
        )
        return self._shortened(self.counts & row_limits)

    def _shortened(self, counts: Counter[str]) -> MutationPlan:
        max_position = F.when(F.col("action") == UPDATE, counts[UPDATE]).otherwise(
            counts[CREATE]
        )
        truncated_df = self.numbered.filter(F.col("position") <= max_position)
        return replace(self, numbered=truncated_df, counts=counts)
