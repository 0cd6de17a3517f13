"""The interface that sync destinations implement."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourledger.entities import CLIENTS, Entity
from hourledger.operators.matching import with_client_links
from hourledger.operators.mutations import MutationPlan


class Destination(ABC):
    """Base class for sync destinations.

    Subclasses must implement ``read`` and ``write``, and may override the other methods to take
    advantage of their storage layout.
    """

    @abstractmethod
    def read(self, entity: Entity) -> DataFrame:
        """Return a snapshot of the entity's current records. Later writes must not affect it."""

    @abstractmethod
    def write(self, mutations: MutationPlan) -> None:
        """Apply the updates, then the creates, blocking until both are complete."""

    def write_all(self, plans: Sequence[MutationPlan]) -> None:
        """Apply, in order, mutation plans that were computed together."""
        for mutations in plans:
            self.write(mutations)

    def candidates(self, entity: Entity) -> DataFrame:
        """Return a superset of the records that can be matched by key."""
        return self.read(entity)

    def with_links(self, project_rows: DataFrame) -> DataFrame:
        """Add ``client_record_id``, the ID of each project's matching client record, or null."""
        return with_client_links(project_rows, self.candidates(CLIENTS))
