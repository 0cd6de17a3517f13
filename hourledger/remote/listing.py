"""A Spark data source for a record store, with filter pushdown to reduce the requests made."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
)

from hourledger.remote.files import TaskFolder
from hourledger.remote.pacing import RateLimit, RateLimiter
from hourledger.remote.tasks import ViewSegment, paginate_segment, parse_page_body
from hourledger.remote.transport import Transport

LISTING_SCHEMA = "entity string, view string, stretch_no int, page_no bigint, place int, record string"


class PageChain(NamedTuple):
    """A chain of page tokens. All fields but the last are columns that support filter pushdown."""

    entity: str
    view: str | None
    stretch_no: int
    stretch: str | None


class StoreConnection(NamedTuple):
    """Read settings, including all page ``chains`` and the shared ``schedules`` directory."""

    transport: Transport
    chains: Sequence[PageChain]
    pace: RateLimit
    attempts: int
    schedules: str


def make_store_data_source(
    format_name: str, connection: StoreConnection
) -> type[DataSource]:
    """Build a data source class that captures ``connection``, as options can only be strings."""

    class StoreSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return LISTING_SCHEMA

        def reader(self, schema: Any) -> StoreReader:
            return StoreReader(connection)

    return StoreSource


@dataclass
class Share(InputPartition):
    """An input partition holding the page chains assigned to one reader."""

    reader: int
    readers: int
    chains: Sequence[PageChain]


class StoreReader(DataSourceReader):
    """Reads the page chains that match the pushed filters, in parallel under one rate limit."""

    def __init__(self, connection: StoreConnection):
        self._connection = connection._replace(chains=())
        self._chains = list(connection.chains)

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Push down filters that prune whole chains, and return the rest for Spark to evaluate."""
        pushed_filters = [
            condition for condition in filters if _is_pushable_filter(condition)
        ]
        self._chains = [
            c
            for c in self._chains
            if all(_matches_filter(c, f) for f in pushed_filters)
        ]
        return [
            condition for condition in filters if not _is_pushable_filter(condition)
        ]

    def partitions(self) -> Sequence[Share]:
        num_readers = self._connection.pace.at_most(len(self._chains)).writers
        return [
            Share(reader, num_readers, self._chains[reader::num_readers])
            for reader in range(num_readers)
        ]

    def read(self, partition: Share) -> Iterator[tuple]:
        """Read a partition. Fail if incomplete, since missing records would be created again."""
        transport, _, rate_limit, max_attempts, schedules_dir = self._connection
        rate_limit = rate_limit._replace(writers=partition.readers)
        limiter = RateLimiter(
            rate_limit, partition.reader, schedules=TaskFolder(schedules_dir)
        )
        with closing(transport):
            for entity, view, segment_no, segment_name in partition.chains:
                segment, page = ViewSegment(entity, segment_name, 0, view), None
                for fetch in paginate_segment(
                    transport, segment, limiter, max_attempts
                ):
                    if page := parse_page_body(fetch):
                        page_key = entity, view, segment_no, fetch["page_no"]
                        for position, record in enumerate(page["records"]):
                            yield *page_key, position, json.dumps(record)
                if not page:
                    raise OSError(
                        f"stretch {segment_no} of the {entity} could not be read whole"
                    )


def _is_pushable_filter(condition: Filter) -> bool:
    is_supported = isinstance(
        condition, EqualTo | EqualNullSafe | In | IsNull | IsNotNull
    )
    return is_supported and condition.attribute in [
        (name,) for name in PageChain._fields[:-1]
    ]


def _matches_filter(chain: PageChain, condition: Filter) -> bool:
    value = getattr(chain, condition.attribute[0])
    match condition:
        case IsNull():
            return value is None
        case EqualNullSafe():
            return value == condition.value
        case EqualTo():
            return value is not None and value == condition.value
        case In():
            return value is not None and value in condition.value
    return value is not None
