"""Reconstruct the scan order of landed store responses from their page tokens alone.

A view is read in segments. Each segment starts with a page that needs no token, and every page
carries the token of the next. These chains are ordered by distributed list ranking, so no single
task has to traverse a whole segment.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.entities import ENTITIES
from hourledger.operators.joins import lookup
from hourledger.operators.list_ranking import rank_lists
from hourledger.operators.ordering import (
    sort_into_slices,
    apply_split_window,
    sum_before,
)
from hourledger.session import run_concurrently
from hourledger.sources.pages import (
    Scan,
    select_fetch_per_page,
    save_scan_records,
    save_parsed_fetches,
)
from hourledger.workspace import literal_table, materialize, save

ABANDONED = "abandoned"
LOST = "lost"
LAST = "last"
CYCLE = "cycle"
CONTINUED = "continued"

_SEGMENT_KEY = ["entity", "stretch_no"]
_PAGE_TOKEN_KEY = [*_SEGMENT_KEY, "page_token"]


class ChainScan(NamedTuple):
    """The ``pages`` from ``traverse_page_chains``, the resulting ``scan`` and its ``completeness``."""

    pages: DataFrame
    scan: Scan
    completeness: DataFrame


def ingest_page_chains(responses: DataFrame, folder: str) -> ChainScan:
    """Save the records of all reachable pages to ``folder``, by entity and with their scan order.

    Unreadable responses are quarantined with the reason. The ``completeness`` table marks an entity
    as not ``complete`` if any of its chains ends at a lost page or in a cycle.
    """
    parsed_fetches = save_parsed_fetches(responses, folder, *_SEGMENT_KEY)
    pages = save(
        traverse_page_chains(select_fetch_per_page(parsed_fetches, *_PAGE_TOKEN_KEY)),
        f"{folder}/pages",
    )
    reachable_pages = pages.filter(F.col("status") != ABANDONED).withColumnsRenamed(
        {
            "used_fetch_id": "fetch_id",
            "page_pos": "page_no",
            "first_scan_pos": "first_pos",
        }
    )
    fault = F.when(F.col("status") == LOST, "lost").when(
        F.col("status") == CYCLE, "broken"
    )
    faults = reachable_pages.select("entity", "page_no", fault.alias("fault")).dropna()
    scan, completeness = run_concurrently(
        responses.sparkSession,
        lambda: save_scan_records(parsed_fetches, reachable_pages, faults, folder),
        lambda: save(
            _summarize_completeness(reachable_pages), f"{folder}/completeness"
        ),
    )
    return ChainScan(pages, scan, completeness)


def traverse_page_chains(fetched_pages: DataFrame) -> DataFrame:
    """Compute the status and position of each page from ``select_fetch_per_page``.

    Pages that are reachable but were never fetched are included. A page is ``abandoned`` if it is
    unreachable, ``lost`` if it has no readable fetch, ``last`` if it has no next token, a ``cycle``
    if it links to itself or an earlier page, and ``continued`` otherwise. For a reachable page,
    ``page_pos`` and ``first_scan_pos`` count the entity's preceding pages and records.
    """
    pages = _build_page_graph(fetched_pages)
    is_head = F.col("page_token").isNull().alias("is_head")
    ranks = rank_lists(pages.select("node", "successor", is_head))

    sorted_pages = sort_into_slices(pages.join(ranks, "node"), *_SEGMENT_KEY, "rank")
    offsets = {
        "page_pos": sum_before(F.lit(1)),
        "first_scan_pos": sum_before(F.col("records")),
    }
    # No join skew: at most two reachable pages share a successor, and only where a cycle closes.
    positioned_pages = apply_split_window(sorted_pages, "entity", **offsets).join(
        ranks.toDF("successor", "next_rank"), "successor", "left"
    )
    status = (
        F.when(F.col("rank").isNull(), ABANDONED)
        .when(F.col("used_fetch_id").isNull(), LOST)
        .when(F.col("successor").isNull(), LAST)
        .when(F.col("next_rank") <= F.col("rank"), CYCLE)
        .otherwise(CONTINUED)
    )
    abandoned_pages = pages.filter("was_fetched").join(ranks, "node", "left_anti")
    return positioned_pages.unionByName(
        abandoned_pages, allowMissingColumns=True
    ).select(
        *_PAGE_TOKEN_KEY,
        "used_fetch_id",
        status.alias("status"),
        "page_pos",
        "records",
        "first_scan_pos",
    )


def _build_page_graph(fetched_pages: DataFrame) -> DataFrame:
    """Return every fetched or requestable page as a ``node`` with its ``successor``."""

    def build_join_key(token_col: str) -> Column:
        return F.struct(*_SEGMENT_KEY, F.col(token_col).alias("token")).alias("address")

    requestable_token = F.explode(F.array(F.lit(None), "next_token")).alias(
        "page_token"
    )
    pages = (
        fetched_pages.withColumn("was_fetched", F.lit(True))
        .unionByName(
            fetched_pages.select(*_SEGMENT_KEY, requestable_token),
            allowMissingColumns=True,
        )
        .groupBy(*_PAGE_TOKEN_KEY)
        .agg(
            F.max("was_fetched").alias("was_fetched"),
            F.max("fetch_id").alias("used_fetch_id"),
            F.zeroifnull(F.max("size")).cast("long").alias("records"),
            F.max("next_token").alias("next_token"),
        )
    )
    pages = materialize(
        pages.withColumn("node", F.monotonically_increasing_id()), "pages"
    )
    successors = pages.dropna(subset="page_token").select(
        build_join_key("page_token"), F.col("node").alias("successor")
    )
    linked_pages = lookup(
        pages.select("*", build_join_key("next_token")),
        successors,
        "address",
        row_id="node",
    )
    return materialize(linked_pages.drop("address", "next_token"), "linked-pages")


def _summarize_completeness(reachable_pages: DataFrame) -> DataFrame:
    entity_names = literal_table(
        reachable_pages.sparkSession, "entity string", [(e.name,) for e in ENTITIES]
    )
    counts = reachable_pages.groupBy("entity").agg(
        F.count("*").alias("pages"),
        F.sum("records").alias("records"),
        F.count_if(F.col("status") == LOST).alias("lost_pages"),
        F.count_if(F.col("status") == CYCLE).alias("cycles"),
    )
    is_complete = F.col("lost_pages") + F.col("cycles") == 0
    return (
        entity_names.join(counts, "entity", "left")
        .fillna(0)
        .withColumn("complete", is_complete)
    )
