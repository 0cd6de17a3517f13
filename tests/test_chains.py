"""Test list ranking and response ordering by pagination token. All responses are synthetic."""

from random import Random

import pytest

from hourledger.entities import CLIENTS
from hourledger.errors import IncompleteScanError
from hourledger.operators import list_ranking
from hourledger.operators.list_ranking import rank_lists
from hourledger.sources.chains import ingest_page_chains
from tests.stores import page
from tests.support import make_df, collect_sorted_rows

NODES_SCHEMA = "node long, successor long, is_head boolean"


def records(*client_ids, offset=None):
    return page(*[(f"rec{n}", {"client_id": n}) for n in client_ids], offset=offset)


def test_ranks_match_sequential_traversal_with_merges_cycles_and_skew(large_spark):
    rng = Random(1)
    successors = {n: rng.choice([7, n + 1, rng.randrange(400)]) for n in range(399)}
    successors |= {node: node + 1 for node in range(100, 120)} | {399: None, 50: None}
    heads, expected = {3, 100, 200, 399}, {}
    for node in heads:
        steps = 0
        while node is not None and steps < expected.get(node, len(successors)):
            expected[node], node, steps = steps, successors[node], steps + 1

    nodes_df = make_df(
        large_spark,
        NODES_SCHEMA,
        [(*edge, edge[0] in heads) for edge in successors.items()],
    )
    assert collect_sorted_rows(rank_lists(nodes_df)) == sorted(expected.items())


def test_join_count_is_logarithmic_in_chain_length(spark, monkeypatch):
    order = Random(2).sample(range(4000), 4000)
    joins = []
    original_lookup = list_ranking.lookup

    def lookup_spy(*args, **kwargs):
        joins.append(args)
        return original_lookup(*args, **kwargs)

    monkeypatch.setattr(list_ranking, "lookup", lookup_spy)
    rows = zip(order, [*order[1:], None], [True] + [False] * 3999)
    assert collect_sorted_rows(
        rank_lists(make_df(spark, NODES_SCHEMA, rows)), "rank", "node"
    ) == list(enumerate(order))
    assert len(joins) == 12


def test_pages_are_ordered_and_classified_by_pagination_token(spark, tmp_path):
    responses = [
        (1, "clients", 5, "b", 200, records(5, offset="a")),
        (2, "clients", 5, None, 200, records(4, offset="a")),
        (3, "clients", 5, "a", 200, records(offset="b")),
        (4, "clients", 2, "a", 200, records(9, offset="old")),
        (5, "clients", 2, "a", 200, records(3)),
        (6, "clients", 2, "a", 200, records(8)[:-2]),
        (7, "clients", 2, None, 200, records(1, 2, offset="a")),
        (8, "clients", 2, "old", 200, records(7, 7, offset="nowhere")),
        (9, "clients", 7, None, 200, records(6, offset="unasked")),
        (10, "clients", 9, "headless", 503, None),
        (11, "projects", 0, None, 200, records()),
        (12, "tasks", 0, None, 200, records(1)),
    ]
    pages_df, scan, completeness_df = ingest_page_chains(
        make_df(spark, "store_replies", responses), str(tmp_path)
    )

    assert collect_sorted_rows(pages_df) == [
        ("clients", 2, None, 7, "continued", 0, 2, 0),
        ("clients", 2, "a", 5, "last", 1, 1, 2),
        ("clients", 2, "old", 8, "abandoned", None, 2, None),
        ("clients", 5, None, 2, "continued", 2, 1, 3),
        ("clients", 5, "a", 3, "continued", 3, 0, 4),
        ("clients", 5, "b", 1, "cycle", 4, 1, 4),
        ("clients", 7, None, 9, "continued", 5, 1, 5),
        ("clients", 7, "unasked", None, "lost", 6, 0, 6),
        ("clients", 9, None, None, "lost", 7, 0, 6),
        ("clients", 9, "headless", None, "abandoned", None, 0, None),
        ("projects", 0, None, 11, "last", 0, 0, 0),
    ]
    assert collect_sorted_rows(scan.of(CLIENTS), "scan_pos", "client_id") == [
        (n, str(n + 1)) for n in range(6)
    ]
    quarantined_rows = collect_sorted_rows(scan.quarantine, "fetch_id", "problem")
    assert quarantined_rows == [(6, "malformed"), (10, "error_status")]
    assert collect_sorted_rows(completeness_df) == [
        ("clients", 8, 6, 2, 1, False),
        ("projects", 1, 0, 0, 0, True),
    ]
    with pytest.raises(IncompleteScanError, match="clients page 4 is broken"):
        scan.require_complete()
