"""Test top-k inner product search against a brute-force reference."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from hourledger.llm import search
from hourledger.llm.queries import nearest_vectors
from hourledger.llm.search import BlockIndex, quantize, top_inner_products
from tests.llm.corpora import load_sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, sample_dir


def make_quantized_vectors_df(spark, rows):
    embeddings_df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return quantize(with_conflicting_columns(embeddings_df))


def reference_top_k(rows, query_ids, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id in sorted(query_ids):
        scored = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_handles_ties_duplicates_and_ragged_vectors_across_tiles(large_spark):
    rng = Random(12)
    rows = [
        (vec_id, [rng.randint(-2, 2) / 256 for _ in range(rng.choice([0, 2, 4, 4, 4]))])
        for vec_id in range(-100, 200)
    ] + [(vec_id, [0.01, -0.01, 0.0, 0.0]) for vec_id in range(200, 350)]
    invalid_embeddings = [None, [None, 1.0], [math.nan], [-math.inf], [1e300, math.nan]]
    edge_case_rows = [*enumerate(invalid_embeddings, 700), (None, [9.0]), rows[0]]
    vectors_df = make_quantized_vectors_df(large_spark, rows + edge_case_rows)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        5,
        block_size=4,
        shard_size=100,
        group_size=20,
    )
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 7 == 0]
    assert collect_sorted_rows(result_df) == list(reference_top_k(rows, query_ids, 5))


def test_returns_all_candidates_with_exact_large_scores_when_fewer_than_k(spark):
    rows = [(1, [1e7, 1 / 256]), (2, [1e7, 1 / 256]), (3, [1e7, 2 / 256])]
    vectors_df = make_quantized_vectors_df(spark, rows)
    result_df = top_inner_products(vectors_df, vectors_df, 5)
    assert collect_sorted_rows(result_df) == list(reference_top_k(rows, [1, 2, 3], 5))


def test_accepts_large_components_when_returned_scores_do_not_overflow(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.0]),
        (2, [2e7, 0.0]),
        (50, [0.0, 2e7]),
        (7, [0.0, -1e16]),
    ]
    vectors_df = make_quantized_vectors_df(spark, rows)
    result_df = top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, 3)
    assert collect_sorted_rows(result_df) == list(reference_top_k(rows, [0, 50], 3))


@pytest.mark.parametrize(
    ("x", "what"), [(1e300, "component"), (1e9, "score"), (-1e9, "score")]
)
def test_raises_on_int64_overflow(spark, x, what):
    vectors_df = make_quantized_vectors_df(spark, [(1, [1e9]), (2, [x])])
    with pytest.raises(SparkRuntimeException, match=f"{what} .*does not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df, 1).collect()


def test_returns_no_rows_without_candidate_pairs(spark):
    single_df = make_quantized_vectors_df(spark, [(1, [1.0])])
    empty_df = make_quantized_vectors_df(spark, [])
    for queries_df, vectors_df in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ):
        assert top_inner_products(queries_df, vectors_df, 5).isEmpty()


def test_prunes_most_shards_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_tiles = search._tiles
    probe_counts = []
    points = rng.normal(size=(30, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.03, (3000, 16)
    )
    rows = list(zip(rng.permutation(3000).tolist(), points.tolist()))

    def tiles_spy(probes_df, sharded_df, group_size):
        probe_counts.append(
            (probes_df.count(), sharded_df.select("shard").distinct().count())
        )
        return original_tiles(probes_df, sharded_df, group_size)

    monkeypatch.setattr(search, "_tiles", tiles_spy)
    vectors_df = make_quantized_vectors_df(spark, rows)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, shard_size=64
    )
    assert collect_sorted_rows(result_df) == list(
        reference_top_k(rows, range(0, 3000, 50), 5)
    )
    (first_pass_probes, num_shards), (second_pass_probes, _) = probe_counts
    assert (
        first_pass_probes == 60
        and first_pass_probes + second_pass_probes < 60 * num_shards / 10
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (32, 16))
    vectors = (
        np.repeat(centroids, 128, axis=0) + rng.integers(-3, 4, (4096, 16))
    ).astype(float)
    ids = rng.permutation(4096)
    index = BlockIndex(ids, vectors, block_size=8)
    queries = vectors[::128]
    top_k = index.search(queries, 5)
    for query, actual_ids, actual_scores in zip(queries, top_k.ids, top_k.scores):
        scores = vectors @ query
        top_indices = np.lexsort((ids, -scores))[:5]
        assert list(zip(actual_ids, actual_scores)) == list(
            zip(ids[top_indices], scores[top_indices])
        )
    assert index.blocks_scored < len(queries) * 512 / 5


def test_breaking_ties_among_duplicate_vectors_scores_few_blocks():
    ids = np.random.default_rng(1).permutation(4096)
    index = BlockIndex(ids, np.ones((4096, 4)), block_size=8)
    top_k = index.search(np.ones((2, 4)), 3, excluded=np.array([1, 4000]))
    assert top_k.ids.tolist() == [[0, 2, 3], [0, 1, 2]]
    assert index.blocks_scored < 2 * 512 / 20


def test_nearest_vectors_matches_reference_on_sample_data(spark):
    rows = [(row["vec_id"], row["embedding"]) for row in load_sample_rows("embeddings")]
    expected = reference_top_k(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], 5
    )
    assert collect_sorted_rows(nearest_vectors(spark, sample_dir("sf0.001"))) == list(
        expected
    )
