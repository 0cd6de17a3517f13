"""Test embedding links against brute force and cosine estimates against theoretical bounds."""

import math

import numpy as np
import pytest

from hourledger.llm.near_vectors import Nearness, link_near_vectors, links
from hourledger.llm.near_vectors.codes import LEFT, RIGHT, Quantizer, normalize_rows
from hourledger.llm.near_vectors.routing import Bands
from hourledger.llm.queries import near_vectors
from tests.llm.corpora import load_sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, sample_dir


def make_embeddings_df(spark, rows):
    rows = [
        (vec_id, None if v is None else list(v), label) for vec_id, v, label in rows
    ]
    df = make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    return with_conflicting_columns(df.repartition(3))


def reference_links(rows):
    """Compute link counts and components by brute force for nonzero vectors of equal dimension."""
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & (
        labels == labels[:, None]
    )
    component_ids = ids
    while (
        (updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = updated_ids
    columns = ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids
    return sorted(zip(*(column.tolist() for column in columns)))


def rotate_to_cosine(rng, unit_vectors, cosine):
    """Rotate each row in a random direction to the given cosine similarity with its original."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    cosine = np.reshape(cosine, (-1, 1))
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def numbered(rng, vectors, labels):
    return list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors, labels))


@pytest.mark.parametrize("cosine", [0.0, 0.93])
def test_estimates_are_unbiased_with_predicted_standard_deviation(cosine):
    pair = np.array(
        [[1.0] + [0.0] * 23, [cosine, math.sqrt(1 - cosine**2)] + [0.0] * 22]
    )
    z_scores = []
    for seed in range(600):
        quantizer = Quantizer(24, seed)
        codes = quantizer.encode(pair)
        factors = codes["factors"][0, LEFT], codes["factors"][1, RIGHT]
        error = quantizer.estimates(codes[:1], codes[1:])[0, 0] - cosine
        z_scores.append(error / quantizer.deviations(*factors, cosine))
    assert np.mean(z_scores) == pytest.approx(0, abs=0.15)
    assert np.std(z_scores) == pytest.approx(1, abs=0.1)


def test_bounds_keep_all_near_pairs_with_few_false_positives():
    rng = np.random.default_rng(0)
    quantizer = Quantizer(64, 0)
    unit_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    left = quantizer.encode(unit_vectors)
    right = quantizer.encode(rotate_to_cosine(rng, unit_vectors, 0.93))
    a, b = quantizer.may_reach(left, right, 0.93, sigmas=5)
    assert (a == b).sum() == 2000 and (a != b).sum() < 5


def test_bands_maintain_recall_and_grow_sublinearly_with_label_size():
    small, large, huge = (
        Bands.cheapest(size, 256, Nearness()) for size in (10**4, 10**6, 10**9)
    )
    assert small == (1, 0) and large.count < 50 and huge.count < 10 * large.count

    rng = np.random.default_rng(1)
    quantizer = Quantizer(64, 0)
    unit_vectors = normalize_rows(rng.normal(size=(20_000, 64)))
    pairs = unit_vectors, rotate_to_cosine(rng, unit_vectors, 0.93)
    left_buckets, right_buckets = (
        huge.buckets(quantizer.encode(side), 0) for side in pairs
    )
    assert (left_buckets == right_buckets).any(axis=1).mean() > 0.9995


def test_chains_duplicates_and_borderline_pairs_with_and_without_banding(large_spark):
    rng = np.random.default_rng(2)
    bases = normalize_rows(rng.normal(size=(900, 32)))
    chain = [bases[:1]]
    for _ in range(40):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.94))
    neighbours = rotate_to_cosine(rng, bases, rng.uniform(0.92, 0.945, 900))
    vectors = np.vstack(
        [bases, 3 * neighbours, *chain, bases[[5] * 30], neighbours[:40]]
    )
    rows = numbered(rng, vectors, (rng.random(len(vectors)) < 0.1).astype(int).tolist())

    config = Nearness(block_size=64)
    assert (
        Bands.cheapest(1600, 256, config).width
        > 0
        == Bands.cheapest(250, 256, config).width
    )
    actual = collect_sorted_rows(
        link_near_vectors(make_embeddings_df(large_spark, rows), config)
    )
    assert actual == reference_links(rows)


def test_dense_cluster_link_counts_are_exact_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    original_tiled = links._tiled
    tiled_row_counts = []
    centre = normalize_rows(rng.normal(size=(1, 32)))
    cosines = [*[0.9995] * 3000, *np.linspace(0.9, 0.99, 60)]
    cluster = rotate_to_cosine(rng, centre.repeat(len(cosines), axis=0), cosines)
    rows = numbered(
        rng,
        np.vstack([cluster, cluster[:99], cluster[-30:]]),
        [7] * (len(cluster) + 129),
    )

    def spy_tiled(*args):
        tiled_df = original_tiled(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(links, "_tiled", spy_tiled)
    links_df = link_near_vectors(
        make_embeddings_df(spark, rows), Nearness(block_size=300)
    )
    assert collect_sorted_rows(links_df) == reference_links(rows)
    assert tiled_row_counts[0] < 1.5 * len(rows)


def test_invalid_vectors_are_unlinked_and_extreme_vectors_link_correctly(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(30, [1e308, 1e308], 1), (31, [5e-324, 5e-324], 1), (32, [1.0, 1.0], 1)]
    rows += [(33, [1.0, 1.0], 2), (32, [1.0, 1.0], 1), (None, [1.0, 1.0], 1)]
    rows += [(40, [2.0], 1), (41, [3.0], 1), (42, [-3.0], 1)]
    rows += [(50, [1.0] * 700, 1), (51, [1.0] * 699 + [2.0], 1)]

    expected_links = {
        n: (len(ids) - 1, ids[0])
        for ids in ([30, 31, 32], [40, 41], [50, 51])
        for n in ids
    }
    ids = sorted({row[0] for row in rows} - {None})
    actual = collect_sorted_rows(
        link_near_vectors(make_embeddings_df(spark, rows)),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == [
        (vec_id, *expected_links.get(vec_id, (0, vec_id))) for vec_id in ids
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_near_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_sample_embeddings_match_reference(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in load_sample_rows("embeddings")
    ]
    assert collect_sorted_rows(
        near_vectors(spark, sample_dir("sf0.001"))
    ) == reference_links(rows)
