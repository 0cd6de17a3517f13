"""Test near-duplicate classes against brute force and similarity estimates against exact values."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourledger.llm import near_duplicates as module
from hourledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from hourledger.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
)
from hourledger.llm.queries import near_duplicates
from hourledger.llm.words import hash_words, build_shingles
from tests.llm.corpora import documents, prose, load_sample_rows, split_words
from tests.support import collect_sorted_rows, sample_dir


def count_shingles(text, width=5):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def reference_similarity(x, y):
    if x.keys().isdisjoint(y):
        return 0
    weights = Counter((x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weights.items())
        for (xi, yi), count in weights.items()
        if xi and yi
    )


def reference_duplicate_classes(texts):
    shingles = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    classes = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_label, max_label = sorted([classes[a], classes[b]])
        if (
            min_label != max_label
            and reference_similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            classes = {
                key: min_label if label == max_label else label
                for key, label in classes.items()
            }
    return sorted(classes.items())


def edited(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


weighted_sets = st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=1)


@given(weighted_sets, weighted_sets)
def test_exact_similarity_and_upper_bound_agree_with_reference(x, y):
    left, right = (
        WeightedSet(*np.array(sorted(weights.items())).T) for weights in (x, y)
    )
    assert probability_jaccard(left, right) == pytest.approx(reference_similarity(x, y))
    pair_bound, self_bound = similarity_bounds(left, [right, left])
    assert pair_bound >= reference_similarity(
        x, y
    ) - 1e-12 and self_bound == pytest.approx(1)


@settings(deadline=None)
@given(
    st.lists(st.text("ab é\n\0", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingle_counts_match_reference(texts, width):
    hashed = build_shingles(hash_words(pa.array(texts)), width)
    expected = [count_shingles(text, width) for text in texts]
    assert len(set(hashed.hashes)) == len(set().union(*expected))
    for text_index, counts in enumerate(expected):
        assert sorted(hashed.counts[hashed.text == text_index]) == sorted(
            counts.values()
        )


@pytest.mark.parametrize(
    "pair", [("a a a a a a b c", "a b b b b c d"), ("a b c d", "c d e")]
)
def test_signature_match_rate_approximates_weighted_similarity(pair):
    first, second = compute_signatures(
        build_shingles(hash_words(pa.array(pair)), 1), 2, 8192
    )
    expected = reference_similarity(*(count_shingles(text, 1) for text in pair))
    assert (first == second).mean() == pytest.approx(expected, abs=0.02)


def test_classes_match_reference_for_chains_dense_clusters_and_shared_passages(
    large_spark,
):
    rng = Random(3)
    base = prose(rng, 150)
    passage = prose(rng, 90)
    edit_chain = [prose(rng, 120)]
    for _ in range(15):
        edit_chain.append(edited(rng, edit_chain[-1], 2))
    shared_prefix_texts = [
        f"{passage} {prose(rng, rng.choice([14, 20, 60]))}" for _ in range(60)
    ]
    texts = [
        *[base] * 30,
        *(edited(rng, base, rng.randint(1, 6)) for _ in range(80)),
        *edit_chain,
        *shared_prefix_texts,
        *(edited(rng, text, 2) for text in shared_prefix_texts[:20]),
        *[None, "", " \n", "two words", "two  words", "two others"],
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -20))
    docs_df = documents(large_spark, texts.items())
    classes_df = near_duplicate_classes(
        docs_df, SimilarityConfig(block_size=4, crowded_blocks=3)
    )
    assert collect_sorted_rows(classes_df) == reference_duplicate_classes(texts)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = Random(5)
    original_links_in_tiles = module._links_in_tiles
    bucket_sizes = []
    passage = prose(rng, 50)
    texts = [f"{passage} {prose(rng, 50)}" for _ in range(2000)]
    texts += [edited(rng, text, 1) for text in texts[:20]]

    def spy_links_in_tiles(unresolved_df, *args):
        bucket_sizes.extend(row.size for row in unresolved_df.collect())
        return original_links_in_tiles(unresolved_df, *args)

    monkeypatch.setattr(module, "_links_in_tiles", spy_links_in_tiles)
    config = SimilarityConfig(block_size=8, crowded_blocks=1)
    classes_df = near_duplicate_classes(documents(spark, enumerate(texts)), config)
    assert collect_sorted_rows(classes_df) == [
        (doc_id, doc_id % 2000) for doc_id in range(2020)
    ]
    assert sum(bucket_sizes) < 10 * len(texts)


def test_keeps_one_document_per_class_and_preserves_columns(spark):
    rng = Random(4)
    long_text = prose(rng, 300_000)
    shared_prefix_text = f"{long_text[:200_000]} {prose(rng, 250_000)}"
    rows = [
        (5, long_text),
        (2, edited(rng, long_text, 50)),
        (7, shared_prefix_text),
        (None, "x"),
        (9, "y"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, [*rows, (9, "y")]))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "class_id") == [
        (2, "extra"),
        (7, "extra"),
        (9, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    actual = collect_sorted_rows(near_duplicates(spark, sample_dir("sf0.001")))
    assert actual == [
        (key, label, key == label) for key, label in reference_duplicate_classes(texts)
    ]
    assert not all(kept for _, _, kept in actual)
