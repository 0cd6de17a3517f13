"""Test ranked search against a brute-force reference that scores every document for every item."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourledger.llm.lexical import rank_documents, ranking
from hourledger.llm.lexical.masks import ScoreThreshold, MaskIndex
from hourledger.llm.lexical.postings import split_terms
from hourledger.llm.queries import benchmark_matches
from tests.llm.corpora import (
    documents,
    prose,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, sample_dir

TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def extract_terms(text):
    return [term.encode().lower() for term in TERM_PATTERN.findall(text or "")]


def reference_ranking(texts, items, k):
    term_freqs = {
        doc_id: Counter(extract_terms(text))
        for doc_id, text in texts.items()
        if extract_terms(text)
    }
    num_docs = len(term_freqs)
    total_terms = sum(counts.total() for counts in term_freqs.values())
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)

    def score(terms, counts):
        length_norm = 50 + 50 * counts.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, text in sorted(items.items()):
        terms = set(extract_terms(text))
        scored = sorted(
            (-score(terms, counts), doc_id) for doc_id, counts in term_freqs.items()
        )
        for rank, (negated_score, doc_id) in enumerate(scored[:k], 1):
            if negated_score:
                yield item_id, rank, doc_id, -negated_score


def make_items_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id string, text string", rows))


@settings(deadline=None)
@given(st.lists(st.text("aZ9 _É\0\x7f日\n@[`{", max_size=20), min_size=1, max_size=4))
def test_split_terms_matches_reference_regex(texts):
    terms, terms_per_text = split_terms(pa.array(texts))
    assert terms.to_pylist() == [term for text in texts for term in extract_terms(text)]
    assert terms_per_text.tolist() == [len(extract_terms(text)) for text in texts]


def test_search_prunes_masks_that_cannot_reach_top_k():
    rng = np.random.default_rng(0)
    term_probs = np.array([0.9, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01])
    term_ids, doc_ids = np.nonzero(rng.random((8, 10_000)) < term_probs[:, None])
    impacts = (
        -np.log(term_probs)[term_ids] * rng.integers(700, 1000, len(term_ids))
    ).astype(np.int64)
    index = MaskIndex(np.arange(10_000), term_ids, doc_ids, impacts)
    scores = np.bincount(doc_ids, impacts)

    top_ids, top_scores = index.search(np.arange(8), 10, ScoreThreshold())
    assert top_ids.tolist() == np.argsort(-scores, kind="stable")[:10].tolist()
    assert (
        top_scores.tolist() == scores[top_ids].tolist() and index.documents_scored < 200
    )
    assert (
        index.search(np.arange(8), 10, ScoreThreshold(top_scores[3], top_ids[3]))[
            0
        ].tolist()
        == top_ids[:3].tolist()
    )


@pytest.mark.parametrize(
    "most_broadcast_bytes", [0, 1 << 20], ids=["all terms", "asked terms"]
)
def test_handles_ties_and_edge_case_texts_across_shards_groups_and_waves(
    large_spark, monkeypatch, most_broadcast_bytes
):
    rng = Random(7)
    texts = [f"the {prose(rng, rng.randint(1, 60), 300)}" for _ in range(200)]
    texts += ["The copy, THE Copy! Été"] * 100 + [
        None,
        "",
        " ... ",
        "the été",
        "the " * 300_000,
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -30)) | {-(2**63): "the copy the copy Été"}
    items = {f"q{n}": prose(rng, rng.choice([1, 5, 30, 400]), 320) for n in range(12)}
    items |= {
        "copy": "copy COPY Été",
        "common": "the",
        "absent": "zzz",
        "null": None,
        "blank": "?",
    }

    monkeypatch.setattr(ranking, "_FIRST_WAVE_SHARDS", 2)
    monkeypatch.setattr(ranking, "_WAVE_GROWTH", 4)
    result_df = rank_documents(
        documents(large_spark, [*texts.items(), (5, texts[5]), (None, "copy")]),
        make_items_df(
            large_spark, [*items.items(), ("q1", items["q1"]), (None, "copy")]
        ),
        k=7,
        shard_size=16,
        group_terms=300,
        most_broadcast_bytes=most_broadcast_bytes,
    )
    assert collect_sorted_rows(result_df) == list(reference_ranking(texts, items, 7))


def test_zero_weight_term_matches_no_documents(spark):
    texts = {doc_id: "everywhere" for doc_id in range(600)} | {600: "everywhere once"}
    items = {"a": "everywhere", "b": "once everywhere"}
    result_df = rank_documents(
        documents(spark, texts.items()), make_items_df(spark, items.items()), 5
    )
    assert (
        collect_sorted_rows(result_df) == list(reference_ranking(texts, items, 5))
        and result_df.count() == 1
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [("a", "x")]), ([(1, "x")], []), ([(1, None)], [("a", "x")])],
)
def test_empty_or_null_input_returns_no_rows(spark, texts, items):
    assert rank_documents(
        documents(spark, texts), make_items_df(spark, items), 5
    ).isEmpty()


def test_matches_reference_on_sample_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    items = {row["item_id"]: row["text"] for row in load_sample_rows("benchmark")}
    actual = collect_sorted_rows(benchmark_matches(spark, sample_dir("sf0.001")))
    assert actual == list(reference_ranking(texts, items, 50))
