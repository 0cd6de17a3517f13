"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourledger.llm.queries import repeated_passages
from hourledger.llm.repeats import (
    grams,
    kept_bytes,
    mark_repeats,
    remove_repeats,
    screen,
    seeds,
)
from hourledger.llm.repeats.corpus import Corpus
from hourledger.llm.repeats.stripes import SkewedBuckets
from tests.llm.corpora import documents, prose, load_sample_rows
from tests.support import by_key, collect_sorted_rows, sample_dir, session_with_settings


def reference_spans(texts, window):
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        doc_spans = spans[doc_id] = []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                span_start = (
                    doc_spans.pop()[0]
                    if doc_spans and doc_spans[-1][1] >= start
                    else start
                )
                doc_spans.append((span_start, start + window))
            seen.add(data[start : start + window])
    return spans


def outside(text, spans):
    data = (text or "").encode()
    bounds = [0, *(bound for span in spans for bound in span), None]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def assert_spans_match_reference(spark, texts, window, seed_depth):
    marked_df = mark_repeats(documents(spark, texts.items()), window, seed_depth)
    kept_col = kept_bytes(F.col("text"), F.col("repeated_spans")).alias("kept")
    rows = by_key(marked_df.select("doc_id", "repeated_spans", kept_col), "doc_id")
    expected = reference_spans(texts, window)
    assert {
        key: list(map(tuple, row.repeated_spans)) for key, row in rows.items()
    } == expected
    assert all(
        (rows[key].kept or b"") == outside(texts[key], expected[key]) for key in texts
    )


@pytest.mark.parametrize(("window", "seed_depth"), [(13, 1), (21, 9)])
def test_prefix_doubling_matches_reference_on_random_repetitive_texts(
    large_spark, window, seed_depth
):
    rng = Random(window)
    texts = {
        doc_id: "".join(
            rng.choices("abé", (12, 2, 1), k=rng.choice([0, 12, 21, 127, 300]))
        )
        for doc_id in rng.sample(range(-50, 50), 80)
    }
    assert_spans_match_reference(large_spark, texts, window, seed_depth)


def test_handles_duplicates_overlaps_long_texts_and_extreme_ids(spark):
    rng = Random(1)
    passage = prose(rng, 60)
    long_text = prose(rng, 250_000, 10**6)
    texts = {
        -(2**63): passage,
        -1: None,
        0: "",
        1: "x" * 100,
        2: "y" * 101,
        3: passage[:99] + "|" + passage[100:199],
        4: passage[200:260],
        5: passage[260:],
        6: long_text + passage + long_text[1_048_000:1_049_000],
        2**63 - 1: long_text[:500],
    } | {doc_id: prose(rng, 9) + passage + prose(rng, 9) for doc_id in range(10, 400)}
    assert_spans_match_reference(spark, texts, 100, 32)


def test_hot_passage_is_distributed_across_stripes(spark, monkeypatch):
    rng = Random(2)
    original_striped = SkewedBuckets.striped
    max_stripe_sizes = {}
    passage = prose(rng, 12)
    texts = {
        doc_id: f"{prose(rng, 4)} {passage} {prose(rng, 4)}" for doc_id in range(300)
    }

    def striped_spy(skewed_buckets, df):
        sizes_df = (
            original_striped(skewed_buckets, df).groupBy("bucket", "stripe").count()
        )
        max_stripe_sizes[df.columns[-1]] = sizes_df.agg(F.max("count")).first()[0]
        return original_striped(skewed_buckets, df)

    monkeypatch.setattr(SkewedBuckets, "striped", striped_spy)
    monkeypatch.setattr(screen, "_MOST_BUCKET_BYTES", 1000)
    monkeypatch.setattr(seeds, "_MOST_BUCKET_BYTES", 2000)
    monkeypatch.setattr(seeds, "_LOAD_SAMPLE", 0.5)
    # Single-row Arrow batches put each document in its own slice.
    session = session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    assert_spans_match_reference(session, texts, 40, 32)
    assert (
        max_stripe_sizes.keys() == {"marks", "data"}
        and max(max_stripe_sizes.values()) < len(texts) / 3
    )


def test_remove_repeats_keeps_valid_utf8_and_handles_nulls_and_duplicate_ids(spark):
    # "é" and "è" share their first byte, and "é" and "ĩ" their last.
    rows = [
        (1, "é12345678é"),
        (2, "aĩ12345678èz"),
        (3, None),
        (None, "gone"),
        (4, "b"),
        (4, "a"),
    ]
    deduplicated_df = remove_repeats(documents(spark, [*rows, rows[0]]), window=8)
    expected = [(1, "é12345678é"), (2, "az"), (3, None), (4, "a")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected
    assert collect_sorted_rows(
        deduplicated_df.select("address", "`dotted.name`").distinct()
    ) == [("extra", "extra")]


def test_empty_input_returns_no_rows(spark):
    assert mark_repeats(documents(spark, [])).isEmpty()


def test_distinguishes_ngrams_with_colliding_hashes(monkeypatch):
    monkeypatch.setattr(
        grams,
        "gram_hashes",
        lambda data, width, offsets: np.zeros(len(offsets), np.uint64),
    )
    data = np.frombuffer(b"abcabdabc", np.uint8)
    starts = np.array([0])
    _, runs, rank = grams.GramSegments(
        data, 3, starts, starts, np.array([7])
    ).first_occurrences()
    assert list(zip(runs.address, runs.count, rank)) == [(0, 6, 0), (6, 1, 0)]


def test_skewed_bucket_is_split_and_equal_ngrams_stay_colocated():
    rng = Random(2)
    data = " ".join(
        f"{rng.randrange(99)} one frequent phrase" for _ in range(500)
    ).encode()
    starts = np.array([0])
    segments = grams.GramSegments(
        np.frombuffer(data, np.uint8), 32, starts, starts, np.array([len(data) - 31])
    )

    def get_bucket_sizes(skewed_buckets):
        split_segments, buckets = seeds._split_by_bucket(segments, 64, skewed_buckets)
        gram_buckets = np.repeat(buckets, split_segments.count)
        assignments = sorted(
            {
                (data[start : start + 32], bucket)
                for start, bucket in enumerate(gram_buckets)
            }
        )
        assert all(
            len(list(group)) == 1
            for _, group in groupby(assignments, lambda pair: pair[0])
        )
        return np.bincount(gram_buckets)

    hot_bucket = get_bucket_sizes([]).argmax()
    assert (
        get_bucket_sizes([hot_bucket])[hot_bucket]
        < get_bucket_sizes([])[hot_bucket] / 3
    )


def test_repeated_passages_matches_reference_on_sample_data(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    expected = []
    for doc_id, spans in reference_spans(texts, 100).items():
        size = len(texts[doc_id].encode())
        retained_bytes = outside(texts[doc_id], spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append((doc_id, size, size - len(retained_bytes), len(spans), digest))
    assert (
        collect_sorted_rows(repeated_passages(spark, sample_dir("sf0.001"))) == expected
    )


def test_buckets_are_balanced_across_partitions_scaled_to_corpus_size(spark):
    session = session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    )
    corpus = Corpus(documents(session, [(1, "x" * 6000)]))
    df = session.range(480).selectExpr("id % 48 AS bucket")
    buckets_df = corpus.dealt(df, "bucket", times_text=2).applyInArrow(
        lambda bucket: bucket.select(["bucket"]).slice(0, 1), "bucket long"
    )
    buckets_per_task_df = (
        buckets_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert collect_sorted_rows(buckets_per_task_df) == [(task, 4) for task in range(12)]
