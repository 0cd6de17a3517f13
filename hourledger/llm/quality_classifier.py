"""Document quality classifier that combines a text model with host and path priors.

A logistic regression scores each text. The scores of all documents then give three levels of
empirical Bayes priors: the corpus, each host shrunk towards the corpus, and each path shrunk
towards its host. A host or path with few documents therefore falls back to its parent's prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.llm.arrays import (
    binary_array,
    byte_view,
    owners,
    sliced,
    unpack_records,
)
from hourledger.llm.frames import null_safe_key, deduplicate_by_key
from hourledger.llm.shrinkage import estimate_prior_strength, posterior_mean_rate
from hourledger.llm.words import hash_words, build_shingles, text_or_empty
from hourledger.operators.joins import lookup
from hourledger.workspace import materialize

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&<>=^~_\\{}[]",
    b"|",
    b"\n",
)
_REPEAT_NGRAM_SIZES = (1, 2, 5)
_WORD_BUCKETS = 64
_NUM_FEATURES = len(_BYTE_CLASSES) + len(_REPEAT_NGRAM_SIZES) + 3 + _WORD_BUCKETS

_RIDGE_PENALTY = 1.0
_TOLERANCE = 1e-9
_MAX_LOG_ODDS = 20.0


class TextModel(NamedTuple):
    """Logistic regression coefficients for text quality, and the training set's base log odds."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_examples: int = 20_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Score all ``documents(doc_id, text)`` with a model trained on ``labels(doc_id, quality)``.

    The text model is fitted on at most ``max_examples`` labelled documents, sampled by id hash.
    The priors are leave-one-out estimates over all documents. ``host`` and ``path`` are columns,
    or expressions such as ``url_host`` and ``url_section``. Returns ``doc_id``, ``score``, ``kept``
    (the score is at least ``threshold``), and the score's components: ``text_score``,
    ``host_prior`` and ``path_prior``.

    Null text is treated as empty, and texts are not truncated. Null hosts form a single group, as
    do null paths within a host. Null or conflicting labels are ignored, and without any labels
    every score is 0.5. Rows with a null id are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input returns no rows.
    """
    host, path = (
        F.col(name) if isinstance(name, str) else name for name in (host, path)
    )
    texts = deduplicate_by_key(documents, "doc_id", "text").select(
        F.col("doc_id").cast("long"),
        null_safe_key(host).alias("host"),
        null_safe_key(path).alias("path"),
        text_or_empty().alias("text"),
    )
    model = fit_text_model(texts, labels, max_examples)
    schema = "doc_id long, host string, path string, log_odds double"
    scored = materialize(
        texts.mapInArrow(partial(_score_batches, model), schema), "text-scores"
    )
    with_priors = _with_priors(
        scored.withColumn("text_score", _sigmoid(F.col("log_odds")))
    )

    log_likelihood_ratio = F.col("log_odds") - model.base_log_odds
    prior = F.col("path_prior")
    score = F.round(_sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior))), 6)
    components = [
        F.round(name, 6).alias(name)
        for name in ("text_score", "host_prior", "path_prior")
    ]
    meets_threshold = (score >= threshold).alias("kept")
    return with_priors.select(
        "doc_id", score.alias("score"), meets_threshold, *components
    )


def url_host(url: Column | str) -> Column:
    """Extract a URL's lower-case host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), r"^/([^/]*)/", 1)


def fit_text_model(texts: DataFrame, labels: DataFrame, max_examples: int) -> TextModel:
    """Fit the text model on at most ``max_examples`` rows, bounding the broadcast and collect."""
    is_positive = F.col("quality").cast("int") > 0
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(is_positive).alias("good"), F.max(is_positive).alias("ever_good"))
        .filter("good = ever_good")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = texts.join(
        F.broadcast(materialize(sampled_labels, "examples")), "doc_id"
    )
    featurized = labelled.mapInArrow(
        _featurize_batches, "doc_id long, good boolean, features binary"
    )
    examples = featurized.toArrow().sort_by("doc_id")
    features = unpack_records(examples["features"], np.dtype(np.float64)).reshape(
        -1, _NUM_FEATURES
    )
    return _fit_logistic_regression(features, examples["good"].to_numpy().astype(float))


def _with_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``, leave-one-out estimates of host and path quality."""
    path_aggs = F.count("*").alias("path_rows"), F.sum("text_score").alias("path_good")
    path_stats = materialize(scored.groupBy("host", "path").agg(*path_aggs), "paths")
    host_aggs = F.sum("path_rows").alias("host_rows"), F.sum("path_good").alias(
        "host_good"
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(*host_aggs, F.count("*").alias("paths")), "hosts"
    )
    site_stats = materialize(
        lookup(
            path_stats, host_stats, "host", "inner", row_id="path", counted_in="paths"
        ),
        "sites",
    )

    host_rows = F.col("host_rows")
    host_good = F.col("host_good")
    path_rows = F.col("path_rows")
    path_good = F.col("path_good")
    global_rate = F.lit(
        host_stats.agg((F.sum(host_good) + 1) / (F.sum(host_rows) + 2)).first()[0]
        or 0.5
    )
    host_strength = estimate_prior_strength(
        host_stats, host_rows, host_good, global_rate
    )
    host_rate = posterior_mean_rate(host_rows, host_good, global_rate, host_strength)
    # Single-path hosts carry no information about how paths vary within a host.
    multi_path_stats = site_stats.filter("paths > 1")
    path_strength = estimate_prior_strength(
        multi_path_stats, path_rows, path_good, host_rate
    )

    text_score = F.col("text_score")
    host_prior = posterior_mean_rate(
        host_rows - 1, host_good - text_score, global_rate, host_strength
    )
    path_prior = posterior_mean_rate(
        path_rows - 1, path_good - text_score, host_prior, path_strength
    )
    joined = lookup(
        scored, site_stats, ["host", "path"], row_id="doc_id", counted_in="path_rows"
    )
    return joined.withColumns({"host_prior": host_prior, "path_prior": path_prior})


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> TextModel:
    """Fit by Newton's method with a ridge penalty and step halving, until the loss converges."""
    base_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if labels.all() or not labels.any():
        return TextModel(np.zeros(_NUM_FEATURES), base_log_odds, base_log_odds)
    feature_means = features.mean(axis=0)
    design = np.column_stack([features - feature_means, np.ones(len(labels))])
    penalty = np.append(np.full(_NUM_FEATURES, _RIDGE_PENALTY), _TOLERANCE)

    def loss(theta: np.ndarray) -> float:
        log_odds = design @ theta
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty @ theta**2 / 2

    theta = np.zeros(_NUM_FEATURES + 1)
    while True:
        probs = (1 + np.tanh(design @ theta / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty * theta)
        previous_loss = loss(theta)
        while loss(theta + step) > previous_loss:
            step /= 2
        theta += step
        if previous_loss - loss(theta) <= _TOLERANCE * previous_loss:
            return TextModel(
                theta[:-1], theta[-1] - feature_means @ theta[:-1], base_log_odds
            )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Extract byte class, n-gram repetition, length and hashed bag-of-words features per text."""
    data, offsets = byte_view(texts)
    byte_lengths = np.diff(offsets)
    words = hash_words(texts)

    def relative_frequencies(
        classes: np.ndarray, lengths: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            owners(lengths) * num_classes + classes, minlength=len(texts) * num_classes
        )
        return counts.reshape(len(texts), num_classes) / np.maximum(lengths, 1)[:, None]

    def repetition_ratio(ngram_size: int) -> np.ndarray:
        shingles = build_shingles(words, ngram_size)
        return 1 - np.bincount(shingles.text) / np.bincount(
            shingles.text, shingles.counts
        )

    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    word_buckets = (words.hashes % _WORD_BUCKETS).astype(np.int64)
    # Scale the features to similar ranges so that a single ridge penalty suits them all.
    return np.column_stack(
        [
            10
            * np.sqrt(
                relative_frequencies(
                    byte_to_class[data], byte_lengths, len(_BYTE_CLASSES) + 1
                )[:, :-1]
            ),
            *(5 * repetition_ratio(ngram_size) for ngram_size in _REPEAT_NGRAM_SIZES),
            np.log1p(words.per_text),
            10 / np.sqrt(1 + words.per_text),
            np.log1p(byte_lengths / np.maximum(words.per_text, 1)),
            5
            * np.sqrt(
                relative_frequencies(word_buckets, words.per_text, _WORD_BUCKETS)
            ),
        ]
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        features = binary_array(
            _extract_features(batch["text"]).ravel(), np.full(len(batch), _NUM_FEATURES)
        )
        yield batch.select(["doc_id", "good"]).append_column("features", features)


def _score_batches(
    model: TextModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        log_odds = _extract_features(batch["text"]) @ model.weights + model.intercept
        clipped = pa.array(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        yield batch.select(["doc_id", "host", "path"]).append_column(
            "log_odds", clipped
        )
