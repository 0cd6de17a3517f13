"""Test classifier accuracy on held-out labels and the effect of host and path priors."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from hourledger.llm.quality_classifier import classify_quality, url_host, url_section
from hourledger.llm.queries import quality_scores, read_table
from tests.llm.corpora import documents, prior_by_moments, prose, load_sample_rows
from tests.support import by_key, make_df, collect_sorted_rows, sample_dir

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark):
    labels = [
        (row["doc_id"], row["quality"]) for row in load_sample_rows("labels", "sf0.01")
    ]
    docs_df = read_table(spark, sample_dir("sf0.01"), "documents")
    scores_df = classify_quality(
        docs_df, make_df(spark, LABELS_SCHEMA, labels[::2]), "source", "lang"
    )
    results = by_key(scores_df, "doc_id")
    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        predictions = [
            results[doc_id].kept for doc_id, label in labels[1::2] if label == quality
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions)


def test_score_depends_on_site_and_sparse_sites_inherit_parent_prior(large_spark):
    rng = Random(9)

    def make_text(is_good):
        # Simulate low-quality text with uppercase words and exclamation marks.
        return prose(rng, 40) if is_good else prose(rng, 40).upper().replace(" ", "!! ")

    # Fraction of high-quality documents per (host, path).
    sites = {("good", "a"): 1, ("bad", "a"): 0, ("split", "a"): 1, ("split", "b"): 0}
    sites[None, None] = 1
    train_examples = [
        (site, bool(rate)) for site, rate in sites.items() for _ in range(60)
    ]
    test_sites = [*sites, ("bad", "new"), ("good", "new"), ("new", "new")]
    test_text = make_text(True)
    rows = [
        (n, make_text(is_good), *site)
        for n, (site, is_good) in enumerate(train_examples)
    ]
    rows += [(n, test_text, *site) for n, site in enumerate(test_sites, 1000)]
    labels_df = make_df(
        large_spark,
        LABELS_SCHEMA,
        [(n, int(is_good)) for n, (_, is_good) in enumerate(train_examples)],
    )
    scores_df = classify_quality(
        documents(large_spark, rows), labels_df, "source", "lang", 50
    )
    results = by_key(scores_df, "doc_id")
    by_site = {site: results[n] for n, site in enumerate(test_sites, 1000)}

    assert len({row.text_score for row in by_site.values()}) == 1
    expected_order = [
        ("bad", "a"),
        ("bad", "new"),
        ("new", "new"),
        ("good", "new"),
        ("good", "a"),
    ]
    assert [by_site[site].score for site in expected_order] == sorted(
        {by_site[site].score for site in expected_order}
    )
    assert (
        by_site["split", "b"].path_prior < 0.1 < 0.9 < by_site["split", "a"].path_prior
    )
    assert abs(by_site["new", "new"].path_prior - 0.6) < 0.03


def test_priors_and_scores_match_reference(spark):
    rng = Random(12)
    quality_rates = {
        tuple(site): rng.random() for site in "ax ay az bx by cx cy cz dx ey".split()
    }
    sites = rng.choices(list(quality_rates), k=400)
    is_good = [rng.random() < quality_rates[site] for site in sites]
    rows = [
        (n, prose(rng, 60 if is_good[n] else 15, 20), *sites[n]) for n in range(400)
    ]
    labels = [(n, int(is_good[n] != (n % 5 == 0))) for n in range(400)]
    input_dfs = documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    results = by_key(classify_quality(*input_dfs, "source", "lang"), "doc_id")

    host_scores = defaultdict(list)
    path_scores = defaultdict(list)
    for n, site in enumerate(sites):
        host_scores[site[0]].append(results[n].text_score)
        path_scores[site].append(results[n].text_score)

    def smoothed_mean(group, prior_mean, strength, excluded=()):
        total = sum(group) - sum(excluded)
        size = len(group) - len(excluded)
        return (total + prior_mean * strength) / (size + strength)

    def log_odds(probability):
        return math.log(probability / (1 - probability))

    global_mean = (sum(map(sum, host_scores.values())) + 1) / 402
    host_strength = prior_by_moments(
        [(len(group), sum(group), global_mean) for group in host_scores.values()]
    )
    path_strength = prior_by_moments(
        [
            (
                len(group),
                sum(group),
                smoothed_mean(host_scores[host], global_mean, host_strength),
            )
            for (host, _), group in path_scores.items()
            if len(group) < len(host_scores[host])
        ]
    )
    base_log_odds = log_odds((sum(label for _, label in labels) + 1) / 402)
    for n, site in enumerate(sites):
        doc_score = [results[n].text_score]
        host_prior = smoothed_mean(
            host_scores[site[0]], global_mean, host_strength, doc_score
        )
        path_prior = smoothed_mean(
            path_scores[site], host_prior, path_strength, doc_score
        )
        score = 1 / (
            1 + math.exp(base_log_odds - log_odds(*doc_score) - log_odds(path_prior))
        )
        actual = results[n].host_prior, results[n].path_prior, results[n].score
        assert actual == pytest.approx((host_prior, path_prior, score), abs=1e-4)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(Random(1), 400_000)),
        (4, "a"),
        (4, "b"),
        (None, "c"),
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (1, 0), (3, 1), (2, None), (4, 0), (4, 1), (None, 1)],
    )
    results = by_key(
        classify_quality(documents(spark, rows), labels_df, "source", "lang"), "doc_id"
    )
    assert sorted(results) == [1, 2, 3, 4]
    assert results[1].score == results[2].score < 0.5 < results[3].score


def test_no_labels_returns_neutral_scores_and_no_documents_returns_no_rows(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, [])
    scores_df = classify_quality(
        documents(spark, [(1, "a"), (2, "b")]), labels_df, "source", "lang"
    )
    assert collect_sorted_rows(scores_df, "score", "kept") == [(0.5, True)] * 2
    assert classify_quality(documents(spark, []), labels_df, "source", "lang").isEmpty()


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Site.example/news/1?a=/b/",
        "http://site.example/top",
        "not a url",
        None,
    ]
    urls_df = make_df(spark, "url string", zip(urls))
    actual = urls_df.select(url_host(F.col("url")), url_section(F.col("url"))).collect()
    assert actual == [
        ("site.example", "news"),
        ("site.example", ""),
        (None, None),
        (None, None),
    ]


def test_every_sample_document_is_scored(spark):
    results = by_key(quality_scores(spark, sample_dir("sf0.001")), "doc_id")
    assert results.keys() == {row["doc_id"] for row in load_sample_rows("documents")}
