"""Test quality metrics against a pure Python reference, and test host-level filtering."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from hourledger.llm import quality_rules
from hourledger.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    drop_rejected,
)
from hourledger.llm.queries import quality_verdicts
from hourledger.llm.shrinkage import MAX_PRIOR_STRENGTH, estimate_prior_strength
from tests.llm.corpora import (
    documents,
    prior_by_moments,
    prose,
    load_sample_rows,
    split_words,
)
from tests.support import by_key, make_df, collect_sorted_rows, sample_dir

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text, width=8):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(width)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    rng = Random(5)
    long_text = prose(rng, 100_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "a " * 8,
        "a " * 9,
        "😀\xa0é\x0b#<>\x1f",
        "x\n \nx\n \nx\r\n",
    ]
    texts += [
        f"{long_text} {long_text[:300]}",
        *(prose(rng, size, 2) for size in range(15, 60)),
    ]
    result_df = apply_quality_rules(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS) == expected


@pytest.mark.parametrize("width, colliding", [(1, False), (5, False), (8, True)])
def test_repeat_counts_are_exact_across_widths_and_hash_collisions(
    spark, monkeypatch, width, colliding
):
    def constant_hashes(words, width):
        return F.array_repeat(F.lit(0), F.size(words) - width + 1)

    if colliding:
        monkeypatch.setattr(quality_rules, "_window_hashes", constant_hashes)
    rng = Random(9)
    texts = [
        prose(rng, size, vocab_size) for size in range(1, 60) for vocab_size in (2, 50)
    ]
    rules = QualityRules(repeat_window=width)
    result_df = apply_quality_rules(documents(spark, enumerate(texts)), rules=rules)
    expected = [
        (n, *reference_quality_metrics(text, width)) for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", *METRIC_COLUMNS) == expected


def test_rejects_entire_low_quality_host_but_not_small_sample_host(large_spark):
    rng = Random(6)
    # (passing, failing) document counts per host.
    hosts = {
        "farm": (4, 36),
        "tiny": (1, 1),
        None: (28, 2),
        "hot": (190, 10),
        "": (30, 0),
    }
    rows = [
        (prose(rng, 30) if is_good else "short", host)
        for host, (num_passing, num_failing) in hosts.items()
        for is_good in [True] * num_passing + [False] * num_failing
    ]
    docs_df = documents(
        large_spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    results = by_key(apply_quality_rules(docs_df), "doc_id")
    kept_counts = Counter(
        host for doc_id, (_, host) in enumerate(rows) if results[doc_id].kept
    )
    assert kept_counts == {"tiny": 1, None: 28, "hot": 190, "": 30}
    rates = {
        host: results[doc_id].host_failure_rate for doc_id, (_, host) in enumerate(rows)
    }
    assert 0 < rates[""] < 49 / 302 < rates["tiny"] < 0.5 < rates["farm"] < 0.9


def test_host_failure_rates_and_kept_flags_match_reference(spark):
    rng = Random(11)
    rates = {f"host{n}": rng.betavariate(1, 2) for n in range(40)} | {None: 0.9}
    hosts = rng.choices(list(rates), [1 / n for n in range(41, 0, -1)], k=900)
    failed = [rng.random() < rates[host] for host in hosts]
    rows = [(n, "short" if failed[n] else prose(rng, 30), hosts[n]) for n in range(900)]

    sizes = Counter(hosts)
    failures = Counter(host for host, has_failed in zip(hosts, failed) if has_failed)
    global_rate = sum(failed) / 900
    strength = prior_by_moments(
        [(n, failures[host], global_rate) for host, n in sizes.items()]
    )
    smoothed_rates = [
        (failures[host] + global_rate * strength) / (sizes[host] + strength)
        for host in hosts
    ]

    result_df = apply_quality_rules(documents(spark, rows))
    actual = collect_sorted_rows(result_df, "doc_id", "host_failure_rate", "kept")
    assert [rate for _, rate, _ in actual] == pytest.approx(smoothed_rates, abs=1e-9)
    assert [kept for *_, kept in actual] == [
        r <= 0.5 and not f for r, f in zip(smoothed_rates, failed)
    ]
    assert sum(kept for *_, kept in actual) < failed.count(False)


def test_recovers_known_prior_strength(spark):
    rng = Random(7)
    sizes = [rng.randint(1, 80) for _ in range(3000)]

    def estimate_strength(sample_rate):
        group_params = [(size, sample_rate()) for size in sizes]
        rows = [
            (n, sum(rng.random() < probability for _ in range(n)))
            for n, probability in group_params
        ]
        groups_df = make_df(spark, "n long, hits long", rows)
        return estimate_prior_strength(groups_df, F.col("n"), F.col("hits"), F.lit(0.2))

    assert estimate_strength(lambda: rng.betavariate(4, 16)) == pytest.approx(
        20, rel=0.15
    )
    assert estimate_strength(lambda: 0.2) > MAX_PRIOR_STRENGTH / 2


def test_drops_rejected_documents_and_preserves_columns(spark):
    valid_text = prose(Random(8), 30)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
        (2, valid_text.replace(" ", "## ")),
        (3, valid_text),
        (4, valid_text),
    ]
    filtered_df = drop_rejected(documents(spark, rows))
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (1, "extra"),
        (3, "extra"),
        (4, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_metrics_and_most_labels(spark):
    results = by_key(quality_verdicts(spark, sample_dir("sf0.01")), "doc_id")
    for row in load_sample_rows("documents", "sf0.01"):
        result = results[row["doc_id"]]
        assert tuple(
            result[name] for name in METRIC_COLUMNS
        ) == reference_quality_metrics(row["text"])
        assert not (result.kept and result.base_failed)
    labels = load_sample_rows("labels", "sf0.01")
    num_correct = sum(
        results[row["doc_id"]].kept == bool(row["quality"]) for row in labels
    )
    assert num_correct > 0.93 * len(labels)
