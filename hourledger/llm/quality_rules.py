"""Document quality rules, and host-level filtering based on each host's failure rate.

Uses only built-in SQL functions. Metrics are computed per row, so only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.llm.frames import null_safe_key, let, deduplicate_by_key
from hourledger.llm.shrinkage import estimate_prior_strength, posterior_mean_rate
from hourledger.llm.words import WORD_PATTERN, text_or_empty, split_words
from hourledger.operators.joins import lookup
from hourledger.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. The first three fields define the base rules."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 60
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate ``documents(doc_id, text)`` against the rules and their ``host``'s failure rate.

    Each host's failure rate is shrunk towards the global rate, using a beta prior whose strength
    is estimated from the variation between hosts. A document is ``kept`` if it passes every rule
    and its host's smoothed rate is within the threshold. Returns one row per document with:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of symbol characters;
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: the number of words in repeated windows, including first occurrences;
    - ``base_failed``, ``kept``, ``failed`` (any rule), ``host_failure_rate`` and ``host_kept``.

    Null text is treated as empty and fails. Null hosts are grouped as one host. Texts are not
    truncated. Rows with a null id are dropped, the rest are deduplicated by id, and other columns
    are ignored. Empty input returns no rows.
    """
    metrics_df = deduplicate_by_key(documents, "doc_id", "text").select(
        "doc_id",
        null_safe_key(F.col(host) if isinstance(host, str) else host).alias("host"),
        F.inline(F.array(_quality_metrics(text_or_empty(), rules.repeat_window))),
    )
    flagged_df = materialize(metrics_df, "measures").withColumns(_failure_flags(rules))
    hosts_df = _evaluate_hosts(flagged_df, rules)
    return lookup(
        flagged_df, hosts_df, "host", "inner", row_id="doc_id", counted_in="documents"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (F.col("host_kept") & ~F.col("failed")).alias("kept"),
        "failed",
        "host_failure_rate",
        "host_kept",
    )


def drop_rejected(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, with all their columns."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    rejected_df = apply_quality_rules(documents, host, rules).filter(~F.col("kept"))
    return documents.join(
        materialize(rejected_df.select("doc_id"), "rejected"), "doc_id", "left_anti"
    )


def _quality_metrics(text: Column, window: int) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words in repeated windows, comparing window text only where hashes match."""

    def count_from_hashes(hashes: Column) -> Column:
        # Fast path: most texts have no repeated window, which a hash set detects without sorting.
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        candidates = _filter_duplicate_starts(
            F.sequence(F.lit(0), F.size(hashes) - 1), lambda pos: hashes[pos]
        )
        repeated_starts = F.sort_array(
            _filter_duplicate_starts(candidates, window_text)
        )
        return F.when(all_distinct, 0).otherwise(
            let(repeated_starts, count_covered_words)
        )

    def window_text(start: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, width), " ")

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        F.size(words) > width, let(_window_hashes(words, width), count_from_hashes)
    ).otherwise(0)


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window. Each pass combines two hashes, up to doubling the window width."""

    def combine_hashes(step: int, shift: int, hashes: Column) -> Column:
        right_hashes = F.slice(hashes, step + 1, F.size(hashes) - step)
        return F.transform(
            right_hashes,
            lambda right, i: hashes[i].bitwiseXOR(F.shiftleft(right, shift)),
        )

    hashes, current_width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = let(hashes, partial(combine_hashes, step, current_width))
        current_width += step
    return hashes


def _filter_duplicate_starts(starts: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``starts`` with a duplicate ``key``, by sorting and comparing adjacent keys."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (entry["key"] == F.get(sorted_entries, i - 1)["key"])
            | (entry["key"] == F.get(sorted_entries, i + 1)["key"]),
        )

    entries = F.transform(
        starts, lambda pos: F.struct(key(pos).alias("key"), pos.alias("start"))
    )
    return let(F.sort_array(entries), filter_duplicates)["start"]


def _failure_flags(rules: QualityRules) -> dict[str, Column]:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    too_short = F.col("n_words") < rules.min_words
    too_repetitive = exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    too_many_symbols = exceeds_percent(
        "n_symbols", rules.max_symbols_per_100_words, "n_words"
    )
    too_many_dup_lines = exceeds_percent(
        "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
    )
    base_failed = too_short | too_repetitive
    return {
        "base_failed": base_failed,
        "failed": base_failed | too_many_symbols | too_many_dup_lines,
    }


def _evaluate_hosts(flagged_df: DataFrame, rules: QualityRules) -> DataFrame:
    n_documents = F.col("documents")
    n_failures = F.col("failures")
    agg_exprs = F.count("*").alias("documents"), F.count_if("failed").alias("failures")
    hosts_df = materialize(flagged_df.groupBy("host").agg(*agg_exprs), "hosts")
    global_rate = F.lit(
        hosts_df.agg(F.sum(n_failures) / F.sum(n_documents)).first()[0] or 0.0
    )
    prior_strength = estimate_prior_strength(
        hosts_df, n_documents, n_failures, global_rate
    )
    smoothed_rate = F.round(
        posterior_mean_rate(n_documents, n_failures, global_rate, prior_strength), 9
    )
    return hosts_df.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= rules.max_host_failure_rate,
        }
    )
