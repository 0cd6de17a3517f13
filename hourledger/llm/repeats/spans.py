"""Suffix-array deduplication: find and remove the repeated spans in each text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourledger.llm.frames import join_results, let, deduplicate_by_key, stepwise
from hourledger.llm.repeats.corpus import Corpus
from hourledger.llm.repeats.doubling import rank_by_prefix_doubling
from hourledger.llm.repeats.screen import find_candidate_ranges
from hourledger.llm.repeats.seeds import compute_initial_ranks

_MAX_CONTINUATION_BYTES = 3


def mark_repeats(
    documents: DataFrame, window: int = 100, seed_depth: int = 32
) -> DataFrame:
    """Add ``repeated_spans`` to ``documents(doc_id, text)``, replacing any column of that name.

    The spans are the maximal ``(start, end)`` ranges of a text's UTF-8 bytes that are covered by
    ``window``-byte substrings with an earlier occurrence, either in a document with a smaller
    integer id or earlier in the same text. Corpus suffixes are ranked by their first
    ``seed_depth`` bytes, and prefix doubling extends the ranks to ``window`` bytes. A suffix then
    starts a repeated substring if and only if its rank is less than its corpus offset. The result
    is exact: it depends on neither hashing nor ``seed_depth``.

    Matches never cross document boundaries and may self-overlap. Null, empty and short texts have
    no spans; long texts are not truncated. Rows with a null id are dropped, and the rest are
    deduplicated by id. Empty input returns no rows.
    """
    if min(window, seed_depth) < 1:
        raise ValueError("window and seed_depth must be positive")
    depth = min(seed_depth, window)
    spark = documents.sparkSession
    documents = deduplicate_by_key(documents, "doc_id", "text")
    with stepwise(spark) as checkpoint:
        corpus = Corpus(documents)
        with stepwise(spark) as checkpoint_for_ranking:
            candidate_ranges = find_candidate_ranges(corpus, window, depth)
            suffixes = checkpoint_for_ranking(
                corpus.covered(candidate_ranges, window - depth + 1), "suffixes"
            )
        repeats = rank_by_prefix_doubling(
            corpus, compute_initial_ranks(corpus, suffixes, depth), depth, window
        )
        spans = checkpoint(
            corpus.with_ids(corpus.covered(repeats, window)), "repeated-spans"
        )
    marked = join_results(
        documents, spans.withColumnRenamed("spans", "repeated_spans"), "doc_id"
    )
    return marked.withColumn("repeated_spans", F.coalesce("repeated_spans", F.array()))


def remove_repeats(
    documents: DataFrame, window: int = 100, seed_depth: int = 32
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``. Null texts stay null.

    A character that is only partly covered by a span is removed entirely, so the texts remain
    valid UTF-8.
    """
    marked = mark_repeats(documents, window, seed_depth)
    return marked.withColumn(
        "text",
        _text_between_spans(
            F.col("text"), F.col("repeated_spans"), _snap_to_char_boundary
        ),
    )


def kept_bytes(text: Column, spans: Column) -> Column:
    """Return the exact bytes of ``text`` outside ``spans``. Multi-byte characters may be split."""
    return _text_between_spans(text, spans, lambda _data, place, _step: place).cast(
        "binary"
    )


def _text_between_spans(
    text: Column, spans: Column, adjust_offset: Callable[[Column, Column, int], Column]
) -> Column:
    """Concatenate the text outside ``spans``.

    ``adjust_offset`` may widen a span. It is called with step 1 for an end and -1 for a start.
    """

    def concat_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.coalesce(
                adjust_offset(data, F.get(spans, index - 1)["end"], 1), F.lit(0)
            )
            end = F.coalesce(
                adjust_offset(data, F.get(spans, index)["start"], -1), F.length(data)
            )
            return F.substr(data, start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
        )

    return F.when(F.size(spans) > 0, let(text.cast("binary"), concat_gaps)).otherwise(
        text
    )


def _snap_to_char_boundary(data: Column, place: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to offset ``place`` in direction ``step``."""
    offsets = [
        place + step * distance for distance in range(_MAX_CONTINUATION_BYTES + 1)
    ]
    continuation_flags = [
        F.substr(data, offset + 1, F.lit(1)).between(b"\x80", b"\xbf")
        for offset in offsets
    ]
    return F.coalesce(
        *(
            F.when(~is_continuation, offset)
            for offset, is_continuation in zip(offsets, continuation_flags)
        ),
        place,
    )
