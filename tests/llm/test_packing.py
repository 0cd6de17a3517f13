"""Test token IDs against the tokenizer and bin packing against optimal and best-fit references."""

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourledger.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from hourledger.llm.packing import assemble_sequences, pack_pieces
from hourledger.llm.queries import packed_pieces, tokenizer_path
from hourledger.llm.tokens import build_encoder, tokenize_documents
from tests.llm.corpora import (
    documents,
    prose,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import by_key, make_df, collect_sorted_rows, sample_dir

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return reference_tokenizer, build_encoder(reference_tokenizer)


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:n], *loads[n + 1 :], load + first)))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def expand_bin_patterns(patterns):
    return [
        list(Counter(dict(p.contents)).elements())
        for p in patterns
        for _ in range(p.bins)
    ]


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), np.array(chunk, "<u4").tobytes()


def collect_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(3, 30), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining = reduce_by_dominance(Counter(lengths), 30)
    bins = expand_bin_patterns(fixed)
    remaining = list(Counter(remaining).elements())
    assert sorted(sum(bins, remaining)) == sorted(lengths)
    assert all(sum(contents) <= 30 for contents in bins)
    assert len(bins) + optimal_bin_count(remaining, 30) == optimal_bin_count(
        lengths, 30
    )


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(
        {99: 2, 70: 1, 30: 1, 40: 1, 35: 1, 24: 1}, 100
    )
    assert (expand_bin_patterns(fixed), remaining) == (
        [[99], [99], [70, 30], [40, 35, 24]],
        {},
    )


@given(st.lists(st.integers(1, 20), max_size=80))
def test_batched_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(lengths), 20)))
    ) == sorted(loads)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {length: 10**10 // (50 + length) for length in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert sum(len(pattern.contents) for pattern in plan) < 20_000
    assert sum(pattern.bins for pattern in plan) < 1.0001 * total_tokens / 2048


fragments = st.sampled_from(
    [*" \n\t.,!'#sİΣÉßé\u0301\xa0\x1c1", "The", "'re", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=300)
@example(["İ."])
@given(
    st.lists(
        st.lists(fragments | st.text(max_size=4)).map("".join), min_size=1, max_size=4
    )
)
def test_encoder_ids_match_tokenizer(both_encoders, texts):
    reference_tokenizer, encode = both_encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode(pa.array(texts)).to_pylist() == expected


def test_sequences_preserve_all_tokens(large_spark, tokenizer):
    rng = Random(11)
    rows = [(doc_id, prose(rng, rng.randint(1, 20))) for doc_id in range(200)]
    rows += [(doc_id, "the same few words") for doc_id in range(200, 400)]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "a " * 63),
        (-4, "a " * 64),
        (-5, prose(rng, 20_000)),
    ]
    rows += [rows[0], (None, "no id")]
    packed_df = pack_pieces(
        tokenize_documents(documents(large_spark, rows), tokenizer_path(), 64), 64
    )
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        expected_pieces(tokenizer, rows, 64)
    )
    assembled = by_key(assemble_sequences(packed_df), "sequence_id")
    for sequence_id, pieces in collect_contiguous_sequences(actual, 64).items():
        assert assembled[sequence_id].ids == b"".join(piece.ids for piece in pieces)


def test_id_width_is_configurable_but_must_fit_vocabulary(spark, tokenizer):
    docs_df = documents(spark, [(1, "a zebra<|endoftext|>")])
    (piece,) = tokenize_documents(docs_df, tokenizer_path(), id_bytes=2).collect()
    expected = tokenizer.encode(docs_df.first().text, add_special_tokens=False).ids
    assert np.frombuffer(piece.ids, "<u2").tolist() == [*expected, 0]
    with pytest.raises(ValueError, match="do not fit"):
        tokenize_documents(docs_df, tokenizer_path(), id_bytes=1)


def test_extra_columns_pass_through_unless_overwritten(spark):
    pieces_df = with_conflicting_columns(
        make_df(spark, PIECES_SCHEMA, [(1, 0, 6), (2, 0, 4)])
    )
    actual = collect_sorted_rows(
        pack_pieces(pieces_df, 10), "doc_id", "offset", "first", "row"
    )
    assert actual == [(1, 0, "extra", "extra"), (2, 6, "extra", "extra")]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            make_df(
                spark, PIECES_SCHEMA, [(1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 1)]
            ),
            10,
        )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_documents(documents(spark, []), tokenizer_path())
    ).isEmpty()


def test_sample_documents_match_reference_and_pack_efficiently(spark, tokenizer):
    rows = [(row["doc_id"], row["text"]) for row in load_sample_rows("documents")]
    expected = [
        (*row[:4], zlib.crc32(row[4])) for row in expected_pieces(tokenizer, rows, 2048)
    ]
    actual = packed_pieces(spark, sample_dir("sf0.001")).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    min_sequences = sum(row.length for row in actual) / 2048
    assert len(collect_contiguous_sequences(actual, 2048)) <= 1.01 * min_sequences + 1
