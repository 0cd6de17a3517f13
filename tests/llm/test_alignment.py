"""Test token alignment against a reference that tokenizes whole texts and compares byte ranges."""

import json
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourledger.llm.alignment import align_tokenizers, aligner, runs, tasks
from hourledger.llm.alignment.aligner import Aligner
from hourledger.llm.alignment.vocabularies import ID_BITS
from hourledger.llm.queries import load_aligned_tokenizers, token_alignments
from tests.llm.corpora import documents, prose, load_sample_rows
from tests.support import collect_sorted_rows, sample_dir

TOKENIZER_FILES = load_aligned_tokenizers()
A = Tokenizer.from_str(TOKENIZER_FILES.byte_level)
B = SentencePieceProcessor(model_proto=TOKENIZER_FILES.sentencepiece)
A.encode_special_tokens = True

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}), 256)
}

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\0",
    "'s",
    "the",
]
TEXT_FRAGMENTS += [
    "a",
    "12",
    ".",
    "é",
    "\u0301",
    "日本",
    "😀",
    "\ufffd",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def bytes_of_b(number):
    piece = B.id_to_piece(number)
    is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
    return (
        bytes([int(piece[1:-1], 16)])
        if is_byte
        else piece.replace("\u2581", " ").encode()
    )


def reference_alignment(text):
    """Return a text's alignment groups as lists of A and B token IDs, and its links as ID pairs."""
    if not text:
        return [], []
    a = A.encode(f" {text}", add_special_tokens=False).ids
    b = B.encode(text)
    token_bytes = [bytes(map(CHAR_TO_BYTE.get, A.id_to_token(n))) for n in a], list(
        map(bytes_of_b, b)
    )
    if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], []
    byte_to_token = (
        [n for n, token in enumerate(side) for _ in token] for side in token_bytes
    )
    links = [(a[i], b[j]) for i, j in sorted(set(zip(*byte_to_token)))]
    a_index, b_index = (
        {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
        for side in token_bytes
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a[a_index[x] : a_index[y]], b[b_index[x] : b_index[y]]) for x, y in spans
    ], links


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_alignment_stats(texts):
    """Return the expected statistics rows per document and per token pair."""
    aligned = {doc_id: reference_alignment(text) for doc_id, text in texts.items()}
    counts = Counter(pair for _, links in aligned.values() for pair in set(links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    per_document = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            sha256(format_groups(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, (groups, links) in sorted(aligned.items())
    ]
    return per_document, sorted(
        (a, b, n, n == max_counts[a]) for (a, b), n in counts.items()
    )


@pytest.fixture(scope="module")
def align():
    return Aligner(TOKENIZER_FILES)


edge_case_texts = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, " ", " ", "\u2581"]), max_size=12
).map("".join)
entry_lists = st.lists(
    st.tuples(st.integers(0, 20), st.integers(1, 2**40)), max_size=15
)


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_texts, min_size=1))
def test_per_word_alignment_matches_whole_text_alignment(align, texts):
    assert align.by_words
    aligned = align(pa.array(texts))
    for text, links, encoded in zip(
        texts, aligned.links.to_pylist(), aligned.groups.to_pylist()
    ):
        expected_groups, expected_links = reference_alignment(text)
        assert encoded.decode().removesuffix(";") == format_groups(expected_groups)
        assert [divmod(pair, 1 << ID_BITS) for pair in links] == expected_links


def test_falls_back_to_whole_texts_when_tokenizer_crosses_word_boundaries():
    normalizer = {
        "type": "Replace",
        "pattern": {"String": "of the"},
        "content": "of  the",
    }
    tokenizer_json = json.dumps(
        json.loads(TOKENIZER_FILES.byte_level) | {"normalizer": normalizer}
    )
    align = Aligner(TOKENIZER_FILES._replace(byte_level=tokenizer_json))
    assert not align.by_words
    assert align(pa.array(["of the", "of a"])).sizes.tolist() == [[0, 0, 0], [2, 2, 2]]


def test_handles_word_cache_eviction_and_invalid_utf8(align, monkeypatch):
    monkeypatch.setattr(aligner, "_MOST_REMEMBERED_BYTES", 0)
    for _ in range(2):
        assert align(pa.array([b"of a", b"of \xff"])).sizes.tolist() == [
            [2, 2, 2],
            [0, 0, 0],
        ]


@given(st.lists(entry_lists, max_size=5))
def test_heap_merge_sums_counts_across_multi_frame_runs(inputs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runs, "_FRAME_RECORDS", 3)
        written = [
            runs.write_run([np.array(sorted(entries), runs.PAIR_COUNT_DTYPE)])
            for entries in inputs
        ]
        merged = list(
            runs.merge_counts(
                runs.read_run(run, runs.PAIR_COUNT_DTYPE) for run in written
            )
        )
    expected = Counter()
    for pair, count in (entry for entries in inputs for entry in entries):
        expected[pair] += count
    assert [entry for block in merged for entry in block.tolist()] == sorted(
        expected.items()
    )


def test_maxima_and_sums_are_independent_of_frame_boundaries(monkeypatch):
    monkeypatch.setattr(runs, "_FRAME_RECORDS", 2)
    texts = {doc_id: prose(Random(doc_id), 30) for doc_id in range(12)}
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    spills = pa.Table.from_batches(
        tasks.spill(TOKENIZER_FILES, 1, 1, [batch[:5], batch[5:]])
    ).to_pylist()
    stripe = pa.Table.from_pylist(
        [
            {"partition": 0, "stripe": 0, "run": spill["runs"][0]}
            | {"doc_ids": [document["doc_id"] for document in spill["documents"]]}
            for spill in spills
        ]
    )
    sums = tasks.hand_back(stripe, tasks.count_records(stripe))
    expected = [(row[0], *row[5:7]) for row in reference_alignment_stats(texts)[0]]
    assert (
        len(spills) == 2
        and [tuple(row.values()) for row in sums.to_pylist()] == expected
    )


def test_multi_level_merge_handles_edge_case_texts_and_duplicates(large_spark):
    rng = Random(9)
    texts = [
        None,
        "",
        " ",
        "lower \u2581 eighth",
        "<|endoftext|> <s>",
        prose(rng, 40_000),
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(60)] + [
        "a copied text"
    ] * 40
    texts = dict(enumerate(texts, -3))
    docs_df = documents(
        large_spark, [*texts.items(), (9, texts[9]), (None, "lost")]
    ).repartition(8)
    alignment = align_tokenizers(
        docs_df, TOKENIZER_FILES, radix_bits=2, spill_records=1, fan_in=2
    )

    assert alignment.stripes > 2
    per_document, per_pair = reference_alignment_stats(texts)
    assert collect_sorted_rows(alignment.documents()) == per_document
    assert collect_sorted_rows(alignment.pairs()) == per_pair
    assert collect_sorted_rows(alignment.groups()) == [
        (n, reference_alignment(text)[0]) for n, text in texts.items()
    ]


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_corpus_without_tokens(spark, texts):
    alignment = align_tokenizers(documents(spark, texts.items()), TOKENIZER_FILES)
    actual = collect_sorted_rows(alignment.documents()), collect_sorted_rows(
        alignment.pairs()
    )
    assert actual == reference_alignment_stats(texts)


def test_matches_reference_on_sample_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows("documents")}
    result_df = token_alignments(spark, sample_dir("sf0.001"))
    assert collect_sorted_rows(result_df) == reference_alignment_stats(texts)[0]
