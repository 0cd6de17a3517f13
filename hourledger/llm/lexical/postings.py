"""Tokenize texts and build an inverted index of each partition in bounded-size shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourledger.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    owners,
    sliced,
)

Batches = Iterator[pa.RecordBatch]

DOC_INDEX_DTYPE = np.dtype("<u2")
COUNT_DTYPE = np.dtype("<u4")
SHARD_SCHEMA = (
    "shard long, doc_ids array<long>, lengths array<long>, n_terms long, "
    "postings array<struct<term binary, holders long, places binary, counts binary>>"
)

_MAX_POSTINGS = 1 << 21
# Byte lookup table that lowercases ASCII letters and maps delimiters (non-alphanumeric ASCII) to 0.
_TERM_BYTES = np.array(
    [
        byte if byte > 0x7F else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts, returning a flat array of UTF-8 terms and the term count per text."""
    data, offsets = byte_view(texts)
    data = _TERM_BYTES[data]
    in_term = data != 0
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_term[1:] & in_term[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_term & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_term & ~is_continuation[1:]) + 1 - starts
    return binary_array(data[in_term], lengths), np.diff(
        np.searchsorted(starts, offsets)
    )


def list_terms(batches: Batches) -> Batches:
    """Replace the ``text`` column with a ``terms`` column of its sorted, distinct terms."""
    for batch in sliced(batches, "text"):
        terms, term_counts = split_terms(batch["text"])
        term_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(term_counts), terms
        ).to_pylist()
        distinct_terms = pa.array(
            [sorted(set(tokens)) for tokens in term_lists], pa.list_(pa.binary())
        )
        yield batch.drop_columns(["text"]).append_column("terms", distinct_terms)


def invert(wanted: pa.Array | None, shard_size: int, batches: Batches) -> Batches:
    """Build an inverted index of ``(doc_id, text)`` rows, yielding one row per shard.

    Only the ``wanted`` terms are indexed, or all terms if it is None. For each term, ``holders`` is
    its document frequency in the shard, ``places`` holds the shard-local indices of the documents
    that contain it, and ``counts`` holds its term frequency in each.
    """
    builder = _ShardBuilder()
    for batch in sliced(batches, "text"):
        while len(batch):
            remaining_capacity = shard_size - builder.documents
            builder.add(batch[:remaining_capacity], wanted)
            batch = batch[remaining_capacity:]
            if builder.documents == shard_size or builder.postings >= _MAX_POSTINGS:
                yield builder.closed()
                builder = _ShardBuilder()
    if builder.documents:
        yield builder.closed()


class _ShardBuilder:
    def __init__(self):
        self.documents = self.postings = self._listed_terms = 0
        self._terms: list[pa.Array] = []
        self._slices: list[tuple[np.ndarray, ...]] = []

    def add(self, batch: pa.RecordBatch, wanted: pa.Array | None) -> None:
        terms, lengths = split_terms(batch["text"])
        encoded = terms.dictionary_encode()
        vocab = encoded.dictionary
        term_idx = encoded.indices.to_numpy()
        doc_idx = owners(lengths)
        if wanted is not None:
            is_wanted = pc.is_in(vocab, wanted).to_numpy(zero_copy_only=False)
            vocab = vocab.filter(is_wanted)
            token_mask = is_wanted[term_idx]
            term_idx = (np.cumsum(is_wanted) - 1)[term_idx[token_mask]]
            doc_idx = doc_idx[token_mask]

        pairs, counts = np.unique(
            term_idx.astype(np.int64) * len(batch) + doc_idx, return_counts=True
        )
        term_idx, doc_idx = np.divmod(pairs, len(batch))
        doc_idx = (doc_idx + self.documents).astype(DOC_INDEX_DTYPE)
        postings = term_idx + self._listed_terms, doc_idx, counts.astype(COUNT_DTYPE)
        self._slices.append((batch["doc_id"].to_numpy().copy(), lengths, *postings))
        self._terms.append(vocab)
        self._listed_terms += len(vocab)
        self.documents += len(batch)
        self.postings += len(pairs)

    def closed(self) -> pa.RecordBatch:
        doc_ids, lengths, raw_term_idx, doc_idx, counts = map(
            np.concatenate, zip(*self._slices)
        )
        encoded = pa.concat_arrays(self._terms).dictionary_encode()
        term_idx = encoded.indices.to_numpy()[raw_term_idx]
        order = np.argsort(term_idx, kind="stable")
        doc_freqs = np.bincount(term_idx)
        posting_lists = (
            binary_array(values[order], doc_freqs) for values in (doc_idx, counts)
        )
        postings = pa.StructArray.from_arrays(
            [encoded.dictionary, doc_freqs, *posting_lists],
            ["term", "holders", "places", "counts"],
        )

        def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays([0, len(values)], values)

        return pa.record_batch(
            {
                "shard": doc_ids[:1],
                "doc_ids": wrap_in_list(doc_ids),
                "lengths": wrap_in_list(lengths),
                "n_terms": lengths.sum(keepdims=True),
                "postings": wrap_in_list(postings),
            }
        )
