"""Split text into words on ASCII whitespace, hash the words and build shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourledger.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    owners,
    ranges,
    find_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

_SHINGLE_BITS = 48


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


class HashedWords(NamedTuple):
    """The word hashes of a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    per_text: np.ndarray


class Shingles(NamedTuple):
    """The distinct shingles of each text with their counts, sorted by text index and hash."""

    text: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    data, offsets = byte_view(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # A word's hash is the sum of its 8-byte chunk hashes, each salted with the remaining length.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(np.uint64)
    chunks = sliding_uint64_view(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks <<= 64 - 8 * np.minimum(remaining, 8)
    hashes = np.add.reduceat(
        mix64(chunks + remaining * GOLDEN_GAMMA), lengths_to_offsets(chunk_counts)[:-1]
    )
    return HashedWords(hashes, np.diff(np.searchsorted(starts, offsets)))


def build_shingles(words: HashedWords, width: int) -> Shingles:
    """Build ``width``-word shingles for one slice of texts. A shorter text yields one shingle."""
    if len(words.per_text) >> (64 - _SHINGLE_BITS):
        raise ValueError("too many texts for one slice")
    offsets = lengths_to_offsets(words.per_text + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], words.per_text)] = words.hashes
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[i : i + len(rolling_hashes)]
        )

    shingles_per_text = np.maximum(words.per_text - width + 1, 1)
    hashes = mix64(rolling_hashes[ranges(offsets[:-1], shingles_per_text)]) >> (
        64 - _SHINGLE_BITS
    )
    keys = np.sort(
        owners(shingles_per_text).astype(np.uint64) << _SHINGLE_BITS | hashes
    )
    starts, counts = find_runs(keys)
    text_indices = (keys[starts] >> _SHINGLE_BITS).astype(np.int64)
    return Shingles(text_indices, keys[starts] & ((1 << _SHINGLE_BITS) - 1), counts)
