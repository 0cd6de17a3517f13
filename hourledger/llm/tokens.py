"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from hourledger.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    owners,
    ranges,
    sliced,
    then_release,
)
from hourledger.llm.words import text_or_empty

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_SLICE_BYTES = 6 << 20
_MAX_CACHED_WORDS = 500_000
# Latin-1 letters only, since some other letters become marks under Unicode normalization.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_TRAILING_PUNCTUATION = rf"^({_LETTER}+)([!#$%&*,.:;?]+)$"
# Sample texts that validate every assumption of _WordEncoder before it is used.
_PROBE_TEXTS = [
    "The  quick,\tBROWN fox's\r\n\nden: unquestionably (3.14) naïve ÉCOLE!! x1 日本語。",
    " of the the,of the.\x0bin\x0cthe\x1fend*** e\u0301 \u0301a ΟΔΟΣ. ",
]

Encoder = Callable[[pa.Array], pa.LargeListArray]


def tokenize_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize ``documents(doc_id, text)``, append ``end_id``, and chunk at ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids``. The ids are packed as little-endian unsigned integers of ``id_bytes``
    bytes, which must be wide enough for the vocabulary. Every chunk except a document's last has
    exactly ``max_tokens`` tokens. The tokenizer file is read on the driver and sent to the tasks.

    A null or empty text yields only ``end_id``. Every row is treated as a separate document, even
    if its id is null or duplicated, as in a dataset mix. Other columns are ignored. Empty input
    returns no rows.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if (
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        >> 8 * id_bytes
    ):
        raise ValueError(f"the token ids do not fit {id_bytes} bytes")
    tokenize_fn = partial(
        _tokenize_and_chunk, definition, max_tokens, end_id, np.dtype(f"<u{id_bytes}")
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(partial(then_release, tokenize_fn), _PIECE_SCHEMA)


def build_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a function from texts to token ids, with per-word caching if the tokenizer allows."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, BPE):
        # The model's internal cache is never freed, so worker memory would grow with every task.
        tokenizer.model._resize_cache(0)
    text_encoder = partial(_encode, tokenizer)
    word_encoder = _WordEncoder(tokenizer)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = pa.array(
        _PROBE_TEXTS + [f"{token} a{token}b {token.upper()}." for token in added_tokens]
    )
    return (
        word_encoder
        if word_encoder(probes).equals(text_encoder(probes))
        else text_encoder
    )


class _WordEncoder:
    """Encoder that caches token ids per word.

    Assumes the tokenizer lowercases, drops whitespace and splits letters from punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        letters = re.findall(_LETTER, bytes(range(256)).decode("latin-1"))
        self._spellings = {
            ord(letter): _normalize_and_pretokenize(tokenizer, letter)
            for letter in letters
        }
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        return _encode_by_distinct_words(texts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        separated = pc.replace_substring_regex(words, _TRAILING_PUNCTUATION, r"\1 \2")
        return _encode_by_distinct_words(separated, self._look_up)

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        num_cached = len(self._words)
        all_words = pa.concat_arrays([self._words, words.cast(pa.large_string())])
        dict_encoded = all_words.dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(self._words[num_cached:])]
        )
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode_new(self, words: pa.Array) -> pa.LargeListArray:
        """Encode uncached words. Alphabetic words need no splitting and go directly to the model."""
        is_alpha = pc.match_substring_regex(words, f"^{_LETTER}+$").to_numpy(
            zero_copy_only=False
        )
        normalized = (
            word.translate(self._spellings)
            for word in words.filter(is_alpha).to_pylist()
        )
        alpha_ids = (
            [t.id for t in tokens]
            for tokens in map(self._tokenizer.model.tokenize, normalized)
        )
        id_arrays = [
            pa.array(alpha_ids, _TOKEN_IDS_TYPE),
            _encode(self._tokenizer, words.filter(~is_alpha)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _normalize_and_pretokenize(tokenizer: Tokenizer, letter: str) -> str:
    normalized = (
        tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
    )
    if tokenizer.pre_tokenizer is None:
        return normalized
    return "".join(
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    )


def _encode_by_distinct_words(texts: pa.Array, encode: Encoder) -> pa.LargeListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.LargeListArray.from_arrays(
        ids.offsets.take(word_lists.offsets), ids.values
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    encodings = (
        encoding
        for batch in sliced([pa.record_batch({"text": texts})], "text")
        for encoding in tokenizer.encode_batch_fast(
            batch["text"].to_pylist(), add_special_tokens=False
        )
    )
    return pa.array((encoding.ids for encoding in encodings), _TOKEN_IDS_TYPE)


def _tokenize_and_chunk(
    definition: str,
    max_tokens: int,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = None
    for batch in sliced(batches, "text", limit=_SLICE_BYTES):
        encode = encode or build_encoder(Tokenizer.from_str(definition))
        encoded = encode(batch["text"])
        token_counts = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), lengths_to_offsets(token_counts)[1:], end_id
        )

        chunk_counts = token_counts // max_tokens + 1
        doc_indices = owners(chunk_counts)
        chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_lengths = np.minimum(
            token_counts[doc_indices] + 1 - chunk_indices * max_tokens, max_tokens
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_tokens,
                "length": chunk_lengths,
                "ids": binary_array(ids.astype(id_type, copy=False), chunk_lengths),
            }
        )
