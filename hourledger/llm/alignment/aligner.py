"""Align two tokenizations of a text using the byte offsets at which their tokens end.

Each offset where either tokenizer ends a token defines one *link* between the two tokens that cover
the preceding byte. An offset where both tokenizers end a token is also a *group* boundary.

If neither tokenizer uses context across the space before a word, a text's alignment is the
concatenation of its word alignments. A task then caches the result for each distinct word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourledger.llm.alignment.vocabularies import (
    ID_BITS,
    TokenizerAdapter,
    TokenizerPair,
)
from hourledger.llm.arrays import byte_view, lengths_to_offsets

_MOST_REMEMBERED_BYTES = 64 << 20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Sample texts used to verify that word-level alignment matches full-text alignment.
_PROBE_TEXTS = [
    "The  quick, brown fox's \t den:   of the (3.14) naïve ÉCOLE!! 1 2 000 日本語 。 ",
    "  in the\n\n end . . . - - \u00a0 \u00a0 x\u2003 y \u0301a 's <s> <|endoftext|> New York\r\n ",
]


class AlignedBatch(NamedTuple):
    """Alignments for a batch of texts, empty for any text that fails a tokenizer round trip.

    ``sizes`` has one row per text: the A token count, B token count and group count. ``links``
    lists each text's token pairs, packed as ``a_id << ID_BITS | b_id``. ``groups`` holds each
    text's groups serialized as ``a1,a2|b1;a3|b2,b3;``.
    """

    sizes: np.ndarray
    links: pa.LargeListArray
    groups: pa.LargeBinaryArray

    def followed_by(self, other: AlignedBatch) -> AlignedBatch:
        merged_arrays = (
            pa.concat_arrays(arrays) for arrays in zip(self[1:], other[1:])
        )
        return AlignedBatch(np.vstack([self.sizes, other.sizes]), *merged_arrays)

    def joined(self, indices: np.ndarray, word_counts: np.ndarray) -> AlignedBatch:
        """Concatenate the word alignments at ``indices`` into texts of at least one word each."""
        starts = lengths_to_offsets(word_counts)[:-1]
        sizes = self.sizes.take(indices, axis=0)
        is_exact = np.minimum.reduceat(sizes[:, 0], starts) > 0
        indices = indices[np.repeat(is_exact, word_counts)]
        boundaries = lengths_to_offsets(word_counts * is_exact)
        links = self.links.take(indices)
        return AlignedBatch(
            np.add.reduceat(sizes, starts, dtype=np.int64) * is_exact[:, None],
            pa.LargeListArray.from_arrays(links.offsets.take(boundaries), links.values),
            _concat_pieces(self.groups.take(indices), boundaries),
        )


class Aligner:
    """Align texts, caching word alignments up to a memory limit."""

    def __init__(self, tokenizers: TokenizerPair):
        self._sides = tokenizers.load()
        self._token_sizes = [
            np.diff(byte_view(side.spellings)[1]) for side in self._sides
        ]
        ids = pa.array(np.arange(max(map(len, self._token_sizes)))).cast(pa.string())
        delimited_ids = [
            pc.binary_join_element_wise(ids, "", delimiter) for delimiter in ",|;"
        ]
        self._marked_ids = pa.concat_arrays(delimited_ids).cast(pa.large_binary())
        self._forget()

        probes = _prepend_space(pa.array(_PROBE_TEXTS))
        self.by_words = self._by_words(probes).groups.equals(self._whole(probes).groups)

    def __call__(self, texts: pa.Array) -> AlignedBatch:
        """Prepend a space to each text and align it. Texts must be non-null."""
        return (self._by_words if self.by_words else self._whole)(_prepend_space(texts))

    def _by_words(self, texts: pa.Array) -> AlignedBatch:
        if (
            self._words.nbytes + sum(array.nbytes for array in self._known)
            > _MOST_REMEMBERED_BYTES
        ):
            self._forget()
        words, word_counts = _split_words(texts)
        words = words.dictionary_encode()
        num_cached = len(self._words)
        encoded_words = pa.concat_arrays(
            [self._words, words.dictionary]
        ).dictionary_encode()
        self._words = encoded_words.dictionary
        self._known = self._known.followed_by(self._whole(self._words[num_cached:]))
        cache_indices = encoded_words.indices[num_cached:].take(words.indices)
        return self._known.joined(cache_indices.to_numpy(), word_counts)

    def _whole(self, texts: pa.Array) -> AlignedBatch:
        # Invalid UTF-8 is replaced here, so the text fails the round-trip check and gets no tokens.
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        tokens = [
            pa.array(side.encode(strings), pa.large_list(pa.int64()))
            for side in self._sides
        ]
        is_exact = np.logical_and(
            *map(_check_round_trip, self._sides, tokens, [texts, texts])
        )
        a_ids, b_ids = (
            token_lists.filter(is_exact).flatten().to_numpy() for token_lists in tokens
        )
        text_ends = lengths_to_offsets(np.diff(byte_view(texts)[1]) * is_exact)
        a_ends, b_ends = (
            np.cumsum(sizes[ids])
            for sizes, ids in zip(self._token_sizes, (a_ids, b_ids))
        )

        end_counts = np.bincount(np.concatenate([a_ends, b_ends])).astype(np.int8)
        link_ends = np.flatnonzero(end_counts)
        group_ends = np.flatnonzero(end_counts == 2)
        links = (
            a_ids[a_ends.searchsorted(link_ends)] << ID_BITS
            | b_ids[b_ends.searchsorted(link_ends)]
        )

        # Within a group, A tokens come first. The last A token ends in "|" and the last B in ";".
        token_ends = np.concatenate([a_ends, b_ends])
        delimiter_codes = np.repeat([1, 2], [len(a_ids), len(b_ids)]) * (
            end_counts[token_ends] == 2
        )
        order = np.argsort(np.searchsorted(group_ends, token_ends), kind="stable")
        lookup_indices = (
            np.concatenate([a_ids, b_ids])
            + delimiter_codes * (len(self._marked_ids) // 3)
        )[order]

        a_offsets, b_offsets, group_offsets, link_offsets = (
            np.searchsorted(ends, text_ends, "right")
            for ends in (a_ends, b_ends, group_ends, link_ends)
        )
        return AlignedBatch(
            np.diff([a_offsets, b_offsets, group_offsets]).T.astype(
                np.int32, order="C"
            ),
            pa.LargeListArray.from_arrays(link_offsets, links),
            _concat_pieces(
                self._marked_ids.take(lookup_indices), a_offsets + b_offsets
            ),
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._known = self._whole(self._words)


def _prepend_space(texts: pa.Array) -> pa.Array:
    data, offsets = byte_view(texts)
    return _binary_array_from_offsets(
        np.insert(data, offsets[:-1], 0x20), offsets + np.arange(len(offsets))
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-empty texts before each single space whose next byte cannot start whitespace."""
    data, offsets = byte_view(texts)
    spaces = (
        np.flatnonzero((data[:-2] != 0x20) & (data[1:-1] == 0x20) & (data[2:] > 0x20))
        + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _binary_array_from_offsets(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _check_round_trip(
    side: TokenizerAdapter, tokens: pa.LargeListArray, texts: pa.Array
) -> np.ndarray:
    """Return a mask of the texts whose tokens decode to exactly the original bytes."""
    decoded = _concat_pieces(
        side.spellings.take(tokens.flatten()), tokens.offsets.to_numpy()
    )
    return pc.equal(decoded, texts).to_numpy(zero_copy_only=False)


def _concat_pieces(pieces: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the pieces between consecutive boundaries into one binary value each."""
    data, offsets = byte_view(pieces)
    return _binary_array_from_offsets(data, offsets[boundaries])


def _binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
