"""Top-k search within one shard using term presence bitmasks.

Each term has a bitmap of the documents that contain it. Transposing the bitmaps of a query's terms
gives each document a mask of the terms it matches. A document's score is bounded by the sum of the
maximum impacts of those terms, so distinct masks are processed in descending order of upper bound,
and the search stops at the first one that cannot reach the kth best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourledger.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    owners,
    unpack_records,
)
from hourledger.llm.lexical.postings import COUNT_DTYPE, DOC_INDEX_DTYPE
from hourledger.llm.lexical.scoring import CorpusSize, Scoring

_WORD_BITS = 64
_WAVE_GROWTH = 2
_ONE = np.uint64(1)


class ScoreThreshold(NamedTuple):
    """The top-k cutoff. A hit needs a higher ``score``, or an equal one and a smaller ``doc_id``."""

    score: int = 0
    doc_id: int = -(2**63)


class MaskIndex:
    """A bitmap index of a shard's postings and ``impacts``, sorted by ``term`` and ``doc_indices``."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        term: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
    ):
        self._doc_ids = doc_ids
        self._impacts = impacts
        self._maxima = np.zeros(term.max(initial=0) + 1, np.int64)
        np.maximum.at(self._maxima, term, impacts)

        self._bitmaps = np.zeros(
            (len(self._maxima), len(doc_ids) // _WORD_BITS + 1), np.uint64
        )
        word_idx, bit_mask = self._position(term, doc_indices)
        np.add.at(self._bitmaps.reshape(-1), word_idx, bit_mask)
        # The number of set bits before a posting's bit is its index into the impacts array.
        self._bits_before = lengths_to_offsets(np.bitwise_count(self._bitmaps).ravel())
        self.documents_scored = 0

    def search(
        self, terms: np.ndarray, k: int, threshold: ScoreThreshold
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents above ``threshold``, best first."""
        terms = terms[np.argsort(self._maxima[terms])]
        doc_indices, offsets, upper_bounds = self._by_mask(
            terms, self._candidates(terms, threshold.score)
        )
        ids = scores = np.zeros(0, np.int64)
        start, batch_size = 0, k
        while start < (
            num_viable_groups := np.searchsorted(
                -upper_bounds, -threshold.score, "right"
            )
        ):
            end = min(
                np.searchsorted(offsets, offsets[start] + batch_size), num_viable_groups
            )
            batch = doc_indices[offsets[start] : offsets[end]]
            batch_ids = self._doc_ids[batch]
            batch_scores = self._scores(terms, batch)
            is_hit = (batch_scores > threshold.score) | (
                (batch_scores == threshold.score) & (batch_ids < threshold.doc_id)
            )
            ids = np.append(ids, batch_ids[is_hit])
            scores = np.append(scores, batch_scores[is_hit])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                threshold = ScoreThreshold(scores[-1], ids[-1])
            start, batch_size = end, batch_size * _WAVE_GROWTH
        return ids, scores

    def _candidates(self, terms: np.ndarray, min_score: int) -> np.ndarray:
        """Return the indices of documents that contain at least one essential term.

        The lowest-impact terms are non-essential if together they cannot reach ``min_score``.
        """
        essential_terms = terms[np.cumsum(self._maxima[terms]) >= max(min_score, 1)]
        union = np.bitwise_or.reduce(self._bitmaps[essential_terms], axis=0)
        return np.flatnonzero(np.unpackbits(union.view(np.uint8), bitorder="little"))

    def _by_mask(
        self, terms: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return document indices grouped by mask, group offsets and descending upper bounds."""
        group_ids = np.zeros(len(doc_indices), np.int64)
        upper_bounds = np.zeros(1, np.int64)
        for term_chunk, presence in self._presence(terms, doc_indices):
            bit_values = _ONE << np.arange(len(term_chunk), dtype=np.uint64)
            masks, mask_ids = np.unique(
                np.einsum("t,tp->p", bit_values, presence), return_inverse=True
            )
            mask_bounds = (masks[:, None] & bit_values != 0) @ self._maxima[term_chunk]
            if len(upper_bounds) == 1:
                group_ids = mask_ids
                upper_bounds = upper_bounds + mask_bounds
            else:
                pairs, group_ids = np.unique(
                    group_ids * len(masks) + mask_ids, return_inverse=True
                )
                upper_bounds = (
                    upper_bounds[pairs // len(masks)] + mask_bounds[pairs % len(masks)]
                )
        group_order = np.argsort(-upper_bounds)
        group_ranks = np.argsort(group_order)[group_ids]
        group_sizes = np.bincount(group_ranks, minlength=len(upper_bounds))
        return (
            doc_indices[np.argsort(group_ranks)],
            lengths_to_offsets(group_sizes),
            upper_bounds[group_order],
        )

    def _scores(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        self.documents_scored += len(doc_indices)
        scores = np.zeros(len(doc_indices), np.int64)
        for term_chunk, presence in self._presence(terms, doc_indices):
            row, column = np.nonzero(presence)
            word_idx, bit_mask = self._position(term_chunk[row], doc_indices[column])
            rank_in_word = np.bitwise_count(
                self._bitmaps.reshape(-1)[word_idx] & (bit_mask - _ONE)
            )
            np.add.at(
                scores,
                column,
                self._impacts[self._bits_before[word_idx] + rank_in_word],
            )
        return scores

    def _presence(
        self, terms: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of up to ``_WORD_BITS`` terms, each with its binary term-document matrix."""
        for start in range(0, len(terms), _WORD_BITS):
            term_chunk = terms[start : start + _WORD_BITS]
            bits = np.unpackbits(
                self._bitmaps[term_chunk].view(np.uint8), axis=1, bitorder="little"
            )
            yield term_chunk, bits.take(doc_indices, axis=1)

    def _position(
        self, term: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's word index in the flattened bitmaps and its bit mask in that word."""
        word_idx, bit_idx = np.divmod(doc_indices, _WORD_BITS)
        return term * self._bitmaps.shape[1] + word_idx, _ONE << bit_idx.astype(
            np.uint64
        )


def search_shard(
    postings: pa.Table,
    request: pa.Table,
    k: int,
    scoring: Scoring,
    corpus_size: CorpusSize,
) -> pa.Table:
    """Return ``item``, ``doc_id`` and ``score`` for a shard's top ``k`` documents per query item.

    ``request`` is a single row with the shard's ``doc_ids`` and ``lengths`` and a batch of query
    ``items``.
    """
    hits = [np.zeros((3, 0), np.int64)]
    if len(postings) and len(request):
        doc_ids, lengths, items = (
            request[name][0].values for name in ("doc_ids", "lengths", "items")
        )
        doc_freqs, weights = columns_to_numpy(postings, "holders", "weight")
        term = owners(doc_freqs)
        doc_indices = unpack_records(postings["places"], DOC_INDEX_DTYPE)
        norms = scoring.length_norms(lengths.to_numpy(), corpus_size)
        impacts = scoring.impacts(
            weights[term],
            unpack_records(postings["counts"], COUNT_DTYPE),
            norms[doc_indices],
        )
        index = MaskIndex(doc_ids.to_numpy(), term, doc_indices, impacts)

        item_ids, terms, *threshold_cols = items.flatten()
        term_indices = pc.index_in(
            terms.flatten(), postings["term"].combine_chunks()
        ).fill_null(-1)
        terms_per_item = np.split(
            term_indices.to_numpy(), np.cumsum(terms.value_lengths())[:-1]
        )
        for item_id, item_terms, *threshold in zip(
            item_ids.to_pylist(),
            terms_per_item,
            *(c.to_pylist() for c in threshold_cols),
        ):
            ids, scores = index.search(
                item_terms[item_terms >= 0], k, ScoreThreshold(*threshold)
            )
            hits.append(np.stack([np.full(len(ids), item_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), ["item", "doc_id", "score"])
