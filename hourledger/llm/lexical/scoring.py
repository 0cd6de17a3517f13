"""BM25 scoring in integer arithmetic, so that scores do not depend on summation order."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class CorpusSize(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    documents: int
    terms: int


@dataclass(frozen=True)
class Scoring:
    """BM25 parameters: k1 (term frequency saturation) in tenths, b (length normalization) in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, doc_freq: Column, corpus: CorpusSize) -> Column:
        """Return a term's inverse document frequency in thousandths, which is never negative."""
        return F.floor(1000 * F.log((2 * corpus.documents + 2) / (2 * doc_freq + 1)))

    def length_norms(self, lengths: np.ndarray, corpus: CorpusSize) -> np.ndarray:
        """Return length normalization factors, where a document of average length gets 100.

        Uses Python integers because the intermediate product can overflow 64 bits.
        """
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * corpus.documents) // corpus.terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return each term's contribution to a document's score, given its term frequency."""
        term_freqs = term_freqs.astype(np.int64)
        return weights * (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )
