"""Lexical retrieval: rank documents for each query by their matching terms."""

from hourledger.llm.lexical.ranking import rank_documents
from hourledger.llm.lexical.scoring import Scoring

__all__ = ["Scoring", "rank_documents"]
