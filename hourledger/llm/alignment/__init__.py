"""Token alignment between two tokenizers applied to the same texts."""

from hourledger.llm.alignment.corpus import align_tokenizers
from hourledger.llm.alignment.vocabularies import TokenizerPair

__all__ = ["TokenizerPair", "align_tokenizers"]
