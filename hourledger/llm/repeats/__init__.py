"""Exact substring deduplication: remove passages seen earlier in a corpus, by ranking suffixes."""

from hourledger.llm.repeats.spans import kept_bytes, mark_repeats, remove_repeats

__all__ = ["kept_bytes", "mark_repeats", "remove_repeats"]
