"""Extract the main text from web pages."""

from hourledger.llm.extraction.main_text import (
    extract_main_text,
    train_block_classifier,
)

__all__ = ["extract_main_text", "train_block_classifier"]
