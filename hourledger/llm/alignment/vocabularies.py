"""Adapters that expose each tokenizer as an encode function and an id-to-bytes lookup table."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

ID_BITS = 20

_WORD_START = "\u2581"
_BPE_SETTINGS = (
    "unk_token continuing_subword_prefix end_of_word_suffix fuse_unk byte_fallback ignore_merges"
).split()


class TokenizerAdapter(NamedTuple):
    """``encode`` expects texts with a leading space. ``spellings`` maps token ids to bytes."""

    encode: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array


class TokenizerPair(NamedTuple):
    """Serialized tokenizers A (byte-level BPE) and B (SentencePiece, which prepends a space)."""

    byte_level: str
    sentencepiece: bytes

    @classmethod
    def read(cls, byte_level_path: str, sentencepiece_path: str) -> TokenizerPair:
        """Read both files on the driver. Tasks carry the contents, so executors need no copy."""
        return cls(
            Path(byte_level_path).read_text("utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )

    def load(self) -> tuple[TokenizerAdapter, TokenizerAdapter]:
        adapters = _load_byte_level_tokenizer(
            self.byte_level
        ), _load_sentencepiece_tokenizer(self.sentencepiece)
        if max(len(adapter.spellings) for adapter in adapters) > 1 << ID_BITS:
            raise ValueError(f"the token ids do not fit {ID_BITS} bits")
        return adapters


def _load_byte_level_tokenizer(tokenizer_json: str) -> TokenizerAdapter:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    # Disable the BPE cache: it is never freed, so worker memory would grow with every task.
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    settings = {name: model[name] for name in _BPE_SETTINGS if model.get(name)}
    tokenizer.model = BPE(model["vocab"], merges, cache_capacity=0, **settings)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    # Byte-level BPE maps printable bytes to themselves, and the rest to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    token_bytes = [b""] * (1 + max(tokenizer.get_vocab().values()))
    for token, token_id in model["vocab"].items():
        token_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", errors="replace"
        )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = added_token.content.encode()
    return TokenizerAdapter(encode, pa.array(token_bytes, pa.large_binary()))


def _load_sentencepiece_tokenizer(model: bytes) -> TokenizerAdapter:
    processor = SentencePieceProcessor(model_proto=model)

    def encode(texts: list[str]) -> list[list[int]]:
        return processor.encode([text[1:] for text in texts], num_threads=1)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_WORD_START, " ").encode()

    return TokenizerAdapter(
        encode, pa.array(map(id_to_bytes, range(len(processor))), pa.large_binary())
    )
