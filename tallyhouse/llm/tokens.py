"""Encode text as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenization regex, and the bytes that map to themselves in a byte-level vocabulary.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Inputs on which the two libraries may differ: recently added Unicode characters and very long whitespace runs.
_FALLBACK_PATTERNS = (
    r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}]",
    r"[\x09-\x0D\x{85}\p{Z}]{200}",
)


class TokenEncoder:
    """Encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE uses ``tiktoken``, which is six times as fast. Other tokenizer types, and texts
    that contain a special token or match ``_FALLBACK_PATTERNS``, fall back to ``tokenizers``.
    The file is read eagerly, so the encoder can be sent to executors that cannot access it.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = _get_merge_ranks(config)
        self._delicate = "|".join(
            [
                *_FALLBACK_PATTERNS,
                *(re.escape(token["content"]) for token in config["added_tokens"]),
            ]
        )
        self._fast = self._general = None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        fallback_mask = pc.match_substring_regex(texts, self._delicate).to_pylist()
        return [
            (
                self._encode_fast(text)
                if self._ranks and not needs_fallback
                else self._encode_generally(text)
            )
            for text, needs_fallback in zip(texts.to_pylist(), fallback_mask)
        ]

    def _encode_fast(self, text: str) -> np.ndarray:
        if self._fast is None:
            self._fast = tiktoken.Encoding(
                "",
                pat_str=_WORD_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._fast.encode_to_numpy(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _get_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
    ):
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(code): byte for code, byte in enumerate(non_printable_bytes, 256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if (
        char_to_byte.keys() - vocab.keys()
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
