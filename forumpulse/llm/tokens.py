"""Encodes text as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

BYTES_PER_TOKEN_ID = 4

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so executors do not need the file."""

    def __init__(self, tokenizer_path: str) -> None:
        self._json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._ranks = _get_mergeable_ranks(json.loads(self._json))

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text as packed token ids.

        No special tokens are added, and any that appear in the input are encoded as plain text.
        ``tokenizers`` spends most of its time computing offsets that are not needed here, so plain
        byte-level BPE is delegated to ``tiktoken``, which produces the same ids about six times faster.
        """

        @cache
        def load_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self._json)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode(text: str) -> bytes:
            return pack_ids(load_tokenizer().encode(text, add_special_tokens=False).ids)

        if self._ranks is None:
            return encode
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def encode_with_tiktoken(text: str) -> bytes:
            try:
                return pack_ids(encoding.encode_to_numpy(text, disallowed_special=()))
            except ValueError:
                # tiktoken's regex engine fails on very long whitespace runs, so fall back to tokenizers.
                return encode(text)

        return encode_with_tiktoken


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


def _get_mergeable_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    alphabet = set(ByteLevel.alphabet())
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not alphabet <= model["vocab"].keys() or merged_tokens != sorted(
        set(merged_tokens), key=model["vocab"].get
    ):
        return None
    # In the vocabulary, printable bytes map to themselves and the rest to consecutive code points from U+0100.
    extra_codepoints = iter(range(256, 512))
    codepoint_to_byte = {
        byte if chr(byte) in alphabet else next(extra_codepoints): byte
        for byte in range(256)
    }
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in (*alphabet, *merged_tokens)
    }
