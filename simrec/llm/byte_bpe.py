"""Tokenization from a ``tokenizers`` JSON file, several times faster for byte-level BPE."""

import json
import re
from functools import cached_property

import numpy as np
import tiktoken
import tokenizers

# Byte-level pre-tokenizer regex, applied before BPE merges. The most common case comes first.
SPLIT_PATTERN = (
    r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 and up, in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Matches anything outside the Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul ranges,
# whose character classes are stable across recent Unicode versions, so both libraries agree.
FALLBACK_CHAR_PATTERN = re.compile(
    r"[^\u0000-\u052f\u2000-\u206f\u20a0-\u20bf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)

# Long texts are encoded in chunks split at word boundaries, which BPE merges never cross.
# An oversized chunk with no such boundary could overflow the stack of tiktoken's regex engine.
PART_CHARS = 100_000
_WORD_END = re.compile(r"\S(?=[ \n])")


class Encoder:
    """Encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Uses ``tiktoken`` as a fast path for plain byte-level BPE, and falls back to ``tokenizers``
    for any text that the two libraries might tokenize differently.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _merge_ranks(config)

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as an array of uint32 token ids."""
        chunks, start = [], 0
        while self._ranks and (word_end := _WORD_END.search(text, start + PART_CHARS)):
            chunks.append(self._encode_part(text[start : word_end.end()]))
            start = word_end.end()
        return np.concatenate([*chunks, self._encode_part(text[start:])])

    def _encode_part(self, text: str) -> np.ndarray:
        if (
            self._ranks
            and len(text) <= 2 * PART_CHARS
            and not any(token in text for token in self._added)
            and (text.isascii() or not FALLBACK_CHAR_PATTERN.search(text))
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks; ``None`` unless plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            t["rstrip"] or _WORD_END.search(t["content"])
            for t in config["added_tokens"]
        )
    ):
        return None
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }
