"""Exact token counting with minimal BPE merging.

Text is split into pre-tokens that are encoded independently. Vocabulary entries that encode to a
single token are verified once, before any text is read, so matching pre-tokens are counted without
encoding. The rest go through BPE merging once per distinct pre-token in each slice of texts.
"""

import re
from collections import Counter
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from simrec.llm.texts import map_slices, to_utf8_bytes

# SentencePiece's whitespace marker. A literal occurrence in the input is treated as a space.
SPACE_MARKER = "▁"

# Larger slices contain more duplicate pre-tokens, which only need to be encoded once.
_SLICE_BYTES = 4 << 20


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, n_whole`` for each row, excluding BOS and EOS tokens.

    A ``.json`` model is loaded with ``tokenizers``, and any other with SentencePiece. ``n_whole``
    is the number of tokens counted without BPE merging. Null and empty texts have zero counts.
    Special token strings in the text follow the library's default behavior.
    """
    counter_cls = JsonCounter if model_path.endswith(".json") else SentencePieceCounter
    model = Path(model_path).read_bytes()
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (model, counter_cls(model).whole_tokens())
    )

    def make_count_fn() -> partial:
        model_bytes, whole_tokens = model_broadcast.value
        return partial(counter_cls(model_bytes).count, proven=whole_tokens)

    result_type = "struct<n_bytes long, n_tokens long, n_whole long>"
    counts = map_slices(make_count_fn, result_type, to_utf8_bytes(), size=_SLICE_BYTES)
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


class SentencePieceCounter:
    """Token counter for SentencePiece models, where a pre-token is a word with its leading spaces.

    Models that merge across pre-tokens or alter them during normalization are rejected.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def whole_tokens(self) -> pa.Array:
        """Return the pre-tokens that encode to exactly one token, verified by encoding each.

        Vocabulary membership is not enough, since an entry may be unreachable through BPE merges.
        """
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        probe = " ﬁ  A\t\n "
        if self._processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(
                "the model must prefix a space and otherwise leave a text as it is"
            )
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError("the model has pieces that span several words")
        piece_bytes = (piece.replace(SPACE_MARKER, " ").encode() for piece in pieces)
        candidates = [piece for piece in piece_bytes if piece.startswith(b" ")]
        verified = [
            piece
            for piece, count in zip(candidates, self._merge(candidates))
            if count == 1
        ]
        return pa.array(verified, pa.large_binary())

    def count(self, texts: list[bytes], proven: pa.Array) -> list[tuple[int, int, int]]:
        """Return each text's byte count, token count and number of pre-tokens in ``proven``."""
        pre_tokens, text_indices = _split_pretokens(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        is_whole = pc.is_in(dict_encoded.dictionary, proven).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(is_whole), np.int64)
        token_counts[~is_whole] = self._merge(
            dict_encoded.dictionary.filter(~is_whole).to_pylist()
        )
        totals = (
            np.bincount(
                text_indices, weights[dict_encoded.indices.to_numpy()], len(texts)
            )
            .astype(int)
            .tolist()
            for weights in (token_counts, is_whole)
        )
        return list(zip(map(len, texts), *totals))

    def _merge(self, pre_tokens: list[bytes]) -> list[int]:
        """Encode each pre-token and return its token count.

        The first space is stripped because the model adds it back, except on empty input.
        """
        encoded = self._processor.encode(
            [word[1:] for word in pre_tokens], num_threads=1
        )
        return [len(ids) or 1 for ids in encoded]


class JsonCounter:
    """Token counter for ``tokenizers`` JSON models, using their own normalizer and pre-tokenizer.

    Added tokens have their own splitting rules, so any text containing one is encoded in full.
    """

    def __init__(self, model: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = {*added_tokens, *map(self._normalized, added_tokens)}

    def whole_tokens(self) -> frozenset[str]:
        """Return the pre-tokens that encode to exactly one token, verified by encoding each."""
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        candidates = {
            token.removesuffix(word_suffix) for token in self._tokenizer.get_vocab()
        }
        return frozenset(
            candidate for candidate in candidates if self._merge(candidate) == 1
        )

    def count(
        self, texts: list[bytes], proven: frozenset[str]
    ) -> list[tuple[int, int, int]]:
        """Return each text's byte count, token count and number of pre-tokens in ``proven``."""
        cached_merge = cache(self._merge)
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def count_text_tokens(text: str) -> tuple[int, int]:
            normalized = self._normalized(text)
            if pre_tokenizer is None or any(
                token in text or token in normalized for token in self._added
            ):
                return len(self._tokenizer.encode(text, add_special_tokens=False)), 0
            word_counts = Counter(
                word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
            n_whole = sum(freq for word, freq in word_counts.items() if word in proven)
            n_merged = sum(
                freq * cached_merge(word)
                for word, freq in word_counts.items()
                if word not in proven
            )
            return n_whole + n_merged, n_whole

        return [(len(text), *count_text_tokens(text.decode())) for text in texts]

    def _normalized(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _merge(self, pre_token: str) -> int:
        return len(self._tokenizer.model.tokenize(pre_token))


def _split_pretokens(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens (words with their leading spaces) and each one's source text index."""
    prefixed_texts = [
        text and b" " + text.replace(SPACE_MARKER.encode(), b" ") for text in texts
    ]
    data = b"".join(prefixed_texts)
    text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_offsets))
    )
    return (
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers),
        text_indices,
    )
