"""Find word windows in a shard's passages that also occur in an earlier document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from simrec.llm.kernels.fm_index import SEPARATOR, FMIndex

_ONE = np.uint64(1)


def find_repeated_windows(
    passages: pa.Array, doc_ids: np.ndarray, window_words: int
) -> np.ndarray:
    """Return a bitmask per passage marking windows that also occur under a smaller document ID.

    Passages are words joined by single spaces, with at most 64 windows each. Duplicate passages
    are indexed once, then queried once for their first document and once for all later ones.
    """
    if not len(passages):
        return np.zeros(0, np.uint64)
    encoded = passages.dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    text, starts, lengths = _encode_passages(encoded.dictionary)
    min_doc_ids = np.full(len(lengths), doc_ids.max())
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    owner_ids = np.unique_inverse(min_doc_ids).inverse_indices.astype(np.int32)
    index = FMIndex(text, np.repeat(owner_ids, lengths + 1))

    query_keys, row_to_query = np.unique_inverse(
        2 * passage_ids + (doc_ids > min_doc_ids[passage_ids])
    )
    query_passages, is_duplicate = np.divmod(query_keys, 2)
    query_starts = starts[query_passages]
    owner_limits = owner_ids[query_passages] + is_duplicate
    num_windows = lengths[query_passages] - window_words + 1

    # One search from the end of a passage resolves its last window and all others in the match.
    match_lengths = index.matching_statistics(
        text, query_starts + lengths[query_passages], owner_limits
    )
    num_matched = np.maximum(match_lengths - window_words + 1, 0)
    bitmasks = ((_ONE << np.uint64(num_matched)) - _ONE) << np.uint64(
        num_windows - num_matched
    )

    # Search for each earlier window individually.
    query_idx, window_idx = np.nonzero(
        np.arange(64) < (num_windows - np.maximum(num_matched, 1))[:, None]
    )
    ends = query_starts[query_idx] + window_idx + window_words
    has_match = (
        index.matching_statistics(text, ends, owner_limits[query_idx], window_words)
        == window_words
    )
    np.bitwise_or.at(
        bitmasks, query_idx[has_match], _ONE << np.uint64(window_idx[has_match])
    )
    return bitmasks[row_to_query]


def _encode_passages(passages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one separator-delimited array of word IDs, plus each passage's offset and length."""
    words = pc.split_pattern(passages, " ")
    offsets = words.offsets.to_numpy().astype(np.int64)
    word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    text = np.insert(word_ids, offsets[1:], SEPARATOR)
    return text, offsets[:-1] + np.arange(len(passages)), np.diff(offsets)
