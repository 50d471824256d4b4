import random
import re
from collections import Counter

import numpy as np
import pytest

from simrec.llm.kernels.fm_index import FMIndex
from simrec.llm.kernels.wavelet import WaveletTree
from simrec.llm.substring_dedup import SubstringSettings, remove_repeated_passages
from simrec.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import count_rows_by, documents, generate_edge_case_texts, prose


def brute_force_deduplicate(texts, window_size: int) -> Counter:
    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in texts
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    expected = Counter()
    for doc_id, words in tokenized:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        duplicate_starts = (
            n
            for n in starts
            if min_id_by_window[tuple(words[n : n + window_size])] < doc_id
        )
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduplicated_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return expected


def generate_overlapping_texts() -> list[tuple]:
    rng = random.Random(2)
    source_words = prose("source", 300).split()
    texts = generate_edge_case_texts() + [
        (1, "la " * 500),
        (2, "la " * 13),
        (3, "la " * 12),
        (4, "la " * 200),
    ]
    for doc_id in rng.sample(range(10, 1000), 150):
        start = rng.randrange(250)
        size = rng.choice([5, 12, 13, 14, 70])
        excerpt = "\n ".join(source_words[start : start + size])
        prefix = prose(doc_id, rng.randrange(80))
        repetitive_suffix = prose(doc_id, 40, vocabulary=2)
        texts.append((doc_id, f"{prefix} {excerpt} {repetitive_suffix}"))
    return texts + [(2000 - n, prose("flood", 30)) for n in range(300)]


def test_wavelet_tree_rank_and_range_minimum():
    rng = np.random.default_rng(0)
    for size, alphabet_size in [(1, 1), (64, 2), (128, 7), (500, 300)]:
        symbols = rng.integers(alphabet_size, size=size)
        starts, query_symbols = rng.integers(size, size=200), rng.choice(symbols, 200)
        ranges = np.array([starts, rng.integers(starts + 1, size + 1)])
        tree = WaveletTree(symbols)
        assert tree.least(ranges).tolist() == [symbols[a:b].min() for a, b in ranges.T]
        expected_ranks = [
            [(symbols[:n] == s).sum() for n, s in zip(bounds, query_symbols)]
            for bounds in ranges
        ]
        assert tree.rank(query_symbols, ranges).tolist() == expected_ranks


def test_matching_statistics_match_brute_force():
    rng = np.random.default_rng(1)
    passages = [
        bytes(rng.integers(1, 4, size).tolist()) for size in rng.integers(1, 40, 30)
    ]
    text = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.int32)
    index = FMIndex(
        text, np.repeat(np.arange(30), [len(passage) + 1 for passage in passages])
    )
    query = passages[9] + bytes(rng.choice([1, 2, 3] * 9 + [7], 300).tolist()) + b"\0"
    ends = np.arange(len(query))
    passage_limits = rng.integers(31, size=len(query))

    def get_longest_match_length(end: int, passage_limit: int) -> int:
        earlier_text = b"\0".join(passages[:passage_limit])
        return end - next(
            start for start in range(end + 1) if query[start:end] in earlier_text
        )

    actual = index.matching_statistics(np.array(list(query)), ends, passage_limits)
    assert actual.tolist() == list(map(get_longest_match_length, ends, passage_limits))


@pytest.mark.parametrize(
    "settings, broadcast_limit",
    [
        (SubstringSettings(), 1 << 20),
        (SubstringSettings(bucket_bytes=5000, shard_runs=50, hot_runs=5), 0),
        (SubstringSettings(window_words=1), 1 << 20),
        (SubstringSettings(window_words=50, hot_runs=1), 1 << 20),
    ],
)
def test_deduplication_matches_brute_force(spark, configure, settings, broadcast_limit):
    configure({BROADCAST_LIMIT_SETTING: str(broadcast_limit)})
    texts = generate_overlapping_texts()
    result_df = remove_repeated_passages(documents(spark, texts), settings)
    expected = brute_force_deduplicate(texts, settings.window_words)
    assert (
        count_rows_by(result_df, "doc_id", "n_words", "n_removed", "text") == expected
    )


def test_spans_contain_removed_word_offsets(spark):
    passage = prose("passage", 20)
    result_df = remove_repeated_passages(
        documents(spark, [(2, f"a b {passage} c"), (1, passage)])
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in result_df.collect()}
    assert spans == {1: [], 2: [(2, 22)]}


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, texts):
    result_df = remove_repeated_passages(documents(spark, texts))
    assert count_rows_by(
        result_df, "doc_id", "n_words", "n_removed", "text"
    ) == brute_force_deduplicate(texts, 13)
