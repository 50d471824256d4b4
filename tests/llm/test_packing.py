import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from simrec.llm.byte_bpe import FALLBACK_CHAR_PATTERN, Encoder
from simrec.llm.kernels.bin_completion import (
    best_fit_decreasing,
    bin_count,
    complete_bins,
    bin_count_lower_bound,
)
from simrec.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from simrec.llm.queries import PACKING_TOKENIZER, pack_documents, resolve_tokenizer_path
from tests.llm.support import documents, generate_edge_case_texts, prose


@cache
def encoders(name: str = PACKING_TOKENIZER) -> tuple[Encoder, Tokenizer]:
    path = resolve_tokenizer_path(name)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def assert_same_token_ids(text: str, name: str = PACKING_TOKENIZER) -> None:
    encoder, reference = encoders(name)
    assert (
        encoder.encode(text).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def compute_min_bins(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count using bitmask DP with state (closed bins, open bin load)."""

    def add_item(closed: int, load: int, length: int) -> tuple[int, int]:
        return (
            (closed, load + length)
            if load + length <= capacity
            else (closed + 1, length)
        )

    best = [(0, 0)]
    for subset in range(1, 1 << len(lengths)):
        members = (n for n in range(len(lengths)) if subset >> n & 1)
        best.append(min(add_item(*best[subset ^ 1 << n], lengths[n]) for n in members))
    return best[-1][0] + bool(lengths)


def count_packed_lengths(plan) -> Counter:
    return Counter(
        length for lengths, num_bins in plan for length in lengths * num_bins
    )


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(1200):
        capacity = rng.randint(10, 60)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        plan, greedy = complete_bins(counts, 10**7), best_fit_decreasing(counts)
        assert (
            count_packed_lengths(plan)
            == count_packed_lengths(greedy)
            == Counter(lengths)
        )
        assert all(sum(pattern.lengths) <= capacity for pattern in plan + greedy)
        assert (
            bin_count_lower_bound(counts)
            <= bin_count(plan)
            == compute_min_bins(lengths, capacity)
        )
        num_improved += bin_count(plan) < bin_count(greedy)
    assert num_improved >= 5


def test_plan_is_compact_at_scale_and_zero_steps_falls_back_to_best_fit():
    counts = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6 * 10**11
    assert complete_bins(counts, 0) == best_fit_decreasing(counts)
    plan = complete_bins(counts, 10_000)
    assert len(plan) == 2
    assert bin_count(plan) == 9 * 10**11 < bin_count(best_fit_decreasing(counts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text(
        st.sampled_from(" \n\t\r\x1c\x85\xa0'stlre1²é字.!")
        | st.characters(codec="utf-8")
    )
)
def test_token_ids_match_reference_tokenizer(text):
    assert_same_token_ids(text)


def test_fast_path_characters_match_reference_tokenizer():
    fast_path_chars = [
        char
        for char in map(chr, range(0xD800))
        if not FALLBACK_CHAR_PATTERN.match(char)
    ]
    for start in range(0, len(fast_path_chars), 5000):
        assert_same_token_ids(
            "".join(
                f"{char}'s  {char}" for char in fast_path_chars[start : start + 5000]
            )
        )


@pytest.mark.parametrize("run", [" ", "\n", "a", "!", "1"])
def test_encodes_long_character_runs(run):
    assert_same_token_ids(run * 199_990 + "end")


def test_chunked_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr("simrec.llm.byte_bpe.PART_CHARS", 7)
    fragments = [
        " ",
        "  ",
        "\n",
        "\xa0",
        "the",
        "'s",
        "'",
        "1",
        ".",
        "😀",
        "<|endoftext|>",
    ]
    assert_same_token_ids("".join(random.Random(0).choices(fragments, k=20_000)))


def test_supports_other_tokenizer_types():
    assert_same_token_ids("Hello, wide  World", "word_bpe_49k.json")


def test_packed_sequences_preserve_all_token_ids(spark):
    capacity, reference = 64, encoders()[1]
    texts = (
        generate_edge_case_texts()
        + [(n, prose(n, n % 50)) for n in range(200)]
        + [(300, " a" * 127)]
    )
    pieces = tokenize_into_pieces(
        documents(spark, texts), resolve_tokenizer_path(PACKING_TOKENIZER), capacity, 2
    )
    packed = pack_pieces(pieces, capacity)
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }

    expected = Counter()
    for doc_id, text in texts:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece, start, np.array(ids[start:end], "<u4").tobytes()
            ] += 1
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(packed.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        assert zlib.crc32(ids) == row.ids_crc32
        actual[row.doc_id, row.piece, row.start, ids] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    length_counts = np.bincount([len(key[-1]) // 4 for key in expected.elements()])
    assert len(sequences) <= bin_count(best_fit_decreasing(length_counts))


def test_empty_input_yields_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
