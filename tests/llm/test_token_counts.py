import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from simrec.llm.queries import COUNTING_TOKENIZER, resolve_tokenizer_path
from simrec.llm.token_counts import JsonCounter, SentencePieceCounter, count_tokens
from tests.llm.support import count_rows_by, documents, generate_edge_case_texts


def load_reference_tokenizer() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(COUNTING_TOKENIZER)
    )


def test_counts_match_sentencepiece(spark):
    rng = random.Random(0)
    processor = load_reference_tokenizer()
    pieces = [
        piece.replace("▁", " ") for piece in processor.id_to_piece(list(range(32_000)))
    ]
    edge_cases = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "\x00",
        "😀",
        "\U0010ffff",
        "é",
        "the",
    ]
    texts = generate_edge_case_texts() + [
        (1, " "),
        (2, "▁"),
        (3, "a "),
        (4, " " * 1000),
        (5, "".join(pieces)),
    ]
    for doc_id in range(10, 3000):
        parts = (
            rng.choice(rng.choice([pieces, edge_cases])) for _ in range(doc_id % 15)
        )
        texts.append((doc_id, "".join(parts)))
    counts_df = count_tokens(
        documents(spark, texts), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert count_rows_by(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text in texts
    )


def test_whole_tokens_encode_to_one_token_and_skip_bpe_merges(spark):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    processor = load_reference_tokenizer()
    whole_tokens = (
        SentencePieceCounter(Path(path).read_bytes()).whole_tokens().to_pylist()
    )
    assert len(whole_tokens) > 10_000
    assert {
        len(ids) for ids in processor.encode([b"a" + token for token in whole_tokens])
    } == {2}
    counts = count_tokens(documents(spark, [(1, "the house of qzxvqj")]), path).first()
    assert counts.n_whole == 3 < counts.n_tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_json_tokenizer(spark, name):
    rng = random.Random(0)
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    parts = [
        " ",
        "  ",
        "\n",
        "The",
        " house",
        "'s",
        "qzxvqj",
        "42",
        "É",
        "😀",
        "<|ENDOFTEXT|>",
    ]
    texts = generate_edge_case_texts() + [
        (n, "".join(rng.choices(parts, k=n % 15))) for n in range(1000)
    ]
    rows = count_tokens(documents(spark, texts), resolve_tokenizer_path(name)).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in texts
    )
    assert sum(row.n_whole for row in rows) > 1000


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges():
    vocabulary = {
        token: token_id for token_id, token in enumerate("a b c ab bc abc".split())
    }
    model = tokenizers.models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")])
    counter = JsonCounter(tokenizers.Tokenizer(model).to_str().encode())
    assert counter.whole_tokens() == vocabulary.keys() - {"abc"}


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).isEmpty()
