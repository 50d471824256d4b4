"""Tests for parsing POS-tagged text. The inputs are synthetic and intentionally malformed."""

import itertools

from pyspark.sql import functions as F

from simrec.functions import tagged_text
from tests.support import assert_rows_equal, create_df


def parse_tagged_words(text: str, tag: str | None = None) -> list[str]:
    split_tokens = (token.rstrip("_").split("_") for token in text.split(" "))
    return [
        parts[0]
        for parts in split_tokens
        if len(parts) == 2 and parts[0] and tag in (None, parts[1])
    ]


def test_parsing_matches_reference_for_all_short_texts(spark):
    texts = [
        "".join(parts)
        for parts in itertools.product(["🎲", "_", " ", "NN", "\n"], repeat=6)
    ]
    expected = [
        (text, parse_tagged_words(text), parse_tagged_words(text, "NN"))
        for text in texts
    ]
    text_col = F.col("text")
    parsed_df = create_df(spark, zip(texts), "text string").select(
        text_col, tagged_text.words(text_col), tagged_text.nouns(text_col)
    )
    assert_rows_equal(parsed_df, expected)


def test_sentences_split_only_on_well_formed_end_tokens(spark):
    texts = [("a_NN _SENT b_NNS ._SENT !_SENT_ c_NN x_y_SENT d_NN",), (None,)]
    sentence_nouns_col = tagged_text.nouns_by_sentence(F.col("text"))
    sentences_df = create_df(spark, texts, "text string").select(sentence_nouns_col)
    assert_rows_equal(sentences_df, [([["a", "b"], [], ["c", "d"]],), ([[]],)])


def test_long_texts_and_tokens_are_parsed_without_truncation(spark):
    text = "x" * 300_000 + " " + "_" * 300_000 + " w_NN" * 100_000 + " last_NNS"
    nouns_col = tagged_text.nouns(F.col("text"))
    parsed_df = create_df(spark, [(text,)], "text string").select(
        F.size(nouns_col), F.element_at(nouns_col, -1)
    )
    assert_rows_equal(parsed_df, [(100_001, "last")])
