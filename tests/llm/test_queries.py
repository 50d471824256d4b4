"""Tests for the built-in queries on the sample corpus."""

import html
import re

import pytest
import sentencepiece

from simrec.llm import queries, queries_sql, toxicity
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def table(spark, small_dir):
    return lambda name: queries.read_table(spark, small_dir, name)


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.benchmark_contamination,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, small_dir), small_dir, statement)


def test_main_texts_extracts_article_content(spark, small_dir, table):
    expected = []
    for page_id, url, page in table("pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.main_texts(spark, small_dir), expected)


def test_token_counts_match_sentencepiece(spark, small_dir, table):
    path = queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    token_counts = (
        (row, len(processor.encode(row.text))) for row in table("documents").collect()
    )
    expected = [
        (row.doc_id, len(row.text.encode()), count, count > 4096)
        for row, count in token_counts
    ]
    assert_rows_equal(queries.token_counts(spark, small_dir).drop("n_whole"), expected)


def test_exact_duplicates_share_fingerprint_and_component(spark, small_dir, table):
    rows = (
        queries.simhash_components(spark, small_dir)
        .join(table("documents"), "doc_id")
        .collect()
    )
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    distinct_texts = {row.text for row in rows}
    assert len({(row.text, row.fingerprint, row.component_id) for row in rows}) == len(
        distinct_texts
    )
    assert len({row.component_id for row in rows}) < len(distinct_texts)


def test_pii_spans_counts_emails_and_ignores_plain_text(spark, small_dir, table):
    rows = (
        queries.pii_spans(spark, small_dir).join(table("documents"), "doc_id").collect()
    )
    assert (
        sum(row.n_email for row in rows) == sum(row.text.count("@") for row in rows) > 0
    )
    for row in rows:
        assert row.spans.count("email:") == row.n_email
        assert re.search("[0-9@]", row.text) or not row.spans


def test_quality_results_agree_with_labels(spark, small_dir, table):
    quality_df = queries.quality_results(spark, small_dir).filter("NOT base_failed")
    rows = quality_df.join(table("labels"), "doc_id").collect()
    error_count = sum(row.kept != row.quality for row in rows)
    assert error_count <= 0.04 * len(rows) and error_count < 0.5 * sum(
        not row.quality for row in rows
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_dir, t) for t in ("documents", "labels")
    )
    train_df = toxicity.sample_labelled_documents(
        docs_df, labels_df.filter("doc_id % 5 > 0"), ["toxic"]
    )
    chain = toxicity.train_chain(
        toxicity.split_toxic_label(train_df), queries.TOXICITY_CATEGORIES
    )
    held_out_df = labels_df.filter("doc_id % 5 = 0").selectExpr(
        "doc_id", "toxic AS label"
    )
    rows = toxicity.score_toxicity(docs_df, chain).join(held_out_df, "doc_id").collect()
    true_positives = sum(row.toxic and row.label for row in rows)
    assert true_positives >= 0.85 * sum(row.label for row in rows)
    assert true_positives >= 0.95 * sum(row.toxic for row in rows)
