"""Tests for the toxicity classifier chain. All abusive words used here are made up."""

import random

import pytest

from simrec.llm import toxicity
from simrec.llm.toxicity import (
    drop_toxic,
    sample_labelled_documents,
    score_toxicity,
    train_chain,
)
from tests.llm.support import count_rows_by, documents, generate_edge_case_texts, prose
from tests.support import create_df

CATEGORIES = ("insult", "threat", "toxic")
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def generate_labelled_corpus(doc_ids: range) -> tuple[list, list]:
    texts, labels = [], []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        is_insult = rng.random() < 0.12
        is_threat = rng.random() < 0.1
        text = prose(f"{doc_id}", rng.randint(5, 300), vocabulary=400)
        text += (
            f" Grumph{rng.choice('abc')}!" * is_insult
            + f" zorg{rng.choice('ab')}" * is_threat
        )
        texts.append((doc_id, text))
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    return texts, labels


@pytest.fixture(scope="module")
def sample(spark):
    texts, labels = generate_labelled_corpus(range(1000))
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (9001, 0, 0, 0),
        (9004, None, 1, 1),
        (9006, 0, 0, 0),
    ]
    docs_df = documents(spark, texts + generate_edge_case_texts())
    return sample_labelled_documents(
        docs_df, create_df(spark, labels, LABEL_SCHEMA), CATEGORIES
    )


@pytest.fixture(scope="module")
def chain(sample):
    return train_chain(sample, CATEGORIES)


def test_predicts_categories_for_held_out_documents(spark, chain):
    texts, labels = generate_labelled_corpus(range(1000, 1500))
    scores = {
        row.doc_id: row
        for row in score_toxicity(documents(spark, texts), chain).collect()
    }
    for label_index, category in enumerate(CATEGORIES, 1):
        correct_count = sum(
            (scores[row[0]][f"p_{category}"] > 0.5) == row[label_index]
            for row in labels
        )
        assert correct_count >= 0.99 * len(labels)
    assert all(row.toxic == (row.p_toxic > 0.5) for row in scores.values())


def test_final_model_has_positive_weights_for_earlier_categories(chain):
    assert (chain.weights[-1][-2:] > 0).all()


def test_chain_trains_on_out_of_fold_probabilities(sample, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit_link

    def record_fit(term_features, dense_features, targets, train_mask, settings):
        weights = original_fit(
            term_features, dense_features, targets, train_mask, settings
        )
        fit_calls.append(
            (
                dense_features,
                train_mask,
                toxicity.sigmoid(term_features.beside(dense_features).times(weights)),
            )
        )
        return weights

    monkeypatch.setattr(toxicity, "_fit_link", record_fit)
    train_chain(sample, ["insult", "toxic"])
    chained_feature = fit_calls[-1][0][:, -1]
    assert sum(
        (1 - train_mask) * predictions for _, train_mask, predictions in fit_calls
    ) == pytest.approx(chained_feature)


def test_drop_toxic_returns_clean_and_edge_case_rows_unchanged(spark, chain):
    clean_rows = generate_edge_case_texts()
    filtered_df = drop_toxic(
        documents(spark, [*clean_rows, (1, "you GRUMPHA"), (None, "zorgb.")]), chain
    )
    assert count_rows_by(filtered_df) == count_rows_by(documents(spark, clean_rows))


def test_sample_deduplicates_ids_and_respects_size_limit(spark, sample):
    assert sample.count() == 1002
    texts, labels = generate_labelled_corpus(range(50))
    limited_df = sample_labelled_documents(
        documents(spark, texts), create_df(spark, labels, LABEL_SCHEMA), CATEGORIES, 7
    )
    assert limited_df.count() == 7


def test_chain_trained_without_labels_drops_no_rows(spark):
    docs_df = documents(spark, [(1, "grumpha"), (2, None)])
    chain = train_chain(
        sample_labelled_documents(
            docs_df, create_df(spark, [], LABEL_SCHEMA), CATEGORIES
        ),
        CATEGORIES,
    )
    assert drop_toxic(docs_df, chain).count() == 2
    assert score_toxicity(documents(spark, []), chain).isEmpty()
