"""Toxicity scoring with a classifier chain.

Each category has a logistic regression model whose features are binary term indicators and the
predicted probabilities of the preceding categories. Training uses out-of-fold predictions for
those probabilities, so later models learn how reliable they are on unseen text.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.llm.kernels.logistic import Sparse, fit_logistic, indicator_matrix, sigmoid
from simrec.llm.texts import map_slices, map_texts, to_utf8_bytes
from simrec.runtime import create_local_df, stage, unique_name

# Common English insults, used only to subcategorize documents already labelled toxic.
INSULTS = (
    "clown",
    "coward",
    "creep",
    "dumb",
    "fool",
    "idiot",
    "imbecile",
    "jerk",
    "liar",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "ugly",
    "worthless",
)

# Prefix length for stemming. Stems let rare word forms share training signal with related forms.
STEM_BYTES = 5

# Minimum toxicity odds ratio for a word to be a candidate feature.
MIN_ODDS_RATIO = 2

_STEM = itemgetter(slice(STEM_BYTES))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ChainSettings:
    """Hyperparameters for training a classifier chain.

    ``max_terms`` caps the vocabulary, while ``sample_labelled_documents`` caps the sample size.
    Each model keeps the terms whose G statistic on its own training rows reaches ``min_evidence``.
    """

    folds: int = 4
    max_terms: int = 4000
    min_evidence: float = 12.0
    penalty: float = 1.0

    def __post_init__(self) -> None:
        require_positive(max_terms=self.max_terms, penalty=self.penalty)
        if self.folds < 2:
            raise ValueError("out-of-fold predictions need at least two folds")


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category's weights are ordered: terms, intercept, earlier categories."""

    categories: tuple[str, ...]
    terms: dict[bytes, int]
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities with one row per text and one column per category."""
        term_ids = [
            sorted(map(self.terms.get, self.terms.keys() & _words(text)))
            for text in texts
        ]
        features = indicator_matrix(term_ids, len(self.terms))
        dense = np.ones((len(texts), 1))
        for weights in self.weights:
            dense = np.column_stack(
                [dense, sigmoid(features.beside(dense).times(weights))]
            )
        return dense[:, 1:]


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = 40_000,
) -> DataFrame:
    """Sample up to ``max_labelled`` documents as ``doc_id``, distinct ``words`` and 0/1 labels.

    Ids are sampled by hash. Label rows with a null id or category are ignored. Duplicate ids are
    resolved by preferring positive labels and taking the lexicographically greatest text.
    """
    valid_labels = labels.select("doc_id", *categories).dropna()
    flags = [
        F.max((F.col(name).cast("int") > 0).cast("int")).alias(name)
        for name in categories
    ]
    shuffled = (
        valid_labels.groupBy("doc_id")
        .agg(*flags)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    sampled_labels = F.broadcast(shuffled.limit(max_labelled))
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    deduplicated = texts.groupBy("doc_id", *categories).agg(F.max("text").alias("text"))
    words = map_texts(
        lambda text: sorted(_words(text)), "array<binary>", to_utf8_bytes()
    )
    return stage(deduplicated.select("doc_id", words.alias("words"), *categories))


def split_toxic_label(sample: DataFrame) -> DataFrame:
    """Add the categories ``insult`` and ``other_abuse`` to a sample that only has ``toxic``."""
    is_insult = F.arrays_overlap(
        "words", F.lit([word.encode() for word in INSULTS])
    ).cast("int")
    toxic = F.col("toxic")
    return sample.withColumns(
        {"insult": toxic * is_insult, "other_abuse": toxic * (1 - is_insult)}
    )


def train_chain(
    sample: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit one model per category, in order, on the output of ``sample_labelled_documents``.

    An empty sample gives a chain that always predicts 0.5, and so rejects nothing by default.
    """
    candidate_terms = _select_candidate_terms(sample, categories, settings.max_terms)
    terms = {term: term_id for term_id, term in enumerate(candidate_terms)}
    rows = sorted(_with_term_ids(sample, categories, terms).collect())
    features = indicator_matrix([row[-1] for row in rows], len(terms))
    folds = np.arange(len(rows)) % settings.folds

    dense, weights = np.ones((len(rows), 1)), []
    for name in categories:
        targets = np.array([row[name] for row in rows], float)
        weights.append(
            _fit_link(features, dense, targets, np.ones(len(rows)), settings)
        )
        if len(weights) < len(categories):
            oof_logits = np.zeros(len(rows))
            for fold in range(settings.folds):
                fitted = _fit_link(
                    features, dense, targets, 1.0 * (folds != fold), settings
                )
                oof_logits[folds == fold] = features.beside(dense).times(fitted)[
                    folds == fold
                ]
            dense = np.column_stack([dense, sigmoid(oof_logits)])
    return ClassifierChain(tuple(categories), terms, tuple(weights))


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, toxic`` and ``p_<category>`` for every row.

    A document is toxic if the probability of the chain's last category exceeds ``threshold``. Null
    or empty text gets the same score as text with no selected terms.
    """
    scored = documents.select("doc_id", _predict_probabilities(chain).alias("scores"))
    scores = [
        scored["scores"][i].alias(f"p_{name}")
        for i, name in enumerate(chain.categories)
    ]
    return scored.select(
        "doc_id", (F.element_at("scores", -1) > threshold).alias("toxic"), *scores
    )


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic."""
    scores_col = unique_name("scores")
    scored = documents.withColumn(scores_col, _predict_probabilities(chain))
    return scored.filter(F.element_at(scores_col, -1) <= threshold).drop(scores_col)


def _words(text: bytes) -> set[bytes]:
    """Return case-folded words and their stems, splitting on whitespace and ASCII punctuation."""
    words = set(
        text.decode().casefold().encode().translate(_PUNCTUATION_TO_SPACE).split()
    )
    return words.union(map(_STEM, words))


def _predict_probabilities(chain: ClassifierChain) -> Column:
    def predict(texts: list[bytes]) -> list[list[float]]:
        return chain.predict(texts).tolist()

    return map_slices(lambda: predict, "array<double>", to_utf8_bytes())


def _with_term_ids(
    sample: DataFrame, categories: Sequence[str], terms: dict[bytes, int]
) -> DataFrame:
    """Return each document's hashed id, category labels and sorted term ids."""
    rows = [{"word": word, "number": term_id} for word, term_id in terms.items()]
    term_ids = F.broadcast(
        create_local_df(sample.sparkSession, rows, "word binary, number int")
    )
    words = sample.select("doc_id", *categories, F.explode_outer("words").alias("word"))
    by_document = words.join(term_ids, "word", "left").groupBy(
        F.xxhash64("doc_id"), *categories
    )
    return by_document.agg(F.sort_array(F.collect_list("number")))


def _select_candidate_terms(
    sample: DataFrame, categories: Sequence[str], count: int
) -> list[bytes]:
    """Select the words that meet ``MIN_ODDS_RATIO`` and are most over-represented in a category."""
    flagged = sample.withColumn("flagged", F.greatest(F.lit(0), *categories))
    label_cols = ["flagged", *categories]
    base_rate, *rates = (
        rate or 0.0 for rate in flagged.agg(*map(F.avg, label_cols)).first()
    )
    occurrences = flagged.select(F.explode("words").alias("word"), *label_cols)
    sums = [F.sum(name).alias(name) for name in label_cols]
    counts = occurrences.groupBy("word").agg(F.count("*").alias("documents"), *sums)
    negatives = F.col("documents") - F.col("flagged")
    counts = counts.filter(
        F.col("flagged") * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * negatives
    )

    def enrichment_score(name: str, rate: float) -> Column:
        actual = F.col(name)
        expected = F.col("documents") * rate
        return F.when(
            actual > expected, actual * F.log(actual / expected) - actual + expected
        )

    scores = [enrichment_score(name, rate) for name, rate in zip(categories, rates)]
    scored = counts.select("word", F.greatest(F.lit(0.0), *scores).alias("score"))
    top_terms = scored.filter("score > 0").orderBy(F.desc("score"), "word").limit(count)
    return [bytes(row.word) for row in top_terms.collect()]


def _fit_link(
    terms: Sparse,
    known: np.ndarray,
    targets: np.ndarray,
    used: np.ndarray,
    settings: ChainSettings,
) -> np.ndarray:
    """Fit one model of the chain on the rows selected by the ``used`` mask.

    Terms are scaled by their log-count ratio, so discriminative terms are regularized less (Wang
    and Manning, "Baselines and Bigrams", 2012).
    """
    class_masks = np.array([used * targets, used * (1 - targets)])
    term_counts = np.array([terms.transposed_times(mask) for mask in class_masks])
    priors = (class_masks.sum(axis=1, keepdims=True) + 1) / (used.sum() + 2)
    lifts = np.maximum(term_counts, 1) / (
        np.maximum(term_counts.sum(axis=0), 1) * priors
    )
    g_statistic = 2 * (term_counts * np.log(lifts)).sum(axis=0)
    positive, negative = np.log(term_counts / priors + 1)
    scale = np.where(
        g_statistic >= settings.min_evidence, np.maximum(positive - negative, 0), 0
    )
    weights = fit_logistic(
        terms.scaled(scale).beside(known), targets, used, settings.penalty
    )
    return weights * np.append(scale, np.ones(known.shape[1]))
