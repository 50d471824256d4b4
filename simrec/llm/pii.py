"""Detect and redact PII using weak supervision, without any hand-labelled text.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts
the distinct patterns of votes and features, which form a small, fixed set. From those counts,
expectation-maximisation estimates each labeler's reliability, and the resulting soft labels
train the span classifier that makes the final predictions.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.kernels.logistic import fit_logistic, indicator_matrix, sigmoid
from simrec.llm.pii_labelers import LABELERS, Mention, extract_votes_and_features
from simrec.llm.pii_patterns import KINDS, Span, find_base_spans, find_candidate_spans
from simrec.llm.texts import map_texts, to_utf8_bytes, replace_text
from simrec.runtime import unique_name

# Label model priors: the fraction of candidates that are PII, and labeler accuracy.
# PRIOR_VOTES is the pseudo-count that weights the accuracy prior.
PRIOR_POSITIVE_RATE = 0.2
PRIOR_ACCURACY = 0.9
PRIOR_VOTES = 20

EM_STEPS = 100
L2_PENALTY = 1.0

_SPANS_SCHEMA = "array<struct<kind string, start long, end long, base boolean>>"
_PATTERN_COUNTS_SCHEMA = "votes array<long>, features array<string>, count long"


@dataclass(frozen=True)
class SpanClassifier:
    """A linear model over span features, with the labeler reliabilities used to train it."""

    weights: dict[str, float]
    reliabilities: dict[str, float]

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return PII spans as ``(kind, start, end, base)``, sorted by kind and start.

        Where candidates overlap, the highest-scoring one is kept.
        """
        base_spans = find_base_spans(text)
        detected = [(*span, True) for span in base_spans]
        covered = set()
        scored = (
            (self._score(text, span), span)
            for span in find_candidate_spans(text, base_spans)
        )
        for score, span in sorted(scored, reverse=True):
            if score > 0 and covered.isdisjoint(
                positions := range(span.start, span.end)
            ):
                covered.update(positions)
                detected.append((*span, False))
        return sorted(detected, key=lambda span: (KINDS.index(span[0]), span[1]))

    def _score(self, text: str, span: Span) -> float:
        _, features = extract_votes_and_features(Mention.at(text, span))
        return sum(self.weights.get(feature, 0.0) for feature in features)


def train_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Train on all candidate spans. If there are none, the classifier detects only base spans."""
    patterns = documents.select(to_utf8_bytes().alias("text")).mapInArrow(
        _count_patterns, _PATTERN_COUNTS_SCHEMA
    )
    rows = sorted(patterns.groupBy("votes", "features").sum("count").collect())
    votes = np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))
    counts = np.array([count for *_, count in rows], float)
    reliabilities, soft_labels = fit_label_model(votes, counts)

    feature_names = sorted({feature for row in rows for feature in row.features})
    indices = [list(map(feature_names.index, row.features)) for row in rows]
    weights = fit_logistic(
        indicator_matrix(indices, len(feature_names)), soft_labels, counts, L2_PENALTY
    )
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    return SpanClassifier(
        dict(zip(feature_names, weights.tolist())),
        dict(zip(labeler_names, reliabilities.tolist())),
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and each pattern's probability of being PII.

    Labeler errors are assumed to be independent (Dawid and Skene, 1979). A single vote cannot be
    checked against any other, so only patterns with multiple votes update the reliabilities.
    """

    def compute_posterior(reliabilities: np.ndarray) -> np.ndarray:
        return sigmoid(
            _log_odds(PRIOR_POSITIVE_RATE) + votes @ _log_odds(reliabilities)
        )

    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(EM_STEPS):
        pii_prob = compute_posterior(reliabilities)
        num_correct = (weights * pii_prob) @ (votes > 0) + (
            weights * (1 - pii_prob)
        ) @ (votes < 0)
        num_votes = weights @ (votes != 0)
        reliabilities = (num_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            num_votes + PRIOR_VOTES
        )
    return reliabilities, compute_posterior(reliabilities)


def detect_pii(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return ``doc_id, spans`` for every row. Null and empty texts have no spans.

    A span is ``kind, start, end, base``, with code point offsets and an exclusive end. Base spans
    come from strict patterns and cannot be overridden by the classifier.
    """
    spans = map_texts(
        lambda text: classifier.spans(text.decode()), _SPANS_SCHEMA, to_utf8_bytes()
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. No row is dropped; rows without spans are unchanged.
    """
    temp_col = unique_name("redacted")
    redacted = map_texts(
        lambda text: _redact_text(text.decode(), classifier), "string", to_utf8_bytes()
    )
    return replace_text(documents.withColumn(temp_col, redacted), F.col(temp_col)).drop(
        temp_col
    )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each pattern of votes and features in one partition."""
    texts = (text.as_py().decode() for batch in batches for text in batch.column(0))
    counts = Counter(
        extract_votes_and_features(Mention.at(text, span))
        for text in texts
        for span in find_candidate_spans(text, find_base_spans(text))
    )
    if counts:
        columns = [*zip(*counts), counts.values()]
        yield pa.record_batch(
            list(map(list, columns)), names=["votes", "features", "count"]
        )


def _redact_text(text: str, classifier: SpanClassifier) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(classifier.spans(text), key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
