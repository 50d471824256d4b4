"""Quality rules whose thresholds adapt to each language and source.

Text metrics are computed once. Quantile sketches estimate their quartiles for each group of
documents, and a document fails a rule if it falls far outside the interquartile range. Unlike a
fixed percentile cutoff, this rejects nothing from a group without outliers.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from simrec.llm.texts import map_texts, to_utf8_bytes
from simrec.operators.joins import join_lookup
from simrec.runtime import stage

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)


@dataclass(frozen=True)
class Rule:
    """An upper bound on ``measure`` per word, plus a lower bound if ``two_sided`` is set.

    ``least_spread`` is a floor on the interquartile range, which would otherwise be too small for
    a metric that is zero in most documents.
    """

    name: str
    measure: str
    least_spread: float
    two_sided: bool = False

    @property
    def ratio(self) -> Column:
        """The metric divided by the word count, or null for a text without words."""
        return F.try_divide(self.measure, "n_words")


RULES = (
    Rule("word_length", "word_chars", 0.5, two_sided=True),
    Rule("symbols", "n_symbols", 0.025),
    Rule("duplicate_lines", "n_dup_lines", 0.005),
    Rule("repeated_words", "n_repeat_words", 0.1),
    Rule("capitals", "n_capitals", 0.2),
)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for outlier thresholds, which lie ``fence`` interquartile ranges beyond a quartile.

    A source with fewer than ``min_documents`` in a language falls back to language-wide thresholds.
    """

    rules: Sequence[Rule] = RULES
    fence: float = 4.0
    min_documents: int = 100


def evaluate_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns plus ``broken_rules`` (rule names) and ``kept``.

    A document is kept unless ``base_failed`` is true or it violates a rule. Null and empty texts
    fail the base check. A null language or source forms its own group, and rows are not
    deduplicated.
    """
    metrics = stage(compute_text_metrics(documents))
    return apply_thresholds(metrics, fit_thresholds(metrics, settings), settings.rules)


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Keep rows that pass ``evaluate_quality``, computing metrics twice to avoid staging texts."""
    thresholds = fit_thresholds(compute_text_metrics(documents), settings)
    metrics = compute_text_metrics(documents, document=F.struct("*"))
    return (
        apply_thresholds(metrics, thresholds, settings.rules)
        .filter("kept")
        .select("document.*")
    )


def compute_text_metrics(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return ``doc_id, lang, source``, any ``extra_cols``, the ``METRICS`` and ``base_failed``.

    Words are split on ASCII whitespace. A duplicate line is a non-blank line equal to an earlier
    one. A repeated word belongs to a trigram that occurs at least twice in the text.
    ``base_failed`` flags documents that are too short or too repetitive regardless of group.
    """
    result_type = f"struct<{', '.join(f'{name} long' for name in METRICS)}>"
    keys = ["doc_id", "lang", "source"]
    new_cols = {
        **extra_cols,
        "measures": map_texts(_compute_metrics, result_type, to_utf8_bytes()),
    }
    metrics = documents.select(
        *keys, *(column.alias(name) for name, column in new_cols.items())
    )
    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    return metrics.select(*keys, *extra_cols, "measures.*").withColumn(
        "base_failed", base_failed
    )


def fit_thresholds(
    metrics: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Fit ``lang, source, rule, low, high`` thresholds on all documents with at least one word."""
    rules = settings.rules
    ratios = [
        F.struct(F.lit(rule.name).alias("rule"), rule.ratio.alias("ratio"))
        for rule in rules
    ]
    ratios_df = metrics.select("lang", "source", F.inline(F.array(*ratios)))
    # Use a struct as a null-safe join key: null fields match, whereas null keys do not.
    ratios_df = ratios_df.select(
        F.struct("lang", "rule").alias("topic"), "source", "ratio"
    )
    sketches = stage(build_sketches(ratios_df, ["topic", "source"], "ratio"))

    quantiles = {"lower": 0.25, "upper": 0.75}
    by_source = estimate_quantiles(sketches, ["topic", "source"], quantiles)
    by_lang = estimate_quantiles(
        merge_sketches(sketches, ["topic"]), ["topic"], quantiles
    )
    joined = join_lookup(
        by_source,
        by_lang.select("topic", F.struct(*quantiles).alias("pooled")),
        ["topic"],
    )
    has_min_documents = F.col("count") >= settings.min_documents
    quartiles = F.when(has_min_documents, F.struct(*quantiles)).otherwise(
        F.col("pooled")
    )

    rule = F.col("topic.rule")
    min_iqrs = F.create_map(
        *(F.lit(item) for r in rules for item in (r.name, r.least_spread))
    )
    margin = settings.fence * F.greatest(
        quartiles["upper"] - quartiles["lower"], min_iqrs[rule]
    )
    low = F.when(
        rule.isin([r.name for r in rules if r.two_sided]), quartiles["lower"] - margin
    )
    high = quartiles["upper"] + margin
    return joined.select(
        "topic.lang", "source", "topic.rule", low.alias("low"), high.alias("high")
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Check each document against its group's thresholds, ignoring null or missing thresholds."""
    group_key = F.struct("lang", "source").alias("group")
    limits_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    limits = thresholds.groupBy(group_key).agg(limits_by_rule.alias("limits"))
    joined = join_lookup(metrics.select("*", group_key), limits, ["group"], "left")

    checks = []
    for rule in rules:
        ratio = rule.ratio
        limit = F.col("limits")[rule.name]
        checks.append(
            F.when((ratio < limit["low"]) | (ratio > limit["high"]), rule.name)
        )
    violations = F.array_compact(F.array(*checks))
    passed = ~F.col("base_failed") & (F.size(violations) == 0)
    return joined.select(
        *metrics.columns, violations.alias("broken_rules"), passed.alias("kept")
    )


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = zip(words, words[1:], words[2:])
    first_indices = np.fromiter(map({}.setdefault, trigrams, count()), np.int64)
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return (
        int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
        if is_repeated.any()
        else 0
    )
