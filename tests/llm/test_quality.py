import random
import re
from collections import Counter

import numpy as np
import pytest

from simrec.llm.quality import drop_low_quality, evaluate_quality
from simrec.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from simrec.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import count_rows_by, documents, generate_edge_case_texts, prose
from tests.support import create_df


def compute_reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r", "\xa0", "|"]
    texts = generate_edge_case_texts() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(400)
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    quality_df = evaluate_quality(documents(spark, texts))
    expected = Counter(
        (doc_id, *compute_reference_metrics(text or "")) for doc_id, text in texts
    )
    assert count_rows_by(quality_df, "doc_id", *columns) == expected
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 4, 2000), np.zeros(500))
    df = create_df(
        spark, [(1, n % 7, x) for n, x in enumerate(values)], "a int, b int, x double"
    )
    merged_df = merge_sketches(build_sketches(df, ["a", "b"], "x"), ["a"])
    assert count_rows_by(merged_df) == count_rows_by(build_sketches(df, ["a"], "x"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = estimate_quantiles(merged_df, ["a"], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR)


@pytest.mark.parametrize("broadcast_limit", [1 << 20, 0])
def test_quality_thresholds_are_computed_per_group(spark, configure, broadcast_limit):
    configure({BROADCAST_LIMIT_SETTING: str(broadcast_limit)})
    table_text = prose("table", 100).replace(" ", " | ", 40)
    rows = [(n, prose(n, 100), "en", "news") for n in range(600)]
    rows += [
        (1000 + n, prose(n, 100).replace(" ", " | ", 40), "en", "wiki")
        for n in range(120)
    ]
    rows += [(2000 + n, prose(n, 100), None, None) for n in range(120)]
    rows += [
        (-1, table_text, "en", "news"),
        (-2, table_text, "en", "wiki"),
        (-3, table_text, None, None),
    ]
    rows += [
        (-4, table_text, "en", "tiny"),
        (-5, prose("loud", 100).upper(), "en", "news"),
    ]
    schema = "doc_id long, text string, lang string, source string"
    quality_df = evaluate_quality(create_df(spark, rows, schema))
    rejected = {
        row.doc_id: row.broken_rules for row in quality_df.filter("NOT kept").collect()
    }
    assert rejected == {
        -1: ["symbols"],
        -3: ["symbols"],
        -4: ["symbols"],
        -5: ["capitals"],
    }


def test_drop_low_quality_returns_valid_rows_unchanged(spark):
    valid_rows = [(n, prose(n, 80)) for n in range(30)] + [
        (None, prose("no id", 80))
    ] * 2
    invalid_rows = [
        (-1, None),
        (-2, ""),
        (-3, "too short"),
        (0, prose("loud", 80).upper()),
    ]
    docs_df = documents(spark, valid_rows + invalid_rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert count_rows_by(filtered_df) == count_rows_by(documents(spark, valid_rows))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert drop_low_quality(documents(spark, [])).isEmpty()
