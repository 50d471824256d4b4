"""Tests for the log rules. All device IDs and attribute values are synthetic."""

import pytest
from pyspark.sql import functions as F

from simrec.functions import log_rules as rules
from tests.support import assert_rows_equal, create_df


def test_device_id_status_classifies_ids(spark):
    expected = {
        None: "missing",
        "": "bad_length",
        "1" * 14: "bad_length",
        "1" * 15 + "\n": "bad_length",
        "1" * 14 + "\n": "not_digits",
        "1234567e1234567": "not_digits",
        "１" * 15: "not_digits",
        "🎲" * 15: "not_digits",
        "0" * 15: "all_zero",
        "0" * 14 + "1": "valid",
    }
    ids_df = create_df(spark, zip(expected), "id string")
    assert_rows_equal(
        ids_df.select("id", rules.device_id_status(F.col("id"))), expected.items()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_equals_number_compares_strings_without_cast_errors(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = dict.fromkeys(["1", "01", "1.0", "+1", "1e0", " 1"], True)
    expected |= dict.fromkeys(
        [None, "", "one", "11", "1.5", "-1", "1f", "0x1p0", "NaN"], False
    )
    texts_df = create_df(spark, zip(expected), "text string")
    assert_rows_equal(
        texts_df.select("text", rules.equals_number(F.col("text"), 1)), expected.items()
    )


def test_offline_and_daily_jobs_segment_categories_differently(spark):
    expected = [
        (None, None, None),
        (0, "app", None),
        (13, "app", "app"),
        (14, "game", "app"),
        (31, "game", "app"),
        (33, "app", "app"),
        (34, "app", "game"),
        (50, "app", "game"),
        (51, "app", None),
    ]
    categories_df = create_df(spark, expected, "category int")
    category_col = F.col("category")
    segment_cols = [
        rules.offline_segment(category_col),
        rules.daily_segment(category_col),
    ]
    assert_rows_equal(categories_df.select(category_col, *segment_cols), expected)
