import numpy as np
import pytest

from simrec.functions.days import as_date
from simrec.operators import sketches
from simrec.queries import estimates
from simrec.queries.standard_sql import INSTALL_COUNTS, INSTALLS
from tests.awkward_tables import INVALID_DAYS
from tests.support import run_sql


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent_items(approx_counts: dict, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {
        item for item, count in exact_counts.items() if count >= 0.002 * total
    } <= set(approx_counts)
    assert all(exact_counts[item] >= 0.001 * total for item in approx_counts)
    assert all(
        abs(count - exact_counts[item]) <= 0.0005 * total
        for item, count in approx_counts.items()
    )


def test_rolling_distinct_counts(spark, data_dir):
    rows = run_sql(
        data_dir, f"SELECT stat_date, imei, pak_id FROM {INSTALLS}"
    ).fetchall()
    dates = {day: as_date(day) for day, _, _ in rows if day not in INVALID_DAYS}
    approx_counts = estimates.approx_corpus_counts(spark, data_dir).collect()

    assert sorted(row.stat_date for row in approx_counts) == sorted(dates)
    for window_end, num_installs, num_devices, num_items in approx_counts:
        window_days = {
            day for day in dates if 0 <= (dates[window_end] - dates[day]).days <= 7
        }
        _, imeis, packages = zip(*(row for row in rows if row[0] in window_days))
        assert num_installs == len(imeis)
        assert (num_devices, num_items) == pytest.approx(
            (len(set(imeis)), len(set(packages))), rel=0.03
        )


def test_frequent_items(spark, data_dir):
    exact_counts = dict(run_sql(data_dir, f"FROM {INSTALL_COUNTS}").fetchall())
    assert_frequent_items(
        dict(estimates.approx_frequent_items(spark, data_dir).collect()), exact_counts
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    item_expr = (
        "string(if(id % 2 = 0, -id, floor(sqrt(pmod(xxhash64(id), 160000))))) AS item"
    )
    events_df = spark.range(0, 400_000, numPartitions=7).selectExpr(item_expr)
    approx_counts = dict(sketches.frequent_items(events_df, 0.002).collect())
    assert approx_counts
    assert_frequent_items(
        approx_counts, dict(events_df.groupBy("item").count().collect())
    )


def test_history_length_percentiles(spark, data_dir):
    statement = f"SELECT count(*) AS length FROM {INSTALLS} GROUP BY imei"
    lengths = run_sql(data_dir, statement).fetchnumpy()["length"]
    approx_percentiles = dict(
        estimates.approx_history_lengths(spark, data_dir).collect()
    )

    assert list(approx_percentiles) == (
        [10, 25, 50, 75, 90, 99, 100] if len(lengths) else []
    )
    assert approx_percentiles.get(100) == max(lengths, default=None)
    for percentile, length in approx_percentiles.items():
        assert length in lengths
        assert np.mean(lengths < length) - 0.002 <= percentile / 100
        assert np.mean(lengths <= length) + 0.002 >= percentile / 100
