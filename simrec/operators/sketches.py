"""Single-pass approximate event aggregates, using sketches whose size is independent of the log."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_fraction
from simrec.functions.days import DAY_COLUMN, DAYS_BACK
from simrec.operators.rolling import explode_rolling_windows

# 2**14 registers estimate a distinct count with a standard error below 1%.
HLL_REGISTER_BITS = 14

# A frequent-items sketch with n counters has a maximum error of about 3.5 / n of all events.
FREQUENT_ITEMS_ERROR = 3.5
SKETCHES_PER_MERGE = 1000

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10000


def rolling_distinct_counts(events: DataFrame, days_back: int = DAYS_BACK) -> DataFrame:
    """Return (stat_date, events, users, items) for the window ending on each day with events.

    HyperLogLog sketches are built once per day and merged per window. The ``events`` count is
    exact.
    """
    # Values are hashed first because the sketch would skip empty strings.
    daily = events.groupBy(DAY_COLUMN).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(F.xxhash64("user_id"), HLL_REGISTER_BITS).alias("users"),
        F.hll_sketch_agg(F.xxhash64("item"), HLL_REGISTER_BITS).alias("items"),
    )
    windows = explode_rolling_windows(daily, days_back).groupBy("end_day")
    merged = windows.agg(
        F.max(DAY_COLUMN).alias(DAY_COLUMN),
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items"),
    )
    return merged.filter(F.col("end_day") == F.col(DAY_COLUMN)).drop("end_day")


def frequent_items(events: DataFrame, share: float) -> DataFrame:
    """Return (item, cnt) for the heavy hitters that account for at least ``share`` of all events.

    Less frequent items may be included, but none below ``share / 2``. Counts are estimates with an
    error of at most ``share / 4`` of all events. Per-task sketches are merged in two levels, so
    that no single task has to merge all the sketches of a large log.
    """
    require_fraction(share=share)
    num_counters = math.ceil(4 * FREQUENT_ITEMS_ERROR / share)
    max_items = math.ceil(2 / share)
    bucketed = events.withColumn(
        "bundle", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    )
    sketches = bucketed.groupBy("bundle").agg(
        F.count("*").alias("events"),
        F.expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail on it.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("events").alias("events"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) sketch"),
    )
    estimates = merged.selectExpr(
        "events", f"inline(approx_top_k_estimate(sketch, {max_items}))"
    )
    heavy_hitters = estimates.filter(F.col("count") >= 0.75 * share * F.col("events"))
    return heavy_hitters.select("item", F.col("count").alias("cnt"))


def history_length_percentiles(
    events: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate (percentile, length) of the event count per user; the 100th is the exact maximum."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = (
        events.groupBy("user_id")
        .count()
        .agg(
            F.percentile_approx("count", quantiles, PERCENTILE_ACCURACY).alias(
                "length"
            ),
            F.max("count").alias("longest"),
        )
    )
    entries = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "length")
    exploded = summary.select("longest", F.inline(entries))
    return exploded.selectExpr(
        "percentile", "if(percentile = 100, longest, length) AS length"
    )
