"""Approximate device log statistics for planning a training run."""

from pyspark.sql import DataFrame, SparkSession

from simrec.operators import sketches
from simrec.queries.standard import read_all_installs


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count installs and estimate distinct devices and packages for each rolling window."""
    counts = sketches.rolling_distinct_counts(read_all_installs(spark, data_dir))
    return counts.toDF("stat_date", "installs", "devices", "items")


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate install counts for packages with at least 0.2% of all installs."""
    return sketches.frequent_items(read_all_installs(spark, data_dir), 0.002).toDF(
        "pak_id", "installs"
    )


def approx_history_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of installs per device, including the maximum."""
    installs = read_all_installs(spark, data_dir)
    percentiles = (10, 25, 50, 75, 90, 99, 100)
    return sketches.history_length_percentiles(installs, percentiles).toDF(
        "percentile", "installs"
    )
