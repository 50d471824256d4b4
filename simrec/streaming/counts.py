"""Incremental install counts that avoid rescanning the log.

All counts are held in Spark's state store; those that reach the minimum count are also upserted
into a table. There is no watermark, because late rows must always be counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from simrec.functions.days import DAY_COLUMN, DAYS_BACK
from simrec.operators.behavior import device_actions
from simrec.operators.rolling import explode_rolling_windows
from simrec.operators.vocabulary import MIN_COUNT
from simrec.sinks.keyed_table import NUM_BUCKETS, KeyedTable


def vocabulary_table(
    spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Return the table maintained by ``track_vocabulary``."""
    schema = "pak_id string, cnt bigint, first_day bigint, last_day bigint"
    return KeyedTable(spark, folder, schema, ["pak_id"], buckets)


def track_vocabulary(
    device_log: DataFrame, table: KeyedTable, min_count: int = MIN_COUNT
) -> DataStreamWriter:
    """Maintain the install count and the first and last install day of each frequent package."""
    by_package = device_actions(device_log).groupBy(F.col("item").alias("pak_id"))
    counts = by_package.agg(
        F.count("*").alias("cnt"),
        F.min(DAY_COLUMN).alias("first_day"),
        F.max(DAY_COLUMN).alias("last_day"),
    )
    return _upsert_frequent(counts, table, min_count)


def rolling_counts_table(
    spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Return the table maintained by ``track_rolling_counts``."""
    schema = "end_day bigint, pak_id string, cnt bigint"
    return KeyedTable(spark, folder, schema, ["end_day", "pak_id"], buckets)


def track_rolling_counts(
    device_log: DataFrame,
    table: KeyedTable,
    days_back: int = DAYS_BACK,
    min_count: int = MIN_COUNT,
) -> DataStreamWriter:
    """Maintain package install counts per rolling window (a day plus ``days_back`` prior days)."""
    installs = device_actions(device_log).withColumnRenamed("item", "pak_id")
    windowed = explode_rolling_windows(installs, days_back)
    counts = windowed.groupBy("end_day", "pak_id").agg(F.count("*").alias("cnt"))
    return _upsert_frequent(counts, table, min_count)


def _upsert_frequent(
    counts: DataFrame, table: KeyedTable, min_count: int
) -> DataStreamWriter:
    frequent = counts.filter(F.col("cnt") >= min_count)
    return frequent.writeStream.outputMode("update").foreachBatch(table.upsert)
