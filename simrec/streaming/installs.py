"""Streaming ingestion of marketplace installs as training events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from simrec import files
from simrec.functions.days import DAY_COLUMN
from simrec.operators.behavior import filter_new_installs, store_events
from simrec.runtime import create_local_df

_SCHEMA = f"segment string, user_id string, item string, event_time string, {DAY_COLUMN} bigint"


def append_installs(
    store_log: DataFrame, items: DataFrame, path: str
) -> DataStreamWriter:
    """Append the log's installs of ``items`` (appid, segment, item) to a table partitioned by day.

    The file sink's commit log guarantees exactly-once output across restarts.
    """
    events = store_events(filter_new_installs(store_log), items)
    return (
        events.writeStream.format("parquet")
        .partitionBy(DAY_COLUMN)
        .option("path", path)
    )


def read_installs(spark: SparkSession, path: str) -> DataFrame:
    """Return the installs appended so far, or an empty DataFrame if ``path`` does not exist."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(path)
