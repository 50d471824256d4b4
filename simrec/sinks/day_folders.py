"""Parquet directories partitioned by day, for tables as large as the event logs."""

from pyspark.sql import DataFrame, SparkSession

from simrec import files
from simrec.functions.days import DAY_COLUMN
from simrec.runtime import unsorted_writes


def day_partition_path(table_dir: str, day: int) -> str:
    """Return the partition path for ``day`` under ``table_dir``."""
    return f"{table_dir}/{DAY_COLUMN}={day}"


def list_partition_days(spark: SparkSession, table_dir: str) -> list[int]:
    """List the days that have a partition directory under ``table_dir``."""
    entries = (name.partition("=") for name in files.list_directory(spark, table_dir))
    return [int(day) for column, _, day in entries if column == DAY_COLUMN]


def replace_days(df: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite only the day partitions present in ``df`` and return the full table.

    Rows are neither shuffled nor sorted: logs are in arrival order, so each task writes to few
    partitions, and a high-volume day is written with the same parallelism as it is read.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with unsorted_writes(df.sparkSession):
        writer.partitionBy(DAY_COLUMN).parquet(table_dir)
    return df.sparkSession.read.schema(df.schema).parquet(table_dir).select(*df.columns)
