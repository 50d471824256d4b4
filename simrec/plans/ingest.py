"""Ingest the marketplace log and quarantine installs that cannot be used for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions.days import DAY_COLUMN, DayRange
from simrec.operators.quality import classify_installs
from simrec.sinks.day_folders import replace_days
from simrec.sources.warehouse import Warehouse


def load_store_log(raw_warehouse: Warehouse, path: str) -> DataFrame:
    """Write the raw log unchanged, overwriting matching day partitions; return the stored table."""
    return replace_days(raw_warehouse.table("store_log", exact=True), path)


def daily_traffic(store_log: DataFrame) -> DataFrame:
    """Count events, distinct users and events with an app ID per day and event name."""
    return store_log.groupBy(DAY_COLUMN, "event_name").agg(
        F.count("*").alias("events"),
        F.count_distinct("umid").alias("users"),
        F.count(F.col("misc_map")["appid"]).alias("with_appid"),
    )


def quarantine_installs(warehouse: Warehouse, days: DayRange, path: str) -> DataFrame:
    """Write rejected installs with their outcome; return counts as (stat_date, outcome, events).

    Outcomes depend on the snapshots used by the run, so each run needs a new ``path``.
    """
    classified = classify_installs(
        warehouse.days("store_log", days),
        warehouse.snapshot("store_apps", days.last),
        warehouse.snapshot("package_map", days.last),
    )
    classified.filter("outcome != 'accepted'").write.partitionBy(DAY_COLUMN).parquet(
        path
    )
    return classified.groupBy(DAY_COLUMN, "outcome").agg(F.count("*").alias("events"))
