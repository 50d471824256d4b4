"""Training event queries, each returning (segment, user_id, item, event_time)."""

from pyspark.sql import DataFrame, SparkSession

from simrec.functions.days import DAY_COLUMN
from simrec.operators import behavior
from simrec.queries.standard import ALL_HISTORY, OFFLINE_STORE_DAYS, ROLLING_DAYS
from simrec.sources.warehouse import Warehouse


def external_offline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical device launches, using the catalog app name as the item."""
    return behavior.device_launches(Warehouse(spark, data_dir), ALL_HISTORY).drop(
        DAY_COLUMN
    )


def external_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical device installs, using the package name as the item."""
    return behavior.device_installs(Warehouse(spark, data_dir), ALL_HISTORY).drop(
        DAY_COLUMN
    )


def store_named_install_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store installs in the offline job's date range, using the app name as the item."""
    warehouse = Warehouse(spark, data_dir)
    return behavior.named_store_installs(warehouse, OFFLINE_STORE_DAYS).drop(DAY_COLUMN)


def store_install_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store installs in the rolling window, using the package ID as the item."""
    return behavior.store_installs(Warehouse(spark, data_dir), ROLLING_DAYS).drop(
        DAY_COLUMN
    )


def store_page_update_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store detail-page events in the rolling window, using the package ID as the item."""
    return behavior.store_page_updates(Warehouse(spark, data_dir), ROLLING_DAYS).drop(
        DAY_COLUMN
    )
