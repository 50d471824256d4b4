"""Data quality checks for the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.operators import quality
from simrec.operators.behavior import active_packages
from simrec.plans.ingest import quarantine_installs
from simrec.queries.standard import ALL_HISTORY, DAY, ROLLING_DAYS
from simrec.runtime import new_scratch_path
from simrec.sources.warehouse import Warehouse


def device_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each device ID in the store log and count its events and users."""
    return quality.validate_device_ids(Warehouse(spark, data_dir).table("store_log"))


def install_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected installs in the rolling window and count all its installs by outcome."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    return quarantine_installs(
        Warehouse(spark, data_dir), ROLLING_DAYS, quarantine_path
    )


def uncatalogued_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic for logged packages that the catalog join drops."""
    warehouse = Warehouse(spark, data_dir)
    device_log = warehouse.days("device_log", ALL_HISTORY)
    return quality.summarize_uncatalogued_traffic(
        device_log, warehouse.table("app_catalog"), DAY
    )


def snapshot_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys in each snapshot, which cause events to fan out when joined."""
    warehouse = Warehouse(spark, data_dir)
    packages = active_packages(warehouse.table("package_map"))
    duplicates = {
        "app_catalog": quality.find_duplicate_keys(
            warehouse.table("app_catalog"), "pak_id"
        ),
        "store_apps": quality.find_duplicate_keys(warehouse.table("store_apps"), "fid"),
        "package_map": quality.find_duplicate_keys(packages, "appid"),
    }
    reports = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in duplicates.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def tagged_token_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each description's malformed token count and whether it can yield a keyword."""
    return quality.check_tagging(Warehouse(spark, data_dir).descriptions())
