"""Extract user behaviour events from the device and marketplace logs for model training.

Each behaviour function takes the warehouse and a date range, joins the snapshots of the range's
last day and returns (segment, user_id, item, event_time, stat_date). Duplicate log rows are kept
and duplicate snapshot rows cause join fan-out; ``simrec.operators.quality`` reports on both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_choice
from simrec.functions import log_rules as rules
from simrec.functions.days import DAY_COLUMN, DayRange
from simrec.operators.joins import join_lookup
from simrec.sources.warehouse import Warehouse

EVENT_COLUMNS = ("segment", "user_id", "item", "event_time", DAY_COLUMN)


def device_actions(
    device_log: DataFrame, event_code: int = rules.INSTALL_CODE
) -> DataFrame:
    """Return (user_id, item, event_time, stat_date) for one event code, catalogued or not."""
    actions = device_log.filter(F.col("oper_event") == event_code).selectExpr(
        "imei AS user_id", "pak_id AS item", "oper_time AS event_time", DAY_COLUMN
    )
    return actions.filter(
        "user_id IS NOT NULL AND item IS NOT NULL AND event_time IS NOT NULL"
    )


def _device_events(
    warehouse: Warehouse,
    days: DayRange,
    event_code: int,
    segment: Column,
    item_col: str,
) -> DataFrame:
    actions = device_actions(warehouse.days("device_log", days), event_code)
    catalog = warehouse.snapshot("app_catalog", days.last)
    items = catalog.select(
        "pak_id", segment.alias("segment"), F.col(item_col).alias("item")
    ).dropna()
    events = join_lookup(actions.withColumnRenamed("item", "pak_id"), items, ["pak_id"])
    return events.select(*EVENT_COLUMNS)


def device_launches(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return launches reported by devices, using the catalogue name as the item."""
    segment = rules.offline_segment(F.col("app_category_id"))
    return _device_events(warehouse, days, rules.LAUNCH_CODE, segment, "app_name")


def device_installs(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return installs reported by devices, using the package name as the item."""
    segment = rules.daily_segment(F.col("app_category_id"))
    return _device_events(warehouse, days, rules.INSTALL_CODE, segment, "pak_id")


def active_packages(package_map: DataFrame) -> DataFrame:
    """Filter the package mapping to packages available in the marketplace."""
    return package_map.filter(
        rules.is_active_package(F.col("fstatus"), F.col("packageid"))
    )


def store_items(
    warehouse: Warehouse, day: int, item_col: str = "packageid"
) -> DataFrame:
    """Return (appid, segment, item) for each app and active package in the snapshots of ``day``.

    The snapshots are joined to each other first, so that the log goes through a single join.
    """
    packages = active_packages(warehouse.snapshot("package_map", day))
    apps = warehouse.snapshot("store_apps", day).withColumnRenamed("fid", "appid")
    segment = rules.store_segment(F.col("fcategoryid"))
    return (
        apps.join(packages, "appid")
        .select(
            "appid",
            segment.alias("segment"),
            F.col(item_col).cast("string").alias("item"),
        )
        .dropna()
    )


def filter_new_installs(store_log: DataFrame) -> DataFrame:
    """Filter the marketplace log to successful first installs."""
    installs = store_log.filter(F.col("event_name") == rules.INSTALL_EVENT)
    return installs.filter(rules.is_new_install(F.col("misc_map")))


def filter_detail_page_events(store_log: DataFrame) -> DataFrame:
    """Filter the marketplace log to events on an app's detail page."""
    page_events = store_log.filter(F.col("event_name") == rules.PAGE_EVENT)
    return page_events.filter(rules.is_detail_page(F.col("misc_map")))


def store_events(store_log: DataFrame, items: DataFrame) -> DataFrame:
    """Build events from batch or streaming log rows that have a valid device and a listed app."""
    valid_rows = (
        store_log.withColumnsRenamed({"umid": "user_id", "event_tm": "event_time"})
        .filter("user_id IS NOT NULL AND event_time IS NOT NULL")
        .filter(rules.is_valid_device(F.col("imei")))
        .withColumn("appid", F.col("misc_map")["appid"])
    )
    is_served = rules.client_serves_segment(F.col("app_name"), F.col("segment"))
    return (
        join_lookup(valid_rows, items, ["appid"])
        .filter(is_served)
        .select(*EVENT_COLUMNS)
    )


def named_store_installs(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return marketplace installs, using the app name as the item."""
    installs = filter_new_installs(warehouse.days("store_log", days))
    return store_events(installs, store_items(warehouse, days.last, "fname"))


def store_installs(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return marketplace installs, using the active package id as the item."""
    installs = filter_new_installs(warehouse.days("store_log", days))
    return store_events(installs, store_items(warehouse, days.last))


def store_page_updates(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Return marketplace detail-page events, using the active package id as the item."""
    page_events = filter_detail_page_events(warehouse.days("store_log", days))
    return store_events(page_events, store_items(warehouse, days.last))


# Maps each source name used in schedules to its behaviour function and segment.
SOURCES = {
    "outer_store": (device_launches, rules.APP),
    "outer_game": (device_launches, rules.GAME),
    "inner_store": (named_store_installs, rules.APP),
    "inner_game": (named_store_installs, rules.GAME),
    "app_install": (store_installs, rules.APP),
    "game_install": (store_installs, rules.GAME),
    "app_update": (store_page_updates, rules.APP),
    "game_update": (store_page_updates, rules.GAME),
    "online_app": (device_installs, rules.APP),
    "online_game": (device_installs, rules.GAME),
}


def source_events(warehouse: Warehouse, source: str, days: DayRange) -> DataFrame:
    """Return the events for a source named in ``SOURCES``."""
    require_choice("source", source, SOURCES)
    load_events, segment = SOURCES[source]
    return load_events(warehouse, days).filter(F.col("segment") == segment)
