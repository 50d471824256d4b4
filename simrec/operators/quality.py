"""Data quality reports on rows that the jobs' filters and joins would silently drop or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions import log_rules as rules
from simrec.functions import tagged_text
from simrec.functions.days import DAY_COLUMN
from simrec.operators.behavior import active_packages
from simrec.operators.joins import join_lookup


def validate_device_ids(store_log: DataFrame) -> DataFrame:
    """Return (imei, verdict, events, users) for every device id, including null."""
    device_counts = store_log.groupBy("imei").agg(
        F.count("*").alias("events"), F.count_distinct("umid").alias("users")
    )
    status = rules.device_id_status(F.col("imei")).alias("verdict")
    return device_counts.select("imei", status, "events", "users")


def classify_installs(
    store_log: DataFrame, store_apps: DataFrame, package_map: DataFrame
) -> DataFrame:
    """Return each install row once, with its ``outcome``: accepted, or the first rule it fails.

    ``store_apps`` and ``package_map`` are snapshots from a single day.
    """
    apps = store_apps.groupBy("fid").agg(F.min("fcategoryid").alias("fcategoryid"))
    active_ids = active_packages(package_map).select("appid").distinct()
    app_lookup = apps.join(
        active_ids, F.col("fid") == F.col("appid"), "left"
    ).selectExpr("*", "fid AS app")

    segment = rules.store_segment(F.col("fcategoryid"))
    outcome = (
        F.when(F.col("umid").isNull() | F.col("event_tm").isNull(), "missing_field")
        .when(~rules.is_valid_device(F.col("imei")), "bad_device")
        .when(~rules.is_new_install(F.col("misc_map")), "not_new_install")
        .when(F.col("fid").isNull(), "unknown_app")
        .when(F.col("appid").isNull(), "no_package")
        .when(rules.client_serves_segment(F.col("app_name"), segment), "accepted")
        .otherwise("no_segment")
    )
    installs = store_log.filter(F.col("event_name") == rules.INSTALL_EVENT)
    keyed_installs = installs.withColumn("app", F.col("misc_map")["appid"])
    joined = join_lookup(keyed_installs, app_lookup, ["app"], "left")
    return joined.select(*store_log.columns, outcome.alias("outcome"))


def summarize_uncatalogued_traffic(
    device_log: DataFrame, catalog: DataFrame, day: int
) -> DataFrame:
    """Aggregate traffic for each logged package missing from the catalogue snapshot of ``day``.

    ``last_listed`` is the latest earlier snapshot in ``catalog`` that contains the package.
    """
    listings = catalog.filter(F.col(DAY_COLUMN) <= day).groupBy("pak_id")
    last_listed = listings.agg(F.max(DAY_COLUMN).alias("last_listed"))
    joined = join_lookup(
        device_log.filter("pak_id IS NOT NULL"), last_listed, ["pak_id"], "left"
    )
    unmatched = joined.filter(~F.col("last_listed").eqNullSafe(day))
    return unmatched.groupBy("pak_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("imei").alias("devices"),
        F.min(DAY_COLUMN).alias("first_day"),
        F.max(DAY_COLUMN).alias("last_day"),
        F.max("last_listed").alias("last_listed"),
    )


def find_duplicate_keys(snapshots: DataFrame, key: str) -> DataFrame:
    """Return (stat_date, key_value, row_count, distinct_rows) for keys duplicated within a day."""
    row_counts = (
        snapshots.filter(F.col(key).isNotNull()).groupBy(*snapshots.columns).count()
    )
    grouped = row_counts.groupBy(DAY_COLUMN, F.col(key).alias("key_value"))
    key_counts = grouped.agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter("row_count > 1")


def check_tagging(descriptions: DataFrame) -> DataFrame:
    """Report POS tagging quality per description as (doc_id, tokens, malformed, nouns, status)."""
    text = F.col("pos_text")
    counts = descriptions.select(
        "doc_id",
        F.size(tagged_text.pieces(text)).cast("long").alias("tokens"),
        F.size(tagged_text.words(text)).alias("words"),
        F.size(tagged_text.nouns(text)).cast("long").alias("nouns"),
    )
    status = (
        F.when(F.col("tokens") == 0, "no_text")
        .when(F.col("words") == 0, "untagged")
        .when(F.col("nouns") == 0, "no_nouns")
        .otherwise("ok")
    )
    malformed = (F.col("tokens") - F.col("words")).alias("malformed")
    return counts.select("doc_id", "tokens", malformed, "nouns", status.alias("status"))
