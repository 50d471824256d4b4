"""Look up package segments, categories and names in a catalogue snapshot.

A package can have several rows in one snapshot, so each function documents its duplicate handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions.log_rules import daily_segment
from simrec.operators.joins import join_lookup


def distinct_packages(catalog: DataFrame) -> DataFrame:
    """Return the distinct packages as (item)."""
    return catalog.selectExpr("pak_id AS item").dropna().distinct()


def segment_members(catalog: DataFrame) -> DataFrame:
    """Return distinct (segment, item) pairs, using the daily job's segments."""
    segment = daily_segment(F.col("app_category_id")).alias("segment")
    return catalog.select(segment, F.col("pak_id").alias("item")).dropna().distinct()


def category_members(catalog: DataFrame) -> DataFrame:
    """Return distinct (app_category_id, item) pairs."""
    return catalog.selectExpr("app_category_id", "pak_id AS item").dropna().distinct()


def with_all_app_names(descriptions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``app_name``, repeating a description for each named catalogue row of its package."""
    return join_lookup(
        descriptions, catalog.select("pak_id", "app_name").dropna(), ["pak_id"]
    )


def with_min_app_name(descriptions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the package's lexicographically smallest ``app_name``, or null if it has none."""
    names = catalog.groupBy("pak_id").agg(F.min("app_name").alias("app_name"))
    return join_lookup(descriptions, names, ["pak_id"], "left")


def latest_descriptions(descriptions: DataFrame) -> DataFrame:
    """Return the description with the highest ``doc_id`` for each package."""
    by_package = descriptions.filter("pak_id IS NOT NULL").groupBy("pak_id")
    latest_text = F.max_by("pos_text", "doc_id")
    return by_package.agg(
        F.max("doc_id").alias("doc_id"), latest_text.alias("pos_text")
    )
