"""Streaming queries, each replaying a full table in batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from simrec.operators.behavior import store_items
from simrec.queries.standard import DAY
from simrec.runtime import new_scratch_path
from simrec.sources.warehouse import Warehouse
from simrec.streaming import counts, histories, installs, keywords, neighbors
from simrec.streaming.arrivals import replay_as_stream


def stream_install_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the store log and return the training-ready install events."""
    warehouse = Warehouse(spark, data_dir)
    output_path = new_scratch_path(spark, "installs")
    items = store_items(warehouse, DAY)
    replay_as_stream(
        warehouse,
        "store_log",
        lambda log: installs.append_installs(log, items, output_path),
    )
    return installs.read_installs(spark, output_path)


def stream_item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the device log and return the vocabulary of frequently installed packages."""
    warehouse = Warehouse(spark, data_dir)
    table = counts.vocabulary_table(spark, new_scratch_path(spark, "vocabulary"))
    replay_as_stream(
        warehouse, "device_log", lambda log: counts.track_vocabulary(log, table)
    )
    return table.read()


def stream_rolling_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the device log and return the install counts for each rolling window."""
    warehouse = Warehouse(spark, data_dir)
    table = counts.rolling_counts_table(
        spark, new_scratch_path(spark, "rolling_counts")
    )
    replay_as_stream(
        warehouse, "device_log", lambda log: counts.track_rolling_counts(log, table)
    )
    return table.read()


def stream_recent_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the device log and return the latest 1,000 installs for each device."""
    warehouse = Warehouse(spark, data_dir)
    table = histories.recent_histories_table(
        spark, new_scratch_path(spark, "recent_histories")
    )
    replay_as_stream(
        warehouse,
        "device_log",
        lambda log: histories.track_recent_histories(log, table),
    )
    return table.read().selectExpr(
        "user_id AS imei", "installs", "recent.item AS recent"
    )


def stream_description_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the app descriptions and return the keywords for each package."""
    warehouse = Warehouse(spark, data_dir)
    table = keywords.keywords_table(spark, new_scratch_path(spark, "keywords"))
    replay_as_stream(
        warehouse,
        "app_descriptions",
        lambda descriptions: keywords.track_keywords(descriptions, table),
    )
    return table.read()


def stream_neighbor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the package vectors and return the 10 nearest neighbors of each package."""
    warehouse = Warehouse(spark, data_dir)
    table = neighbors.neighbors_table(spark, new_scratch_path(spark, "neighbors"))
    replay_as_stream(
        warehouse,
        "package_vectors",
        lambda vectors: neighbors.track_neighbors(vectors, table),
    )
    return neighbors.explode_neighbor_lists(table.read()).withColumnRenamed(
        "item", "pak_id"
    )
