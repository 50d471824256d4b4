"""Queries that write tables and models and read the output back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions.days import DAY_COLUMN, shift_day
from simrec.functions.log_rules import GAME
from simrec.plans import imported
from simrec.plans.ingest import daily_traffic, load_store_log
from simrec.plans.serving import refresh_serving_table, open_serving_table
from simrec.queries.standard import DAY, ROLLING_DAYS, new_output
from simrec.runtime import new_scratch_path
from simrec.sinks.day_table import SEGMENTED_LAYOUT
from simrec.sinks.vector_model import load_vectors, save_vectors
from simrec.sources.schemas import IMPORTED_VECTOR_SIZE
from simrec.sources.warehouse import Warehouse


def load_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store log into a date-partitioned table and summarize the rolling window."""
    store_log = load_store_log(
        Warehouse(spark, data_dir), new_scratch_path(spark, "store_log")
    )
    return daily_traffic(store_log.filter(ROLLING_DAYS.holds(F.col(DAY_COLUMN))))


def publish_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scored neighbor lists from the imported vectors as a text table."""
    output = new_output(spark, "scored_lists")
    return imported.publish_scored(Warehouse(spark, data_dir), DAY, output)


def text_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scored neighbor lists by app name as text and return each row with its raw line."""
    output = new_output(spark, "named_lists")
    table = imported.export_named_lists(Warehouse(spark, data_dir), DAY, output)
    return table.read(DAY, with_lines=True).drop(DAY_COLUMN)


def publish_plain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish app and game neighbors from the imported vectors to a text table's date partition."""
    output = new_output(spark, "plain_lists")
    return imported.publish_segments(Warehouse(spark, data_dir), DAY, output)


def republish_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two date partitions, then overwrite the second with shorter, game-only lists."""
    warehouse = Warehouse(spark, data_dir)
    output = new_output(spark, "republished_lists")
    for day in (shift_day(DAY, -1), DAY):
        imported.publish_segments(warehouse, day, output, SEGMENTED_LAYOUT)
    table = imported.publish_segments(
        warehouse, DAY, output, SEGMENTED_LAYOUT, [GAME], 5
    )
    return table.select(DAY_COLUMN, *SEGMENTED_LAYOUT)


def neighbor_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the previous day's serving table and return the merge action for each row."""
    warehouse = Warehouse(spark, data_dir)
    table = open_serving_table(spark, new_scratch_path(spark, "serving_lists"))
    table.upsert(
        imported.segment_lists(warehouse, shift_day(DAY, -1)), table.next_version()
    )
    return refresh_serving_table(table, imported.segment_lists(warehouse, DAY))


def vector_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the well-formed imported vectors as a model, then reload it and return its vectors."""
    warehouse = Warehouse(spark, data_dir)
    model_path = new_scratch_path(spark, "vector_model")
    save_vectors(warehouse.vectors("package_vectors"), model_path, IMPORTED_VECTOR_SIZE)
    model = load_vectors(spark, model_path)
    return model.vectors.select(
        F.col("item").alias("word"),
        "vector",
        F.lit(model.vector_size).alias("vector_size"),
        F.lit(model.num_words).cast("long").alias("num_words"),
    )
