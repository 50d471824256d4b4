"""Incrementally update the serving table of current recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.runtime import checkpoint_and_measure
from simrec.sinks.keyed_table import KeyedTable


def open_serving_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of current lists maintained by ``refresh_serving_table``."""
    schema = "segment string, items string, simitems string"
    return KeyedTable(spark, path, schema, ["segment", "items"])


def refresh_serving_table(table: KeyedTable, lists: DataFrame) -> DataFrame:
    """Sync ``table`` to ``lists`` with upserts and deletes, skipping the write if nothing changed.

    Returns (segment, items, action, old_simitems, new_simitems) for every old or new key.
    """
    old_list = F.col("old_simitems")
    new_list = F.col("new_simitems")
    action = (
        F.when(old_list.isNull(), "insert")
        .when(new_list.isNull(), "delete")
        .when(old_list != new_list, "update")
        .otherwise("keep")
    )
    diff = (
        table.read()
        .withColumnRenamed("simitems", "old_simitems")
        .join(lists.withColumnRenamed("simitems", "new_simitems"), table.keys, "full")
        .select(*table.keys, action.alias("action"), old_list, new_list)
    )
    report, metrics = checkpoint_and_measure(
        diff, changes=F.count_if(F.col("action") != "keep")
    )
    if metrics["changes"]:
        upserts = report.filter("action IN ('insert', 'update')").withColumn(
            "simitems", new_list
        )
        table.upsert(
            upserts, table.next_version(), deletes=report.filter("action = 'delete'")
        )
    return report
