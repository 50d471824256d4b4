"""Evaluation metrics for recommendation lists built from imported package vectors."""

from pyspark.sql import DataFrame, SparkSession

from simrec.functions.days import DAY_COLUMN, shift_day
from simrec.operators.cooccurrence import count_daily_steps
from simrec.operators.evaluation import (
    exposure,
    group_agreement,
    hit_rates,
    list_overlap,
)
from simrec.operators.neighbors import DEFAULT_TOP_K
from simrec.operators.vocabulary import count_items
from simrec.plans.imported import (
    category_vectors,
    package_neighbors,
    segment_neighbors,
    read_usable_package_vectors,
)
from simrec.queries.standard import DAY, read_all_installs
from simrec.sources.warehouse import Warehouse


def neighbor_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rate at which a device's next install is a neighbor of its previous one."""
    warehouse = Warehouse(spark, data_dir)
    transitions = count_daily_steps(read_all_installs(spark, data_dir))
    usable_vectors = read_usable_package_vectors(warehouse)
    neighbors = package_neighbors(warehouse)
    return hit_rates(
        transitions, usable_vectors, neighbors, [DEFAULT_TOP_K], by=[DAY_COLUMN]
    ).drop("k")


def neighbor_category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per category, the fraction of its packages' neighbors in the same category."""
    warehouse = Warehouse(spark, data_dir)
    members = category_vectors(warehouse, DAY).drop("vector")
    agreement = group_agreement(
        members, "app_category_id", package_neighbors(warehouse)
    )
    return agreement.withColumnRenamed("same_group", "same_category")


def neighbor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lists that recommend each package, alongside its install count."""
    warehouse = Warehouse(spark, data_dir)
    item_exposure = exposure(
        read_usable_package_vectors(warehouse).select("item"),
        package_neighbors(warehouse),
    )
    install_counts = count_items(read_all_installs(spark, data_dir)).toDF(
        "item", "installs"
    )
    return (
        item_exposure.join(install_counts, "item", "left")
        .fillna(0)
        .withColumnRenamed("item", "pak_id")
    )


def neighbor_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the list turnover per segment caused by one day of catalog changes."""
    warehouse = Warehouse(spark, data_dir)
    previous, current = (
        segment_neighbors(warehouse, day) for day in (shift_day(DAY, -1), DAY)
    )
    return list_overlap(previous, current, ["segment"])
