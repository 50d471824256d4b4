"""Format ranked neighbours (item, rank, neighbor, cosine) for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions.lists import format_neighbors, format_scored_neighbors
from simrec.operators.neighbors import with_neighbor_lists


def scored_lists(items: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return (id, app_package, sim_apps) for ``items`` (item, id, name), even with no neighbours."""
    formatted = format_scored_neighbors(F.col("neighbors")).alias("sim_apps")
    return with_neighbor_lists(items, neighbors).select(
        "id", F.col("name").alias("app_package"), formatted
    )


def plain_lists(
    items: DataFrame, neighbors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return (by, items, simitems) for ``items`` (by, item), even with no neighbours."""
    formatted = format_neighbors(F.col("neighbors")).alias("simitems")
    return with_neighbor_lists(items, neighbors, by).select(
        *by, F.col("item").alias("items"), formatted
    )
