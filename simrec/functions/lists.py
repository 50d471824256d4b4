"""Expressions for collecting ordered lists and formatting them for downstream consumers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from simrec.functions.vectors import COSINE_DECIMALS


def collect_in_order(value: Column | str, position: Column | str) -> Column:
    """Collect a group's values in ascending ``position`` order. Use only on bounded groups."""
    entry = F.named_struct(F.lit("position"), position, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]


def format_neighbors(neighbors: Column) -> Column:
    """Format a (neighbor, cosine) array as ``a,b,c``, or as an empty string if empty or null."""
    return F.concat_ws(",", neighbors["neighbor"].cast("array<string>"))


def format_scored_neighbors(neighbors: Column) -> Column:
    """Format a (neighbor, cosine) array as ``a:0.900000, b:0.800000, ``.

    Downstream consumers expect the trailing separator.
    """

    def format_entry(entry: Column) -> Column:
        score = entry["cosine"].cast(
            f"decimal({COSINE_DECIMALS + 1}, {COSINE_DECIMALS})"
        )
        name = entry["neighbor"].cast("string")
        return F.concat(name, F.lit(":"), score.cast("string"), F.lit(", "))

    return F.concat_ws("", F.transform(neighbors, format_entry))
