"""Validation, lookup and aggregation for embedding tables with schema (item, vector)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions import vectors as V
from simrec.operators.joins import LookupTable, join_lookup


def filter_usable_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Keep rows whose vector has ``size`` finite components, not all zero."""
    return vectors.filter(V.is_usable(F.col("vector"), size))


def summarize_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Return (item, status, component_sum, square_sum, norm); statistics are null if malformed."""
    vector = F.col("vector")
    validated = vectors.select(
        "item",
        V.vector_status(vector, size).alias("status"),
        F.when(V.is_well_formed(vector, size), vector).alias("vector"),
    )
    sums = {
        "component_sum": V.component_sum(vector),
        "square_sum": V.dot(vector, vector),
    }
    return (
        validated.withColumns(sums)
        .withColumn("norm", F.sqrt("square_sum"))
        .drop("vector")
    )


def look_up_vectors(
    items: DataFrame, vectors: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Add ``known`` and ``vector`` to ``items``; if ``strict``, unknown items raise KeyError."""
    lookup = vectors.select("item", F.lit(True).alias("known"), "vector")
    joined = items.join(lookup, "item", "left").fillna(False, ["known"])
    if strict:
        missing_count, example = (
            joined.filter("NOT known").agg(F.count("*"), F.min("item")).first()
        )
        if missing_count:
            raise KeyError(
                f"{missing_count} item(s) have no vector, among them {example!r}"
            )
    return joined


def mean_vectors(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return (key, n, vector_sum, vector_mean) over each key's well-formed ``vector`` values."""
    vector_sum = V.sum_vectors("vector", size).alias("vector_sum")
    sums = df.groupBy(key).agg(F.count("*").alias("n"), vector_sum)
    return sums.withColumn("vector_mean", V.divide(F.col("vector_sum"), F.col("n")))


def center_vectors(df: DataFrame, key: str, size: int) -> DataFrame:
    """Add ``centered``, the ``vector`` minus its key's mean, and its L2 norm as ``distance``."""
    means = mean_vectors(df, key, size).select(key, "vector_mean")
    centered = V.add_scaled(F.col("vector"), -1.0, F.col("vector_mean"))
    centered_df = join_lookup(df, means, [key]).select(
        *df.columns, centered.alias("centered")
    )
    return centered_df.withColumn("distance", V.norm(F.col("centered")))


def score_pairs(
    pairs: DataFrame, left_col: str, right_col: str, vectors: DataFrame, size: int
) -> DataFrame:
    """Add ``dot`` and ``cosine`` for each item pair; null unless both vectors are usable."""
    with_norms = filter_usable_vectors(vectors, size).select(
        "item", "vector", V.norm(F.col("vector"))
    )
    lookup = LookupTable(with_norms.toDF("item", "vector", "norm"))
    joined = lookup.join(
        pairs, [left_col], "left", names=[left_col, "left_vector", "left_norm"]
    )
    joined = lookup.join(
        joined, [right_col], "left", names=[right_col, "right_vector", "right_norm"]
    )
    scored = joined.withColumn(
        "dot", V.dot(F.col("left_vector"), F.col("right_vector"))
    )
    return scored.select(
        *pairs.columns, "dot", F.expr("dot / (left_norm * right_norm) AS cosine")
    )
