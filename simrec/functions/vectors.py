"""Vector arithmetic on float or double array columns, always computed in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Similarities equal to this many decimals are ties, so floating-point error cannot change rankings.
COSINE_DECIMALS = 6


def _to_double_array(vector: Column) -> Column:
    return vector.cast("array<double>")


def vector_status(vector: Column, dim: int) -> Column:
    """Validate a ``dim``-dimensional vector, returning ``usable`` or the first failure reason."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != dim, "bad_size")
        .when(~is_finite, "not_finite")
        .when(F.forall(vector, lambda x: x == 0), "zero")
        .otherwise("usable")
    )


def is_well_formed(vector: Column, dim: int) -> Column:
    """Check whether a vector has exactly ``dim`` components, all finite."""
    return vector_status(vector, dim).isin("zero", "usable")


def is_usable(vector: Column, dim: int) -> Column:
    """Check whether a vector is well-formed and nonzero, so that cosine similarity is defined."""
    return vector_status(vector, dim) == "usable"


def component_sum(vector: Column) -> Column:
    """Sum the components of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product, or null if the dimensions differ."""
    return component_sum(
        F.zip_with(_to_double_array(left), _to_double_array(right), lambda x, y: x * y)
    )


def norm(vector: Column) -> Column:
    """Compute the L2 norm."""
    return F.sqrt(dot(vector, vector))


def cosine(left: Column, right: Column) -> Column:
    """Compute the cosine similarity, or null if either input is a zero vector."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def divide(vector: Column, divisor: Column) -> Column:
    """Divide a vector by ``divisor``, which is evaluated once rather than per component."""
    return F.zip_with(
        _to_double_array(vector),
        F.array_repeat(divisor, F.size(vector)),
        lambda x, y: x / y,
    )


def unit(vector: Column) -> Column:
    """Normalize a vector to unit length, returning null for a zero vector."""
    return F.when(F.exists(vector, lambda x: x != 0), divide(vector, norm(vector)))


def add_scaled(base: Column, factor: Column | float, other: Column) -> Column:
    """Compute ``base + factor * other`` element-wise."""
    return F.zip_with(
        _to_double_array(base), _to_double_array(other), lambda x, y: x + y * factor
    )


def sum_vectors(column: str, dim: int) -> Column:
    """Sum a group's vectors element-wise, skipping nulls. An all-null group yields zeros.

    Using one built-in ``sum`` per component allows a codegen hash aggregate with partial
    aggregation before the shuffle, so each task emits one row per group regardless of its size.
    """
    sum_exprs = (f"coalesce(sum(`{column}`[{index}]), 0D)" for index in range(dim))
    return F.expr(f"array({', '.join(sum_exprs)})")
