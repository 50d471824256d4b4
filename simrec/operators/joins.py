"""Joins between a large, skewed table and a smaller one whose size is not known in advance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from simrec.runtime import (
    checkpoint_and_measure,
    create_local_df,
    task_count,
    unique_name,
)

BROADCAST_LIMIT_SETTING = "spark.simrec.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# A key is salted once it exceeds 1 / PARTS_PER_TASK of a balanced task's rows.
# MIN_PART_ROWS prevents tiny salt buckets.
PARTS_PER_TASK = 4
MIN_PART_ROWS = 200

_FIELD_BYTES = 8
_HEADER_BYTES = 16


class LookupTable:
    """The smaller side of a join, checkpointed once and sized to choose the join strategy.

    A table within the broadcast limit is broadcast, so the large side is not shuffled and its hot
    keys cause no skew. Otherwise, ``join_skewed`` shuffles both sides.
    """

    def __init__(self, table: DataFrame):
        conf = table.sparkSession.conf
        broadcast_limit = int(
            conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )
        row_bytes = sum(
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in table.schema
        )
        self.table, metrics = checkpoint_and_measure(
            table, size=F.sum(row_bytes + _HEADER_BYTES)
        )
        self.is_empty = not metrics["size"]
        self._fits = (metrics["size"] or 0) <= broadcast_limit

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        names: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` to the table, optionally aliasing the table's columns as ``names``."""
        table = self.table.toDF(*names) if names else self.table
        if self._fits:
            return rows.join(table.hint("broadcast"), list(keys), how)
        return join_skewed(rows, table, keys, how)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table).join(rows, keys, how)


def join_skewed(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``rows``.

    A first pass counts the join keys, so ``rows`` is read twice. Each hot key is then spread over
    a number of salt buckets proportional to its row count, and its ``table`` rows are replicated
    to every bucket. No session config is needed, and only a few keys per task can be hot.
    A stream cannot be counted up front and is joined unsalted; its batch size bounds the skew.
    """
    spark = rows.sparkSession
    max_hot_keys = PARTS_PER_TASK * task_count(spark)
    hash_col, num_salts_col, salt_col = map(unique_name, ("key", "parts", "salt"))
    key_counts = (
        rows.groupBy(F.xxhash64(*keys).alias(hash_col))
        .count()
        .filter(f"count > {MIN_PART_ROWS}")
    )
    hot_key_counts = (
        {}
        if rows.isStreaming
        else dict(key_counts.orderBy(F.desc("count"), hash_col).take(max_hot_keys))
    )
    if not hot_key_counts:
        return rows.join(table.hint("merge"), list(keys), how)

    rows_per_salt = max(MIN_PART_ROWS, sum(hot_key_counts.values()) / max_hot_keys)
    salt_counts = [
        {hash_col: key, num_salts_col: math.ceil(count / rows_per_salt)}
        for key, count in hot_key_counts.items()
    ]
    hot_keys = F.broadcast(
        create_local_df(spark, salt_counts, f"{hash_col} long, {num_salts_col} long")
    )
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in keys)
    )

    def add_salt(df: DataFrame, value: Column) -> DataFrame:
        with_salt_counts = df.withColumn(hash_col, key_hash).join(
            hot_keys, hash_col, "left"
        )
        return with_salt_counts.withColumn(salt_col, value).drop(
            hash_col, num_salts_col
        )

    # Derive the salt from the row's values and input partition so it is stable across task retries.
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    row_hash = F.xxhash64(
        F.spark_partition_id(), *(f"`{name}`" for name in atomic_cols)
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    salted_rows = add_salt(rows, F.pmod(row_hash, num_salts))
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(
        replicated_table.hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = F.array_size(value).cast("long") * _FIELD_BYTES
    elif isinstance(kind, (ArrayType, MapType)):
        payload_bytes = (
            F.octet_length(value.cast("string"))
            + F.size(value).cast("long") * _HEADER_BYTES
        )
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _HEADER_BYTES
