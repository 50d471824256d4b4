"""Row indexing and top-k selection that avoid moving a table or a large group into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.runtime import checkpoint_and_measure

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def round_score(column: str, decimals: int) -> Column:
    """Round a score for ranking, so that floating-point noise cannot reorder ties.

    Unlike ``round``, this avoids per-row decimal arithmetic. Adding zero normalizes negative
    zero.
    """
    return F.rint(F.col(column) * 10**decimals) / 10**decimals + 0.0


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by ``order_by``, as column ``index_col``.

    Rows are range-partitioned, sorted and numbered within each partition; the partition row counts
    then give the global offsets. The checkpoint pins the sampled range boundaries.
    """
    temp_cols = {
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    ordered = df.orderBy(*order_by).withColumns(temp_cols)
    numbered, metrics = checkpoint_and_measure(ordered, last_part=F.max("_part"))
    preceding_partitions = range(metrics["last_part"] or 0)
    row_counts = (
        dict(numbered.groupBy("_part").count().collect())
        if preceding_partitions
        else {}
    )
    offsets = accumulate(
        (row_counts.get(partition, 0) for partition in preceding_partitions), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]")
    return numbered.withColumn(
        index_col, offset + F.col("_row") % (1 << _ROW_BITS)
    ).drop(*temp_cols)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group by ``order_by``, with a 1-based ``rank``.

    Each task emits at most ``count`` rows per group, regardless of group size. Spark's window
    group limit optimization handles this up to a threshold; for a larger ``count``, rows are first
    ranked per input partition.
    """
    require_positive(count=count)

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= count)

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_part", F.spark_partition_id()), *keys, "_part"
        )
    return rank_and_limit(df.drop("_part"), *keys)
