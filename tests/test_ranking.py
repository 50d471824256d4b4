import pytest
from pyspark.sql import functions as F

from simrec.operators.ranking import top_k_per_group, with_row_index
from tests.support import assert_rows_equal, get_executed_plan


@pytest.mark.parametrize("rows", [0, 1, 3, 5000])
def test_row_index_is_contiguous_across_partitions(spark, many_tasks, rows):
    indexed_df = with_row_index(spark.range(rows), [F.desc("id")], "index")
    assert_rows_equal(indexed_df, [(rows - 1 - index, index) for index in range(rows)])


@pytest.mark.parametrize("count", [2, 1500])
def test_top_k_per_group_returns_ranked_rows(spark, count):
    df = spark.range(0, 6000, numPartitions=3).withColumn("group", F.col("id") % 2)
    expected = [(value, value % 2, value // 2 + 1) for value in range(2 * count)]
    assert_rows_equal(top_k_per_group(df, ["group"], ["id"], count), expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(5000).withColumn("group", F.col("id") % 2)
    assert "Partial" in get_executed_plan(top_k_per_group(df, ["group"], ["id"], 1000))
