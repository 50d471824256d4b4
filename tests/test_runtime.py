from unittest.mock import Mock

import pytest

from simrec.runtime import map_concurrently, get_scratch_root, stage


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(session(master, None))


def test_scratch_root_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    get_scratch_root(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_stage_writes_to_checkpoint_dir(spark):
    paths = stage(spark.range(5)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(6)) == list(
        range(6)
    )
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
