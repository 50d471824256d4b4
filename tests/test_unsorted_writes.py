from simrec.plans.ingest import load_store_log
from simrec.runtime import OPEN_FILES_SETTING
from simrec.sources.warehouse import Warehouse
from simrec.streaming.arrivals import replay_as_stream


def get_last_write_plan(spark, target_path: str) -> str:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    return next(plan for plan in plans if "WriteFiles" in plan and target_path in plan)


def test_load_store_log_writes_without_sorting(spark, awkward_dir, tmp_path):
    original_setting = spark.conf.get(OPEN_FILES_SETTING)
    load_store_log(Warehouse(spark, awkward_dir), f"{tmp_path}/by_day")
    assert "Sort" not in get_last_write_plan(spark, "/by_day")
    assert spark.conf.get(OPEN_FILES_SETTING) == original_setting


def test_replay_as_stream_writes_batches_without_sorting(spark, awkward_dir):
    replay_as_stream(
        Warehouse(spark, awkward_dir),
        "store_log",
        lambda df: df.writeStream.format("noop"),
    )
    assert "Sort" not in get_last_write_plan(spark, "/pending")
