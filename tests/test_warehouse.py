from datetime import datetime

import pytest

from simrec.errors import SchemaError
from simrec.functions.days import DayRange
from simrec.operators.behavior import SOURCES, device_actions, source_events
from simrec.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, get_executed_plan, create_df


def test_catalog_table_supports_custom_name_extra_columns_and_timestamp_type(spark):
    schema = (
        "extra int, stat_date int, imei string, pak_id string, oper_event int, "
        "oper_time timestamp_ntz"
    )
    row = (0, 20170601, "device", "package", 1, datetime(2017, 6, 1, 9))
    create_df(spark, [row], schema).createOrReplaceTempView("overseas_log")
    warehouse = Warehouse(spark, catalog_names={"device_log": "overseas_log"})

    expected = [("device", "package", 1, "2017-06-01 09:00:00", 20170601)]
    assert_rows_equal(warehouse.table("device_log"), expected)
    with pytest.raises(SchemaError, match="extra is not declared"):
        warehouse.table("device_log", exact=True)


def test_schema_error_reports_missing_columns_and_type_mismatches(spark):
    create_df(spark, [], "vector array<double>").createOrReplaceTempView(
        "broken_vectors"
    )
    warehouse = Warehouse(spark, catalog_names={"word_vectors": "broken_vectors"})
    with pytest.raises(
        SchemaError, match="word must be string but is missing; vector must be"
    ):
        warehouse.table("word_vectors")


def test_filters_are_pushed_down_to_scan(spark, tiny_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    log_df = Warehouse(spark, tiny_dir).days("device_log", DayRange(None, 20170601))
    plan = get_executed_plan(device_actions(log_df))
    assert "LessThanOrEqual(stat_date,20170601)" in plan
    assert "EqualTo(oper_event,1)" in plan


@pytest.mark.parametrize("source", SOURCES)
def test_source_events_returns_expected_segment_without_shuffle(
    spark, tiny_dir, source
):
    events_df = source_events(
        Warehouse(spark, tiny_dir), source, DayRange(None, 20170601)
    )
    assert "ShuffleQueryStage" not in get_executed_plan(events_df)
    assert {event.segment for event in events_df.collect()} == {SOURCES[source][1]}
