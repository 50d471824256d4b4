from dataclasses import replace
from pathlib import Path

import pytest

from simrec.errors import EmptyVocabularyError, VocabularyTooLargeError
from simrec.functions.days import DayRange
from simrec.operators.behavior import source_events
from simrec.operators.skipgram import TrainingSettings, train_on_events
from simrec.plans import daily
from simrec.plans.offline import run_offline
from simrec.queries.standard import ALL_HISTORY, RUN_DAY
from simrec.sinks.day_table import PLAIN_LAYOUT, DayPartitionedTable
from simrec.sources.warehouse import Warehouse
from tests.list_checks import (
    build_neighbor_lists,
)
from tests.support import assert_rows_equal


def test_daily_job_writes_nearest_neighbors_from_per_segment_models(
    spark, awkward_dir, output
):
    warehouse = Warehouse(spark, awkward_dir)
    daily.run_daily(
        warehouse, daily.DailySettings("external", list_length=3), RUN_DAY, output
    )

    expected = []
    for source in ("online_app", "online_game"):
        model = train_on_events(
            source_events(warehouse, source, ALL_HISTORY), TrainingSettings()
        )
        neighbor_lists = build_neighbor_lists(model.collect(), 3)
        expected += [
            (item, ",".join(neighbors), 20170601)
            for item, neighbors in neighbor_lists.items()
        ]
    assert_rows_equal(DayPartitionedTable(spark, output, PLAIN_LAYOUT).read(), expected)


def test_failed_backfill_resumes_without_retraining(
    spark, tiny_dir, output, monkeypatch
):
    read_days, failing_days = [], {20170601}

    def flaky_installs(warehouse: Warehouse, days: DayRange):
        read_days.append(days.last)
        if days.last in failing_days:
            raise OSError(f"lost the log of {failing_days.pop()}")
        return daily.store_installs(warehouse, days)

    def backfill():
        settings = daily.DailySettings("install")
        days = DayRange(20170531, 20170601)
        return daily.run_backfill(Warehouse(spark, tiny_dir), settings, days, output)

    monkeypatch.setitem(daily.BEHAVIORS, "install", flaky_installs)
    with pytest.raises(OSError):
        backfill()
    first_day_files = {
        path: path.read_bytes() for path in Path(output.location).glob("*/*/part-*")
    }

    assert {row.stat_date for row in backfill().collect()} == {20170531, 20170601}
    assert read_days == [20170531, 20170601, 20170601]
    assert first_day_files and all(
        path.read_bytes() == content for path, content in first_day_files.items()
    )


def test_no_output_is_written_when_training_fails(spark, tiny_dir, output):
    warehouse = Warehouse(spark, tiny_dir)
    with pytest.raises(VocabularyTooLargeError):
        run_offline(
            warehouse, "outer_game", ALL_HISTORY, output, TrainingSettings(2**28)
        )
    apps_only_settings = daily.DailySettings(
        "install", training=TrainingSettings(min_count=50)
    )
    with pytest.raises(EmptyVocabularyError):
        daily.run_daily(warehouse, apps_only_settings, RUN_DAY, output)
    assert (
        not spark.catalog.tableExists(output.table)
        and not Path(output.location).exists()
    )


def test_arguments_are_validated_before_reading_tables(spark, tmp_path, output):
    missing_warehouse = Warehouse(spark, str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="unknown source"):
        run_offline(missing_warehouse, "elsewhere", ALL_HISTORY, output)
    with pytest.raises(ValueError, match="most_used"):
        run_offline(missing_warehouse, "outer_game", ALL_HISTORY, output, most_used=0)
    with pytest.raises(ValueError, match="yyyyMMdd"):
        daily.run_daily(
            missing_warehouse, daily.DailySettings("update"), 20170631, output
        )
    with pytest.raises(ValueError, match="unknown behavior"):
        replace(daily.DailySettings("update"), behavior="browse")
