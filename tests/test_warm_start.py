import random

import pytest

from simrec.operators.skipgram import TrainingSettings
from simrec.plans import warm_start
from simrec.plans.warm_start import continue_model, diff_models, start_model
from simrec.sinks.day_folders import replace_days
from simrec.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import assert_rows_equal, get_shuffled_columns, write_tables

SETTINGS = TrainingSettings(vector_size=24)


def installs(day: int, num_devices: int, packages: list[str]) -> list[tuple]:
    rng = random.Random(day)
    return [
        (f"{packages[0]}-{device}", rng.choice(packages), 1, f"{day} {time}", day)
        for device in range(num_devices)
        for time in range(6)
    ]


def test_warm_start_extends_model_without_historical_logs(spark, tmp_path):
    groups = {name: [f"{name}{i}" for i in range(8)] for name in "abcd"}
    old_events = [
        row for packages in groups.values() for row in installs(20170531, 300, packages)
    ]
    old_events += [("device", "slow", 1, "", 20170531)] * 3
    new_events = installs(20170601, 100, [*groups["a"], "fresh"]) + installs(
        20170601, 100, groups["b"]
    )
    new_events += [
        ("device", package, 1, "", 20170601) for package in ("slow", "slow", "rare")
    ]
    old_warehouse = Warehouse(
        spark, write_tables(tmp_path / "old", device_log=old_events)
    )
    new_warehouse = Warehouse(
        spark, write_tables(tmp_path / "new", device_log=new_events)
    )
    model_dir = str(tmp_path / "model")

    previous_model = start_model(old_warehouse, 20170531, model_dir, SETTINGS)
    current_model = continue_model(new_warehouse, 20170601, model_dir, SETTINGS)
    changes = diff_models(previous_model, current_model).collect()

    expected = dict.fromkeys(groups["a"] + groups["b"], "updated") | {
        "fresh": "new",
        "slow": "new",
    }
    expected |= dict.fromkeys(groups["c"] + groups["d"], "unchanged")
    assert {row.item: row.status for row in changes} == expected
    assert all(
        row.cosine_to_previous > 0.7 for row in changes if row.status == "updated"
    )
    vectors = {row.item: row.vector for row in changes}
    nearest_neighbors = brute_force.nearest({"fresh": vectors["fresh"]}, vectors, 5)
    assert {neighbor[0] for _, _, neighbor, _ in nearest_neighbors} == {"a"}

    with pytest.raises(FileExistsError):
        continue_model(new_warehouse, 20170601, model_dir, SETTINGS)
    with pytest.raises(ValueError, match="size 8"):
        continue_model(
            new_warehouse, 20170602, model_dir, TrainingSettings(vector_size=8)
        )
    empty_day_diff_df = diff_models(
        current_model, continue_model(new_warehouse, 20170602, model_dir, SETTINGS)
    )
    assert {row.status for row in empty_day_diff_df.collect()} == {"unchanged"}


def test_saves_full_daily_snapshot_without_shuffle(
    spark, tmp_path, configure, monkeypatch
):
    def assert_no_shuffle_and_save(state_df, output_dir):
        assert get_shuffled_columns(state_df) == []
        return replace_days(state_df, output_dir)

    monkeypatch.setattr(warm_start, "replace_days", assert_no_shuffle_and_save)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    packages_by_day = {20170531: "aaaaabbbc", 20170601: "abbd"}
    events = [
        ("device", package, 1, "", day)
        for day in packages_by_day
        for package in packages_by_day[day]
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path / "tables", device_log=events))
    model_dir = str(tmp_path / "model")
    start_model(warehouse, 20170531, model_dir, SETTINGS)
    continue_model(warehouse, 20170601, model_dir, SETTINGS)

    snapshot_df = spark.read.parquet(model_dir).filter("stat_date = 20170601")
    expected = [("a", 6, True), ("b", 5, True), ("c", 1, False), ("d", 1, False)]
    assert_rows_equal(
        snapshot_df.selectExpr("item", "cnt", "vector IS NOT NULL"), expected
    )
