import shutil

import pytest

from simrec.cli import commands, main
from simrec.operators.keywords import KeywordSettings
from simrec.operators.link_weights import EdgeWeightMix
from simrec.operators.textrank import TextRankSettings
from simrec.queries.streams_sql import STREAM_INSTALL_EVENTS, STREAM_ITEM_VOCABULARY
from simrec.runtime import unique_name
from simrec.streaming.counts import vocabulary_table
from simrec.streaming.installs import read_installs
from tests.support import assert_matches_sql, parse_scored_names, collect_sorted_rows


@pytest.fixture
def run(spark, tiny_dir):
    """Provide a function that runs a job on the tiny dataset and returns the published table."""
    table_name = unique_name("lists")

    def run_job(command: str):
        main(
            [
                *command.split(),
                "--data-dir",
                tiny_dir,
                "--table",
                table_name,
                "--vector-size=8",
            ],
            spark,
        )
        return spark.table(table_name)

    return run_job


def test_offline(run):
    result_df = run(
        "offline outer_store --last-day 20170601 --most-used 3 --list-length 2"
    )
    actual = [
        (row.id, len(parse_scored_names(row.sim_apps)), row.stat_date)
        for row in result_df.collect()
    ]
    assert sorted(actual) == [(item_id, 2, 20170601) for item_id in range(3)]


def test_daily_job_is_idempotent(run, capsys):
    first_run_rows = collect_sorted_rows(run("daily update --run-day 20170602"))
    rerun_df = run("daily update --run-day 20170602 --diagnostics")
    assert rerun_df.columns == ["items", "simitems", "stat_date"]
    assert first_run_rows and collect_sorted_rows(rerun_df) == first_run_rows
    assert "trained_items" in capsys.readouterr().out


def test_backfill(run):
    result_df = run("backfill external --first-day 20170530 --max-days 1 --recall 0.9")
    assert {row.stat_date for row in result_df.collect()} == {20170530}


def test_content(run):
    result_df = run(
        "content --catalog-day 20170525 --publish-day 20170601 --storage parquet"
    )
    assert result_df.inputFiles() and all(
        path.endswith(".parquet") for path in result_df.inputFiles()
    )


def test_content_forwards_ranker_settings(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(commands, "run_content", lambda *args: calls.append(args))
    ranker_args = "--keyword-window 3 --damping 0.7 --max-iterations 100 --idf 1"
    main(f"content --catalog-day 20170525 --table lists {ranker_args}".split(), spark)
    expected = KeywordSettings(
        3, mix=EdgeWeightMix(uniform=1, idf=1), ranking=TextRankSettings(0.7, 100)
    )
    assert calls[0][-1] == expected


def test_incremental(run, tmp_path):
    result_df = run(f"incremental {tmp_path} --day 20170601")
    assert {row.segment for row in result_df.collect()} == {"app", "game"}


def test_publishes_saved_model_without_input_data(spark, tiny_dir, tmp_path):
    table_name = unique_name("lists")
    train_command = (
        f"train-model outer_store {tmp_path} --last-day 20170601 --data-dir {tiny_dir}"
    )
    main(train_command.split(), spark)
    main(f"publish-model {tmp_path} --table {table_name} --most-used 3".split(), spark)
    assert sorted(row.id for row in spark.table(table_name).collect()) == [0, 1, 2]
    with pytest.raises(FileExistsError):
        main(train_command.split(), spark)


def test_new_apps_uses_saved_word_model(spark, tiny_dir, tmp_path):
    model_args = f"{tmp_path}/words --data-dir {tiny_dir}"
    output_dir = f"{tmp_path}/lists"
    main(
        f"train-words {model_args} --catalog-day 20170525 --vector-size 8".split(),
        spark,
    )
    day_args = "--trained-day 20170101 --catalog-day 20170601"
    main(
        f"new-apps {model_args} {day_args} --output-dir {output_dir} --list-length 2".split(),
        spark,
    )
    assert (
        max(len(row.cosines) for row in spark.read.parquet(output_dir).collect()) == 2
    )


def test_export_prints_table_ddl(spark, tiny_dir, capsys):
    main(
        f"export --day 20170601 --data-dir {tiny_dir} --table {unique_name('t')}".split(),
        spark,
    )
    assert "STORED AS TEXTFILE" in capsys.readouterr().out


def test_warm_start(spark, tiny_dir, tmp_path):
    command = ["warm-start", str(tmp_path), "--data-dir", tiny_dir]
    main([*command, "--day", "20170531", "--from-scratch"], spark)
    main([*command, "--day", "20170601"], spark)
    days = {row.stat_date for row in spark.read.parquet(str(tmp_path)).collect()}
    assert days == {20170531, 20170601}


@pytest.fixture
def stream(spark, tiny_dir, tmp_path):
    """Provide a function that stages a table, runs a streaming job twice and returns its output path."""

    def run_job(source_table: str, command: str) -> str:
        (tmp_path / "inbox").mkdir()
        shutil.copy(f"{tiny_dir}/{source_table}.parquet", tmp_path / "inbox")
        dir_args = [
            f"--{name}={tmp_path / name}"
            for name in ("inbox", "table-dir", "progress-dir")
        ]
        for _ in range(2):
            main([*command.split(), "--data-dir", tiny_dir, *dir_args], spark)
        return str(tmp_path / "table-dir")

    return run_job


def test_track(spark, tiny_dir, stream):
    table = vocabulary_table(spark, stream("device_log", "track vocabulary"))
    assert_matches_sql(table.read(), tiny_dir, STREAM_ITEM_VOCABULARY)


def test_append_installs(spark, tiny_dir, stream):
    table_dir = stream("store_log", "append-installs --snapshot-day 20170601")
    assert_matches_sql(read_installs(spark, table_dir), tiny_dir, STREAM_INSTALL_EVENTS)


def test_invalid_date_is_a_usage_error(run):
    with pytest.raises(SystemExit):
        run("daily install --run-day 20170631")
