"""Tests for streaming jobs with late data and failures before and after a batch is written."""

import pytest
from pyspark.errors import StreamingQueryException

from simrec.cli.commands import TRACKED
from simrec.operators.neighbors import rank_neighbors
from simrec.streaming import counts, histories, installs, keywords, neighbors
from simrec.streaming.arrivals import run_available_now, read_file_stream
from tests import brute_force
from tests.support import assert_rows_equal, create_df, write_table


class StreamingJobHarness:
    """Feed batches of one source table to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, base_dir, table: str, job):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        self.job = job
        self.deliveries = 0

    def deliver(self, rows: list[tuple]) -> None:
        self.deliveries += 1
        write_table(
            self.folder / "inbox" / f"{self.deliveries}.parquet", self.table, rows
        )
        self.resume()

    def resume(self) -> None:
        stream_df = read_file_stream(self.spark, self.table, str(self.folder / "inbox"))
        run_available_now(self.job(stream_df), str(self.folder / "progress"))

    def deliver_with_crashes(self, rows: list[tuple], table) -> None:
        """Fail once before the upsert into ``table`` and once just after it, then succeed."""
        original_upsert, attempts = table.upsert, []

        def failing_upsert(batch_df, version):
            attempts.append(version)
            if len(attempts) > 1:
                original_upsert(batch_df, version)
            raise OSError("simulated crash")

        table.upsert = failing_upsert
        for attempt in (lambda: self.deliver(rows), self.resume):
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                attempt()
        table.upsert = original_upsert
        self.resume()


def install(package: str, event_time: str = "", day: int = 20170601) -> tuple:
    return ("device", package, 1, event_time, day)


def test_counts_accumulate_across_batches(spark, tmp_path):
    table = counts.vocabulary_table(spark, str(tmp_path / "table"))
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "device_log",
        lambda log_df: counts.track_vocabulary(log_df, table),
    )
    harness.deliver([install("a")] * 3 + [install("b")] * 2)
    assert_rows_equal(table.read(), [])
    harness.deliver_with_crashes([install("a", day=20100101), install("b")] * 2, table)
    assert_rows_equal(table.read(), [("a", 5, 20100101, 20170601)])


def test_late_install_is_counted_in_its_event_date_windows(spark, tmp_path):
    table = counts.rolling_counts_table(spark, str(tmp_path / "table"))

    def job(log_df):
        return counts.track_rolling_counts(log_df, table, days_back=1, min_count=2)

    harness = StreamingJobHarness(spark, tmp_path, "device_log", job)
    harness.deliver([install("a", day=20170601), install("a", day=20190101)])
    harness.deliver([install("a", day=20170531), *[install("a", day=20170532)] * 2])
    assert_rows_equal(table.read(), [(20170601, "a", 2)])


def test_recent_history_orders_late_installs_by_event_time(spark, tmp_path):
    table = histories.recent_histories_table(spark, str(tmp_path / "table"))

    def job(log_df):
        return histories.track_recent_histories(log_df, table, length=3)

    harness = StreamingJobHarness(spark, tmp_path, "device_log", job)
    harness.deliver(
        [install("b", "2"), install("e", "5"), install("c", "3"), install("x", "1")]
    )
    harness.deliver_with_crashes([install("d", "5"), install("a", "0")], table)
    assert_rows_equal(
        table.read().select("installs", "recent.item"), [(6, ["c", "d", "e"])]
    )


def test_only_newer_description_replaces_keywords(spark, tmp_path):
    table = keywords.keywords_table(spark, str(tmp_path / "table"))

    def job(descriptions_df):
        return keywords.track_keywords(descriptions_df, table)

    harness = StreamingJobHarness(spark, tmp_path, "app_descriptions", job)
    harness.deliver([(5, "a", "map_NN"), (6, "b", "road_NN")])
    harness.deliver_with_crashes(
        [(4, "a", "stale_NN"), (7, "b", None), (8, None, "x_NN")], table
    )
    assert_rows_equal(table.read(), [("a", 5, ["map"]), ("b", 7, [])])


def test_new_vectors_update_only_affected_neighbor_lists(spark, tmp_path, monkeypatch):
    table = neighbors.neighbors_table(spark, str(tmp_path / "table"))
    ranked_items = []

    def rank_neighbors_spy(pairs_df, count):
        ranked_items.append({row.item for row in pairs_df.collect()})
        return rank_neighbors(pairs_df, count)

    monkeypatch.setattr(neighbors, "rank_neighbors", rank_neighbors_spy)

    def job(vectors_df):
        return neighbors.track_neighbors(vectors_df, table, size=2, count=1)

    harness = StreamingJobHarness(spark, tmp_path, "package_vectors", job)
    vectors = {
        "east": [1, 0],
        "near": [4, 1],
        "west": [-1, 0],
        "far": [-4, 1],
        "copy": [4, 1],
    }
    first_row, *middle_rows, last_row = vectors.items()
    harness.deliver([first_row, ("zero", [0, 0])])
    harness.deliver(middle_rows)
    harness.deliver_with_crashes([last_row, ("west", [1, 0])], table)

    assert_rows_equal(
        neighbors.explode_neighbor_lists(table.read()),
        brute_force.nearest(vectors, vectors, 1),
    )
    latest_changes_dir = max((tmp_path / "table").glob("*_changes_*"))
    assert_rows_equal(
        spark.read.parquet(str(latest_changes_dir)).select("item"),
        zip(["copy", "east", "near"]),
    )
    assert ranked_items[-1] == {"copy", "east", "near"}


@pytest.mark.parametrize(
    "source, open_table, job, row",
    [
        (*TRACKED["histories"], lambda key: (f"device {key}", "a", 1, "", 20170601)),
        (*TRACKED["keywords"], lambda key: (key, f"package {key}", "word_NN")),
    ],
    ids=["histories", "keywords"],
)
def test_single_key_batch_reads_one_bucket(
    spark, tmp_path, source, open_table, job, row
):
    table = open_table(spark, str(tmp_path / "table"))
    scanned_files = set()
    harness = StreamingJobHarness(spark, tmp_path, source, lambda df: job(df, table))
    read_buckets = table._stored
    harness.deliver([row(key) for key in range(200)])

    def read_buckets_spy(buckets):
        stored_df = read_buckets(buckets)
        scanned_files.update(stored_df.inputFiles())
        return stored_df

    table._stored = read_buckets_spy
    harness.deliver([row(7)])
    assert len(scanned_files) == 1 and len(table.read().inputFiles()) >= 16


def test_replayed_batch_is_appended_exactly_once(spark, tmp_path):
    items_df = create_df(
        spark, [("7", "app", "70")], "appid string, segment string, item string"
    )
    output_path = str(tmp_path / "table")
    attributes = {"appid": "7", "status": "1", "type": "1"}
    # The device ID is synthetic.
    row = (
        "user",
        "9:00",
        "install_status",
        "com.example.store",
        "1" * 15,
        attributes,
        20170601,
    )

    def job(log_df):
        return installs.append_installs(log_df, items_df, output_path)

    harness = StreamingJobHarness(spark, tmp_path, "store_log", job)
    harness.deliver([row])
    harness.deliver([row])
    for commit_file in (tmp_path / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    harness.deliver([row])
    harness.resume()
    expected_event = ("app", "user", "70", "9:00", 20170601)
    assert_rows_equal(installs.read_installs(spark, output_path), [expected_event] * 3)
