import random

import pytest

from simrec.plans.serving import refresh_serving_table, open_serving_table
from simrec.sinks.keyed_table import KeyedTable
from tests.support import assert_rows_equal, create_df

SCHEMA = "key string, value int"


def test_upserts_and_deletes_match_dict_semantics_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], buckets=2, snapshot_every=2
    )
    rng, expected = random.Random(6), {}
    for version in range(6):
        previous_state = dict(expected)
        *upserted_keys, deleted_key = rng.sample("abcde", 3)
        updates = {key: rng.choice([None, version]) for key in upserted_keys}
        deletes_df = create_df(spark, [(deleted_key,)], SCHEMA)
        table.upsert(create_df(spark, updates.items(), SCHEMA), version, deletes_df)
        expected |= updates
        expected.pop(deleted_key, None)
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=version), previous_state.items())

    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2 * 2
    assert_rows_equal(
        table.look_up(create_df(spark, zip([*upserted_keys, deleted_key]), SCHEMA)),
        updates.items(),
    )


def test_single_key_lookup_and_upsert_touch_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=1)
    table.upsert(create_df(spark, [(str(i), 0) for i in range(200)], SCHEMA), 0)
    original_files = set(table.read().inputFiles())
    update_df = create_df(spark, [("7", 1)], SCHEMA)
    assert len(original_files) == 16 and len(table.look_up(update_df).inputFiles()) == 1

    reopened_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], buckets=3, snapshot_every=1
    )
    reopened_table.upsert(update_df, 1)
    assert len(original_files & set(table.read().inputFiles())) == 15
    assert_rows_equal(table.read(), [(str(i), int(i == 7)) for i in range(200)])


def test_upsert_applies_only_first_commit_per_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_df(spark, [("interrupted", 0)], SCHEMA), 0)
    next(tmp_path.glob("_commits/0*")).unlink()
    assert_rows_equal(table.read(), [])

    table.upsert(create_df(spark, [("a", 1)], SCHEMA), 0)
    table.upsert(create_df(spark, [("a", 2)], SCHEMA), 0)
    assert_rows_equal(table.read(), [("a", 1)])

    (tmp_path / "notes.txt").touch()
    table.upsert(create_df(spark, [], SCHEMA), 1)
    with pytest.raises(ValueError, match="starts afresh"):
        table.upsert(create_df(spark, [("a", 3)], SCHEMA), 0)


def test_serving_table_refresh_is_incremental_and_idempotent(spark, tmp_path):
    def create_lists_df(**neighbors_by_item: str):
        rows = [("app", *entry) for entry in neighbors_by_item.items()]
        return create_df(spark, rows, "segment string, items string, simitems string")

    table = open_serving_table(spark, str(tmp_path))
    latest_df = create_lists_df(a="", b="y,x", d="")
    refresh_serving_table(table, create_lists_df(a="", b="x,y", c="z"))
    actions_df = refresh_serving_table(table, latest_df).select("items", "action")
    assert_rows_equal(
        actions_df, [("a", "keep"), ("b", "update"), ("c", "delete"), ("d", "insert")]
    )
    assert_rows_equal(table.read(), latest_df.collect())
    version_dirs = sorted(tmp_path.glob("0*"))
    assert spark.read.parquet(str(version_dirs[-1])).count() == 3

    assert_rows_equal(
        refresh_serving_table(table, latest_df).select("action"), [("keep",)] * 3
    )
    assert sorted(tmp_path.glob("0*")) == version_dirs
