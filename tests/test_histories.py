import random
from collections import defaultdict
from itertools import batched, pairwise

import pytest
from pyspark.sql import functions as F

from simrec.operators.histories import build_histories
from simrec.operators.joins import BROADCAST_LIMIT_SETTING
from simrec.runtime import checkpoint, task_count
from tests.support import assert_rows_equal, get_executed_plan, create_df

SCHEMA = "user_id string, event_time string, item string"


@pytest.mark.parametrize(
    "page_bits, broadcast_limit", [(0, "1000000"), (3, "0"), (16, "1000000")]
)
def test_histories_are_independent_of_partitioning(
    spark, many_tasks, configure, page_bits, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rng = random.Random(1)
    users = ["", *["hot"] * 20, *map(str, range(30))]
    events = [
        (
            rng.choice(users),
            str(rng.randrange(20)),
            rng.choice(["", "a", "B", "ｚ", "🎲"]),
        )
        for _ in range(500)
    ]
    events += [("copies", "1", "a")] * 70 + [("single", "", "")]
    events_with_nulls = [(None, "1", "a"), ("hot", None, "a"), ("hot", "1", None)]
    items_by_user = defaultdict(list)
    for user, _, item in sorted(events):
        items_by_user[user].append(item)

    def build_expected_rows(transform) -> list[tuple]:
        return [
            (user, *entry)
            for user, items in items_by_user.items()
            for entry in transform(items)
        ]

    histories = build_histories(
        create_df(spark, events + events_with_nulls, SCHEMA), page_bits=page_bits
    )
    assert_rows_equal(histories.whole(), items_by_user.items())
    assert_rows_equal(histories.positions(), build_expected_rows(enumerate))
    assert_rows_equal(histories.transitions(), build_expected_rows(pairwise))
    assert_rows_equal(
        histories.sentences(7),
        build_expected_rows(lambda items: enumerate(batched(items, 7))),
    )


@pytest.mark.parametrize("time", ["string(xxhash64(id))", "'always the same'"])
def test_skewed_user_history_is_split_across_tasks(spark, time):
    events_df = spark.range(0, 40_000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, string(id), 'hot') AS user_id",
        f"{time} AS event_time",
        "'a' AS item",
    )
    runs_df = build_histories(events_df).runs
    total_items, max_run_length = runs_df.agg(
        F.sum(F.size("items")), F.max(F.size("items"))
    ).first()
    assert total_items == 40_000
    assert max_run_length < total_items / 4


def test_events_are_shuffled_once_with_few_boundary_runs(spark, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return checkpoint(df)

    monkeypatch.setattr("simrec.operators.histories.checkpoint", checkpoint_spy)
    events_df = spark.range(9000).selectExpr(
        "id % 3000 AS user_id", "id AS event_time", "id AS item"
    )
    runs_df = build_histories(events_df).runs
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert runs_df.filter("at_edge").count() <= 2 * task_count(spark)
