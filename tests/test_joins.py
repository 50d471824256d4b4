from collections import Counter

import pytest
from pyspark.sql import functions as F

from simrec.operators import joins
from simrec.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup, join_skewed
from simrec.operators.link_weights import EdgeWeightMix, with_weight_inputs
from simrec.operators.quality import summarize_uncatalogued_traffic
from simrec.operators.vocabulary import drop_rare_item_events
from simrec.operators.word_graph import build_noun_documents, build_word_nodes
from tests.support import assert_rows_equal, get_executed_plan, create_df


@pytest.fixture
def largest_shares(configure, monkeypatch):
    """Record the largest partition's row fraction per skewed join, with broadcasts and AQE off."""
    configure({BROADCAST_LIMIT_SETTING: "0", "spark.sql.adaptive.enabled": "false"})
    max_fractions = []

    def join_skewed_spy(*args):
        joined_df = join_skewed(*args)
        partition_sizes = Counter(
            joined_df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
        )
        max_fractions.append(max(partition_sizes.values()) / partition_sizes.total())
        return joined_df

    monkeypatch.setattr(joins, "join_skewed", join_skewed_spy)
    return max_fractions


def generate_skewed_events(spark):
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, -1, id % 999)) AS item", "xxhash64(id) AS payload"
    )


def test_small_lookup_is_broadcast(spark):
    plan = get_executed_plan(drop_rare_item_events(generate_skewed_events(spark), 20))
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    key_expr = "int(if(id % 3 = 0, nullif(id % 9, 6), id % 50)) AS k"
    skewed_df = spark.range(3000).selectExpr(key_expr, "id")
    lookup_df = create_df(
        spark, [(0, "a"), (0, "b"), (7, "c"), (None, "d")], "k long, v string"
    )
    assert_rows_equal(
        join_skewed(skewed_df, lookup_df, ["k"], how),
        skewed_df.join(lookup_df, "k", how).collect(),
    )


def test_hot_key_is_salted_above_broadcast_limit(spark, largest_shares):
    assert drop_rare_item_events(generate_skewed_events(spark), 20).count() == 90_000
    assert max(largest_shares) < 0.22


def test_uncatalogued_traffic_join_avoids_partition_skew(spark, largest_shares):
    log_df = generate_skewed_events(spark).selectExpr(
        "item AS pak_id", "'' AS imei", "1L AS stat_date"
    )
    log_df = log_df.repartition(32)
    summary_df = summarize_uncatalogued_traffic(
        log_df, create_df(spark, [("1", 1)], "pak_id string, stat_date long"), 1
    )
    assert summary_df.agg(F.max("events")).first()[0] == 30_000
    assert max(largest_shares) < 0.22


def test_word_in_every_document_does_not_skew_joins(spark, largest_shares):
    text_expr = "printf('app_NN a%d_NN b%d_NN', id, id) AS pos_text"
    documents = build_noun_documents(
        spark.range(6000).selectExpr("id AS doc_id", text_expr)
    )
    vectors_df = create_df(spark, [("app", [1.0])], "item string, vector array<float>")
    with_weight_inputs(
        build_word_nodes(documents),
        documents,
        EdgeWeightMix(idf=1, similarity=1),
        vectors_df,
    )
    assert len(largest_shares) == 2 and max(largest_shares) < 0.22


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('x', 5000)",
        "array_repeat(1.5F, 5000)",
        "array_repeat('x', 5000)",
        "named_struct('text', repeat('x', 5000))",
        "map('key', repeat('x', 5000))",
    ],
)
def test_broadcast_limit_accounts_for_row_width(spark, configure, wide):
    configure({BROADCAST_LIMIT_SETTING: "10000"})
    lookup_df = spark.range(3).withColumn("wide", F.expr(wide))
    assert "Broadcast" not in get_executed_plan(
        join_lookup(spark.range(10), lookup_df, ["id"])
    )
