import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from simrec.errors import EmptyVocabularyError, VocabularyTooLargeError
from simrec.operators import skipgram
from simrec.operators.kernels.gradient import UNDAMPED_GRADIENTS, add_gradients
from simrec.operators.neighbors import find_nearest_neighbors
from simrec.operators.skipgram import TrainingSettings, plan_schedule, train_on_events
from simrec.queries.histories_sql import DEVICE_HISTORIES, ITEM_VOCABULARY
from simrec.queries.text_sql import WORD_VOCABULARY
from tests import brute_force
from tests.support import create_df, collect_sorted_rows

SCHEMA = "user_id string, event_time int, item string"
SMALL_MODEL_SETTINGS = TrainingSettings(vector_size=24)


def generate_clustered_events(hot_item_ratio: float = 0.0) -> list[tuple]:
    """Generate each user's events from one of ten groups of 12 items named ``<group>-<item>``."""
    rng = random.Random(4)

    def sample_item(user: int) -> str:
        return (
            "hit"
            if rng.random() < hot_item_ratio
            else f"{user % 10}-{rng.randrange(12)}"
        )

    return [
        (str(user), event_time, sample_item(user))
        for user in range(4000)
        for event_time in range(8)
    ]


def compute_same_group_neighbor_ratio(model) -> float:
    vectors = {row.item: row.vector for row in model.collect() if row.item != "hit"}
    neighbors = brute_force.nearest(vectors, vectors, 5)
    return np.mean([item[0] == neighbor[0] for item, _, neighbor, _ in neighbors])


@pytest.mark.parametrize("best_seller_share", [0.0, 0.4])
def test_cooccurring_items_have_similar_embeddings(spark, best_seller_share):
    model = train_on_events(
        create_df(spark, generate_clustered_events(best_seller_share), SCHEMA),
        SMALL_MODEL_SETTINGS,
    )
    assert compute_same_group_neighbor_ratio(model) > 0.98
    assert np.abs([row.vector for row in model.collect()]).max() < 5


def test_training_converges_with_small_shards_over_multiple_waves_and_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(skipgram, "TASK_WEIGHT_BYTES", 2500 * 8 * 24)
    settings = replace(SMALL_MODEL_SETTINGS, passes=2, partitions=3, max_waves=2)
    assert plan_schedule(32_000, 120, settings)[:2] == (2, 7)
    model = train_on_events(
        create_df(spark, generate_clustered_events(), SCHEMA), settings
    )
    assert compute_same_group_neighbor_ratio(model) > 0.98


@pytest.mark.parametrize("count", [1, 3, 100])
def test_gradients_for_same_row_are_weighted_equally(count):
    matrix = np.zeros((3, count + 1), "f4")
    gradients = np.eye(count + 1, dtype="f4")
    add_gradients(matrix, np.array([2] * count + [0]), gradients)
    damping_factor = min(1, UNDAMPED_GRADIENTS / count)
    np.testing.assert_allclose(
        matrix, [gradients[-1], [0] * (count + 1), [damping_factor] * count + [0]]
    )


def test_training_is_deterministic_for_given_seed(spark, configure, monkeypatch):
    events_df = create_df(spark, generate_clustered_events(), SCHEMA)
    baseline = collect_sorted_rows(train_on_events(events_df, SMALL_MODEL_SETTINGS))
    assert (
        collect_sorted_rows(
            train_on_events(events_df, replace(SMALL_MODEL_SETTINGS, seed=2))
        )
        != baseline
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_rows(
            train_on_events(events_df.repartition(3), SMALL_MODEL_SETTINGS)
        )
        == baseline
    )


def test_context_window_does_not_span_users(spark):
    def train_vector_for_item_a(other_items: str) -> list[float]:
        events = [
            (f"{user}{item}", 0, item)
            for user in range(50)
            for item in "a" + other_items
        ]
        model = train_on_events(create_df(spark, events, SCHEMA), SMALL_MODEL_SETTINGS)
        return model.filter("item = 'a'").first().vector

    assert any(train_vector_for_item_a("b")) and train_vector_for_item_a(
        "b"
    ) == train_vector_for_item_a("cd")


def test_training_rejects_empty_or_oversized_vocabulary(spark):
    events_df = create_df(
        spark,
        [("user", event_time, "ab"[event_time % 2]) for event_time in range(10)],
        SCHEMA,
    )
    with pytest.raises(EmptyVocabularyError):
        train_on_events(events_df, TrainingSettings(min_count=6))
    with pytest.raises(VocabularyTooLargeError):
        train_on_events(events_df, TrainingSettings(vector_size=2**27))


def test_training_raises_on_divergence(spark):
    events_df = create_df(spark, generate_clustered_events(), SCHEMA)
    with pytest.raises(Exception, match="lower learning_rate"):
        train_on_events(events_df, replace(SMALL_MODEL_SETTINGS, learning_rate=1e9))


@pytest.mark.parametrize(
    "setting",
    [
        {"window": 0},
        {"vector_size": 0},
        {"learning_rate": float("nan")},
        {"min_count": -1},
    ],
)
def test_training_settings_reject_invalid_values(setting):
    with pytest.raises(ValueError):
        TrainingSettings(**setting)


@pytest.mark.parametrize("tokens", [0, 1, 10**5, 10**8, 10**12])
@pytest.mark.parametrize("items", [1000, 2_600_000])
def test_task_size_is_bounded_for_any_corpus_and_vocabulary_size(tokens, items):
    settings = TrainingSettings()
    waves, shards, merge_tasks = plan_schedule(tokens, items, settings)
    assert 1 <= waves <= settings.max_waves
    assert shards >= (settings.partitions if tokens > 1 else 1)

    max_rows_per_task = skipgram.TASK_WEIGHT_BYTES / (8 * settings.vector_size)
    tokens_per_shard = tokens / (waves * shards)
    assert tokens_per_shard <= max_rows_per_task
    assert (
        items + shards * min(tokens_per_shard, items)
    ) / merge_tasks <= max_rows_per_task


def test_sentences_are_distributed_evenly_across_shards(spark):
    sentences_df = spark.range(24_000).selectExpr(
        "id AS owner", "0 AS chunk", "array(1, 2) AS items"
    )
    sharded_df = skipgram._shuffle_into_shards(sentences_df, waves=3, shards=8, seed=1)
    shard_sizes = [
        row["count"] for row in sharded_df.groupBy("wave", "shard").count().collect()
    ]
    assert (
        sum(shard_sizes) == 24_000
        and len(shard_sizes) == 24
        and max(shard_sizes) < 1150
    )
