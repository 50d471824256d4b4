from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from simrec.operators import skipgram, tiled_training
from simrec.operators.corpus import build_history_corpus
from simrec.operators.kernels.gradient import add_gradients
from simrec.operators.kernels.pairs import BucketGrid, apply_gradient_step
from simrec.operators.skipgram import (
    TrainingSettings,
    plan_tiles,
    train,
    train_on_events,
)
from simrec.operators.vocabulary import build_vocabulary, count_items
from tests.support import create_df, collect_sorted_rows
from tests.test_skipgram import (
    SCHEMA,
    SMALL_MODEL_SETTINGS,
    generate_clustered_events,
    compute_same_group_neighbor_ratio,
)


@pytest.fixture(autouse=True)
def every_model_is_large(monkeypatch):
    monkeypatch.setattr(skipgram, "SHARDED_MODEL_BYTES", 0)
    monkeypatch.setattr(skipgram, "LOT_TOKENS", 4000)
    monkeypatch.setattr(tiled_training, "PAGE_ROWS", 16)


@pytest.mark.parametrize("length", [2, 3, 500])
def test_each_context_pair_is_assigned_to_its_tile_exactly_once(length):
    tokens = np.random.default_rng(1).integers(20, size=length)
    sentence_ids = np.arange(length) // 9
    grid = BucketGrid(buckets=3, rows=7, window=4)
    pair_counts = Counter()
    for tile, count, packed in grid.pack(tokens, sentence_ids):
        centers, contexts, pair_weights = grid.unpack(count, packed)
        pair_counts.update(
            zip(3 * centers + tile // 3, 3 * contexts + tile % 3, pair_weights)
        )
    assert pair_counts == Counter(
        (tokens[i], tokens[j], (5 - abs(i - j)) / 4)
        for i in range(length)
        for j in range(length)
        if 0 < abs(i - j) <= 4 and sentence_ids[i] == sentence_ids[j]
    )


@pytest.mark.parametrize("items", [1, 30, 100_000])
def test_gradient_step_applies_all_gradients(items):
    rng = np.random.default_rng(2)
    matrix = rng.random((items, 3), "f4")
    gradients = rng.random((100, 3), "f4")
    indices = rng.integers(items, size=100)
    expected = matrix.copy()
    add_gradients(expected, indices, gradients)
    apply_gradient_step(
        matrix, indices, matrix[indices], gradients, np.empty(items, np.int32)
    )
    np.testing.assert_allclose(matrix, expected, rtol=1e-5)


@pytest.mark.parametrize("items", [50_000, 300_000, 1_800_000, 2_600_000])
@pytest.mark.parametrize("tokens_per_item", [75, 10**3, 10**6])
def test_plan_tiles_bounds_weight_shuffle_volume_and_tile_size(items, tokens_per_item):
    settings = TrainingSettings()
    num_tokens = items * tokens_per_item
    num_waves, num_shards, num_buckets = plan_tiles(num_tokens, items, settings)
    assert 1 <= num_waves <= settings.max_waves
    assert num_waves * num_shards * num_buckets * items <= num_tokens / 9
    assert items / num_buckets * 8 * settings.vector_size <= skipgram.TASK_WEIGHT_BYTES
    assert (
        num_tokens / (num_waves * num_shards * num_buckets**2) <= skipgram.TILE_TOKENS
    )


@pytest.mark.parametrize("best_seller_share", [0.0, 0.4])
def test_cooccurring_items_have_similar_embeddings(spark, best_seller_share):
    model_df = train_on_events(
        create_df(spark, generate_clustered_events(best_seller_share), SCHEMA),
        SMALL_MODEL_SETTINGS,
    )
    assert compute_same_group_neighbor_ratio(model_df) > 0.98
    assert np.abs([row.vector for row in model_df.collect()]).max() < 5


def test_multi_wave_sharded_training_is_deterministic_across_configs(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(skipgram, "TILE_TOKENS", 500)
    events_df = create_df(spark, generate_clustered_events(), SCHEMA)
    settings = replace(SMALL_MODEL_SETTINGS, max_waves=2)
    assert plan_tiles(32_000, 120, settings) == (2, 2, 4)
    baseline_df = train_on_events(events_df, settings)
    assert compute_same_group_neighbor_ratio(baseline_df) > 0.98
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    configure({"spark.sql.shuffle.partitions": "5"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert collect_sorted_rows(
        train_on_events(events_df.repartition(3), settings)
    ) == collect_sorted_rows(baseline_df)


@pytest.mark.parametrize("group", ["0", "none"])
def test_warm_start_updates_only_items_with_new_events(spark, group):
    events_df = create_df(spark, generate_clustered_events(), SCHEMA)
    initial_df = train_on_events(events_df, SMALL_MODEL_SETTINGS)
    recent_events_df = events_df.filter(f"item LIKE '{group}-%'")
    counts_df = (
        initial_df.select("item")
        .join(count_items(recent_events_df), "item", "left")
        .fillna(0)
    )
    updated_df = train(
        build_history_corpus(recent_events_df, build_vocabulary(counts_df, 0)),
        SMALL_MODEL_SETTINGS,
        start_from=initial_df,
    )
    old_vectors, new_vectors = (
        dict(df.select("item", "vector").collect()) for df in (initial_df, updated_df)
    )
    assert {item for item in old_vectors if old_vectors[item] != new_vectors[item]} == {
        item for item in old_vectors if item[0] == group
    }


def test_weights_are_replicated_to_tiles_in_half_precision(spark):
    weights = np.random.default_rng(3).normal(size=(2, 5)).astype("f4")
    rows = [(0, 9, 1, None), (1, 7, 2, weights.ravel().tolist())]
    model_df = create_df(
        spark, rows, "idx long, cnt long, seed long, weights array<float>"
    )
    trainer = tiled_training.TiledTrainer(
        BucketGrid(buckets=3, rows=1, window=2), 1, 1, 5, 1, 1.0
    )
    replicated_df = trainer._weights(model_df).select("idx", "role", "weights")
    expected = [(0, role, b"") for role in (0, 1)]
    expected += [(1, role, weights[role].astype("f2").tobytes()) for role in (0, 1)]
    assert collect_sorted_rows(replicated_df) == sorted(3 * expected)


def test_training_raises_on_divergence(spark):
    events_df = create_df(spark, generate_clustered_events(), SCHEMA)
    with pytest.raises(Exception, match="lower learning_rate"):
        train_on_events(events_df, replace(SMALL_MODEL_SETTINGS, learning_rate=1e9))
