"""Skip-gram training in which both the corpus and the model stay distributed.

Sentences are hashed into shards of bounded size, which are trained in *waves* (synchronous rounds):

1. a join gives each shard of the wave the weights of only the items it contains;
2. each shard runs SGD on its local copy and emits the weight deltas;
3. a shuffle by item merges the deltas into the next version of the model table.

This suits a small model. With a larger one, shards would receive weights for almost every token,
so its waves are trained in tiles instead; see ``tiled_training``.

Every wave is staged to shared storage, and a shard's result depends only on its rows and the seed,
so losing an executor reruns a few tasks without changing the result.

A model is a DataFrame of (item, cnt, idx, vector, context_vector). The context vectors are needed
only to resume training.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.operators.corpus import Corpus, build_history_corpus, build_text_corpus
from simrec.operators.histories import MAX_SENTENCE_LENGTH
from simrec.operators.kernels.arrays import to_list_array
from simrec.operators.kernels.gradient import (
    NOISE_POWER,
    descend,
    progress,
    read_weights,
)
from simrec.operators.kernels.pairs import BucketGrid
from simrec.operators.tiled_training import LOT_TOKENS, TiledTrainer
from simrec.operators.vocabulary import (
    BYTES_PER_COMPONENT,
    MIN_COUNT,
    build_vocabulary,
    check_trainable,
    count_items,
)
from simrec.runtime import stage

logger = logging.getLogger(__name__)

# Maximum size of the weights sent to one task, for both training and merging.
TASK_WEIGHT_BYTES = 256 << 20
_SUBTRACTED_ROWS = 8192

# Models larger than this are trained in tiles.
SHARDED_MODEL_BYTES = 32 << 20

# Each bucket costs one copy of the model. Use up to this many to keep tiles small, and more only
# to stay within TASK_WEIGHT_BYTES.
CHEAP_BUCKETS = 6
MIN_BUCKETS = 4
SMALL_TILE_BYTES = 64 << 20

# A tile trains on the pairs of about this many tokens before its deltas are merged.
TILE_TOKENS = 1 << 22


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and parallelism settings for skip-gram training.

    ``partitions`` shards are trained in parallel, provided each gets ``min_shard_tokens``; a
    smaller shard takes too few steps to learn. If a pass would exceed ``max_waves`` waves, each
    wave gets more shards instead. Cluster size has no effect on the vectors.
    """

    vector_size: int = 100
    window: int = 5
    learning_rate: float = 0.025
    min_count: int = MIN_COUNT
    passes: int = 1
    sentence_length: int = MAX_SENTENCE_LENGTH
    partitions: int = 8
    min_shard_tokens: int = 5000
    max_waves: int = 32
    seed: int = 1

    def __post_init__(self):
        require_positive(
            vector_size=self.vector_size,
            window=self.window,
            learning_rate=self.learning_rate,
            passes=self.passes,
            sentence_length=self.sentence_length,
            partitions=self.partitions,
            min_shard_tokens=self.min_shard_tokens,
            max_waves=self.max_waves,
        )
        if self.min_count < 0 or self.seed < 0:
            raise ValueError("min_count and seed must not be negative")


class TrainingSchedule(NamedTuple):
    """The number of waves per pass, shards per wave, and tasks that merge a wave's deltas."""

    waves: int
    shards: int
    merge_tasks: int


def train_on_events(events: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Train a model on each user's events (user_id, item, event_time) in chronological order."""
    events = events.dropna(subset=["user_id", "item", "event_time"])
    vocabulary = build_vocabulary(count_items(events), settings.min_count)
    return train(
        build_history_corpus(events, vocabulary, settings.sentence_length), settings
    )


def train_on_texts(tokens: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Train a model on text tokens (owner, pos, item)."""
    vocabulary = build_vocabulary(count_items(tokens), settings.min_count)
    return train(
        build_text_corpus(tokens, vocabulary, settings.sentence_length), settings
    )


def train(
    corpus: Corpus, settings: TrainingSettings, start_from: DataFrame | None = None
) -> DataFrame:
    """Train a vector for every vocabulary item; raise if the vocabulary is empty or too large.

    Items present in the model ``start_from`` are warm-started from its weights. Extra vocabulary
    columns are passed through, which avoids a later join with the weights.
    """
    count_aggs = [F.count("*"), F.count_if(F.col("cnt") > 0), F.sum("cnt")]
    # Sum as decimals so that the total does not depend on row order.
    noise_agg = F.sum(F.pow("cnt", NOISE_POWER).cast("decimal(28, 6)"))
    items, used_items, num_tokens, noise_total = corpus.vocabulary.agg(
        *count_aggs, noise_agg
    ).first()
    check_trainable(items, settings.vector_size)

    model = _initialize_model(corpus.vocabulary, settings, start_from)
    if items * settings.vector_size * BYTES_PER_COMPONENT <= SHARDED_MODEL_BYTES:
        model = _train_in_shards(corpus.sentences, model, num_tokens, items, settings)
    else:
        model = _train_in_tiles(
            corpus.sentences,
            model,
            num_tokens,
            used_items,
            float(noise_total),
            settings,
        )

    size = settings.vector_size
    vector = F.slice("weights", 1, size).alias("vector")
    context_vector = F.slice("weights", size + 1, size).alias("context_vector")
    return model.select(*corpus.vocabulary.columns, vector, context_vector)


def plan_schedule(
    num_tokens: int, items: int, settings: TrainingSettings
) -> TrainingSchedule:
    """Split a pass into tasks that stay within ``TASK_WEIGHT_BYTES`` for any vocabulary size.

    Each token needs at most one row of weights, so a shard's token count is capped at the per-task
    row limit. Larger inputs get more shards; no tokens are dropped to fit.
    """
    rows_per_task = max(
        1, TASK_WEIGHT_BYTES // (BYTES_PER_COMPONENT * settings.vector_size)
    )
    required_shards = max(1, math.ceil(num_tokens / rows_per_task))
    waves = min(settings.max_waves, math.ceil(required_shards / settings.partitions))
    parallelism = min(settings.partitions, num_tokens // settings.min_shard_tokens)
    shards = max(parallelism, math.ceil(required_shards / waves))
    delta_rows = min(num_tokens / waves, items * shards)
    return TrainingSchedule(
        waves, shards, max(parallelism, math.ceil((items + delta_rows) / rows_per_task))
    )


def plan_tiles(
    num_tokens: int, items: int, settings: TrainingSettings
) -> tuple[int, int, int]:
    """Return the number of waves per pass, shards per wave, and buckets for the ``items`` in use.

    A shard is trained by one task per ordered pair of buckets, and each task holds one bucket's
    worth of weights. The model size limit therefore implies at most eight buckets.
    """
    model_bytes = items * settings.vector_size * BYTES_PER_COMPONENT
    preferred_buckets = min(CHEAP_BUCKETS, math.ceil(model_bytes / SMALL_TILE_BYTES))
    buckets = max(
        MIN_BUCKETS, preferred_buckets, math.ceil(model_bytes / TASK_WEIGHT_BYTES)
    )
    required_shards = max(1, math.ceil(num_tokens / (buckets**2 * TILE_TOKENS)))
    parallelism = math.ceil(settings.partitions / buckets**2)
    waves = min(settings.max_waves, math.ceil(required_shards / parallelism))
    return waves, max(parallelism, math.ceil(required_shards / waves)), buckets


def _train_in_shards(
    sentences: DataFrame,
    model: DataFrame,
    num_tokens: int,
    items: int,
    settings: TrainingSettings,
) -> DataFrame:
    waves, shards, merge_tasks = plan_schedule(num_tokens, items, settings)
    logger.info(
        "training %d items on %d tokens in %d x %d shards",
        items,
        num_tokens,
        waves,
        shards,
    )
    for wave_index, wave, lr_range in _iter_training_waves(
        sentences, waves, shards, settings
    ):
        deltas = _train_shards(wave, model, shards, settings, wave_index, lr_range)
        model = stage(_merge(model, deltas, merge_tasks, settings.vector_size))
    return model


def _train_in_tiles(
    sentences: DataFrame,
    model: DataFrame,
    num_tokens: int,
    items: int,
    noise_total: float,
    settings: TrainingSettings,
) -> DataFrame:
    """Train in tiles. Indices follow descending frequency, so the ``items`` in use come first."""
    waves, shards, buckets = plan_tiles(num_tokens, items, settings)
    tiles = shards * buckets**2
    logger.info(
        "training %d items on %d tokens in %d x %d tiles",
        items,
        num_tokens,
        waves,
        tiles,
    )
    grid = BucketGrid(buckets, math.ceil(items / buckets), settings.window)
    num_minibatches = shards * max(
        1, math.ceil(num_tokens / (waves * shards * LOT_TOKENS))
    )
    size, seed = settings.vector_size, settings.seed
    trainer = TiledTrainer(
        grid, shards, num_minibatches, size, seed, num_tokens / (noise_total or 1)
    )
    for wave_index, wave, lr_range in _iter_training_waves(
        sentences, waves, num_minibatches, settings
    ):
        batched_wave = wave.withColumnRenamed("shard", "lot")
        model = stage(trainer.train_wave(batched_wave, model, wave_index, lr_range))
    return model


def _iter_training_waves(
    sentences: DataFrame, waves: int, shards: int, settings: TrainingSettings
) -> Iterator[tuple[int, DataFrame, tuple[float, float]]]:
    """Yield the index, sentences and (start, end) learning rates for each wave of each pass."""
    sharded = _shuffle_into_shards(sentences, waves, shards, settings.seed)
    lr_schedule = np.linspace(settings.learning_rate, 0, settings.passes * waves + 1)
    for wave_index in range(settings.passes * waves):
        wave = sharded.filter(F.col("wave") == wave_index % waves).drop("wave")
        yield wave_index, wave, (lr_schedule[wave_index], lr_schedule[wave_index + 1])


def _shuffle_into_shards(
    sentences: DataFrame, waves: int, shards: int, seed: int
) -> DataFrame:
    """Shuffle sentences by hash and stage them as (draw, items, shard, wave), partitioned by wave."""
    global_shard = F.pmod("draw", F.lit(waves * shards))
    sharded = (
        sentences.filter(F.size("items") > 1)
        .select(F.xxhash64("owner", "chunk", F.lit(seed)).alias("draw"), "items")
        .withColumns(
            {
                "shard": (global_shard % shards).cast("int"),
                "wave": (global_shard / shards).cast("int"),
            }
        )
    )
    return stage(sharded, "wave")


def _initialize_model(
    vocabulary: DataFrame, settings: TrainingSettings, start_from: DataFrame | None
) -> DataFrame:
    """Add ``seed`` and ``weights`` (both vectors, or null if untrained) to the vocabulary."""
    seeded = vocabulary.withColumn("seed", F.xxhash64("item", F.lit(settings.seed)))
    if start_from is None:
        return seeded.withColumn("weights", F.lit(None).cast("array<float>"))
    pretrained = start_from.select(
        "item", F.concat("vector", "context_vector").alias("weights")
    )
    if not pretrained.filter(F.size("weights") != 2 * settings.vector_size).isEmpty():
        raise ValueError(
            f"the model to continue has no vectors of size {settings.vector_size}"
        )
    return seeded.join(pretrained, "item", "left")


def _train_shards(
    wave: DataFrame,
    model: DataFrame,
    shards: int,
    settings: TrainingSettings,
    wave_index: int,
    lr_range: tuple[float, float],
) -> DataFrame:
    """Train each shard and return its item counts and weight deltas as (idx, shard, seen, move)."""
    size = settings.vector_size
    window = settings.window
    seed = settings.seed

    def train_shard(sentences: pa.Table, items: pa.Table) -> pa.Table:
        sentences = sentences.sort_by("draw")["items"]
        items = items.sort_by("idx")
        tokens = (
            items["idx"].to_numpy().searchsorted(pc.list_flatten(sentences).to_numpy())
        )
        sentence_ids = np.repeat(
            np.arange(len(sentences)), pc.list_value_length(sentences)
        )
        counts = np.bincount(tokens)
        # Across all shards, an item's negative sampling weights sum to cnt ** NOISE_POWER.
        noise_weights = counts * items["cnt"].to_numpy() ** (NOISE_POWER - 1)
        weights = read_weights(items, size)
        rng = np.random.default_rng([seed, wave_index, items["shard"][0].as_py()])
        descend(weights, tokens, sentence_ids, noise_weights, window, lr_range, rng)
        if not np.isfinite(weights).all():
            raise FloatingPointError("training has diverged; lower learning_rate")
        for offset in range(0, len(items), _SUBTRACTED_ROWS):
            rows = slice(offset, offset + _SUBTRACTED_ROWS)
            weights[rows] -= read_weights(items[rows], size)
        columns = [items["idx"], items["shard"], counts, to_list_array(weights)]
        return pa.table(columns, names=["idx", "shard", "seen", "move"])

    # The alias makes ``shard`` a new column, avoiding an ambiguous reference in the cogroup.
    shard_items = wave.select(
        F.col("shard").alias("shard"), F.explode("items").alias("idx")
    ).distinct()
    weights = shard_items.join(model.drop("item"), "idx")
    cogrouped = _group_one_per_partition(wave, "shard", shards).cogroup(
        _group_one_per_partition(weights, "shard", shards)
    )
    return cogrouped.applyInArrow(
        train_shard, "idx int, shard int, seen long, move array<float>"
    )


def _merge(
    model: DataFrame, deltas: DataFrame, num_partitions: int, size: int
) -> DataFrame:
    """Apply the shards' weight deltas to the model. Even a hot item has only one delta per shard.

    A rare item's deltas are independent small steps and must be summed. A frequent item's deltas
    all end near the same point and must be averaged. Scaling their sum by the ratio of the
    expected progress of all occurrences to the summed per-shard progress interpolates between the
    two cases.
    """

    def merge_partition(items: pa.Table, deltas: pa.Table) -> pa.Table:
        items = items.sort_by("idx")
        deltas = deltas.sort_by([("idx", "ascending"), ("shard", "ascending")])
        updated_indices, offsets = np.unique(
            deltas["idx"].to_numpy(), return_index=True
        )
        counts = deltas["seen"].to_numpy()
        flat_deltas = pc.list_flatten(deltas["move"]).to_numpy()
        scale = progress(np.add.reduceat(counts, offsets)) / np.add.reduceat(
            progress(counts), offsets
        )
        weights = read_weights(items, size).reshape(-1, 2 * size)
        delta_sum = np.add.reduceat(flat_deltas.reshape(-1, 2 * size), offsets)
        weights[
            items["idx"].to_numpy().searchsorted(updated_indices)
        ] += delta_sum * scale[:, None].astype("f4")
        metadata = items.drop_columns(["part", "weights"])
        return metadata.append_column("weights", to_list_array(weights))

    def group_by_partition(rows: DataFrame) -> GroupedData:
        keyed = rows.withColumn("part", (F.col("idx") % num_partitions).cast("int"))
        return _group_one_per_partition(keyed, "part", num_partitions)

    schema = model.schema.toNullable()
    return (
        group_by_partition(model)
        .cogroup(group_by_partition(deltas))
        .applyInArrow(merge_partition, schema)
    )


def _group_one_per_partition(
    rows: DataFrame, key: str, num_partitions: int
) -> GroupedData:
    """Group by a 0-based key used as partition id; hashing would give some tasks several groups."""
    return rows.repartitionById(num_partitions, F.col(key)).groupBy(key)
