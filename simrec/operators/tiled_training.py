"""One wave of skip-gram training for a model that is too large to replicate to every shard.

With a large vocabulary, a shard of sentences needs a row of weights for almost every token. This
module partitions the weights and shuffles the tokens to them instead. Items are assigned to a few
buckets, and a *tile* holds the vectors of one bucket and the context vectors of another. All
(center, context) pairs of those two buckets stream through its task, so a wave shuffles each
weight once per bucket, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.operators.kernels.arrays import to_half_precision, to_list_array
from simrec.operators.kernels.gradient import (
    NOISE_POWER,
    progress,
    read_weights,
    initialize_weights,
)
from simrec.operators.kernels.pairs import BucketGrid, run_sgd_epoch
from simrec.runtime import hash_repartition

# Sentences are converted to pairs in minibatches (the ``lot`` column) of about this many tokens.
LOT_TOKENS = 1 << 16

# Weight deltas are emitted and merged in pages of this many rows of a bucket.
PAGE_ROWS = 1024

_PAIRS = "task int, lot int, count long, packed binary"
_MOVES = "page long, task int, role int, idx array<int>, seen array<float>, move binary"


class TiledTrainer(NamedTuple):
    """Trains waves of ``lots`` minibatches, distributed over ``shards`` replicas of the ``grid``.

    ``tokens_per_noise`` is the vocabulary's total count divided by its total negative sampling
    weight.
    """

    grid: BucketGrid
    shards: int
    lots: int
    size: int
    seed: int
    tokens_per_noise: float

    def train_wave(
        self,
        wave: DataFrame,
        model: DataFrame,
        wave_index: int,
        lr_range: tuple[float, float],
    ) -> DataFrame:
        """Train on a wave's sentences (draw, items, lot) and return the updated ``model``."""
        tile_inputs = self._weights(model).unionByName(
            self._pairs(wave), allowMissingColumns=True
        )
        tiles = tile_inputs.repartitionById(
            self.shards * self.grid.buckets**2, F.col("task")
        )
        deltas = tiles.sortWithinPartitions(F.asc_nulls_first("lot")).mapInArrow(
            lambda batches: self._train_tile(batches, wave_index, lr_range), _MOVES
        )
        return self._merge(model, deltas)

    def _pairs(self, wave: DataFrame) -> DataFrame:
        """Build one row of packed (center, context) pairs for each minibatch and tile."""

        def pack_pairs(sentences: pa.Table) -> pa.Table:
            minibatch_id = sentences["lot"][0].as_py()
            items = sentences.sort_by("draw")["items"]
            sentence_ids = np.repeat(np.arange(len(items)), pc.list_value_length(items))
            tokens = pc.list_flatten(items).to_numpy()
            tiles, counts, packed = zip(*self.grid.pack(tokens, sentence_ids))
            tasks = (
                np.array(tiles, "i4")
                + minibatch_id % self.shards * self.grid.buckets**2
            )
            columns = [
                tasks,
                np.full_like(tasks, minibatch_id),
                list(counts),
                list(packed),
            ]
            return pa.table(columns, names=["task", "lot", "count", "packed"])

        return (
            hash_repartition(wave, "lot")
            .groupBy("lot")
            .applyInArrow(pack_pairs, _PAIRS)
        )

    def _weights(self, model: DataFrame) -> DataFrame:
        """Replicate each used item's vector (role 0) and context vector (role 1) to their tiles.

        Tiles start from half precision, so weights are rounded before they are replicated.
        """
        buckets = self.grid.buckets
        role = F.col("role")
        vector_bytes = 2 * self.size
        replicas = (
            model.filter("cnt > 0")
            .withColumn("weights", F.arrow_udf(to_half_precision, "binary")("weights"))
            .withColumn("role", F.explode(F.lit([0, 1])))
            .withColumn(
                "weights", F.substring("weights", role * vector_bytes + 1, vector_bytes)
            )
            .withColumn(
                "copy",
                F.explode(F.sequence(F.lit(0), F.lit(self.shards * buckets - 1))),
            )
        )
        bucket = F.col("idx") % buckets
        other_bucket = F.col("copy") % buckets
        tile = F.when(role == 0, bucket * buckets + other_bucket).otherwise(
            other_bucket * buckets + bucket
        )
        task = (
            ((F.col("copy") - other_bucket) * buckets + tile).cast("int").alias("task")
        )
        return replicas.select(task, "role", "idx", "cnt", "seed", "weights")

    def _train_tile(
        self,
        batches: Iterator[pa.RecordBatch],
        wave_index: int,
        lr_range: tuple[float, float],
    ) -> Iterator[pa.RecordBatch]:
        """Load a tile's weights, run SGD on its minibatches as they arrive, and yield the deltas."""
        grid = self.grid
        task = None
        cumulative_noise = None
        weights = np.zeros((2, grid.rows, self.size), "f4")
        # Start from weights rounded to half precision so that the deltas are computed exactly.
        start = np.zeros(weights.shape, "f2")
        counts = np.zeros((2, grid.rows))
        seen = np.zeros((2, grid.rows), "f4")
        lr_schedule = np.linspace(*lr_range, self.lots + 1)
        for batch in batches:
            task = batch["task"][0].as_py()
            num_weight_rows = batch["lot"].null_count
            if num_weight_rows:
                items = batch[:num_weight_rows]
                index = (
                    items["role"].to_numpy(),
                    items["idx"].to_numpy() // grid.buckets,
                )
                start[index], counts[index] = (
                    _read_role_weights(items, self.size),
                    items["cnt"].to_numpy(),
                )
                weights[index] = start[index]
            for row in zip(
                *batch[num_weight_rows:].select(["lot", "count", "packed"]).columns
            ):
                minibatch_id, count, packed = (value.as_py() for value in row)
                if cumulative_noise is None:
                    # A bucket's pairs scale with its tokens, but its negatives with its noise weight.
                    noise_weights = counts[1] ** NOISE_POWER
                    cumulative_noise = np.cumsum(noise_weights) * (
                        self.tokens_per_noise / counts[1].sum()
                    )
                pairs = grid.unpack(count, packed)
                rng = np.random.default_rng([self.seed, wave_index, task, minibatch_id])
                run_sgd_epoch(
                    weights,
                    pairs,
                    cumulative_noise,
                    lr_schedule[minibatch_id : minibatch_id + 2],
                    rng,
                )
                for role in (0, 1):
                    np.add.at(seen[role], pairs[role], pairs[2] / (grid.window + 1))
        if cumulative_noise is not None:
            yield from self._moves(task, weights, start, seen)

    def _moves(
        self, task: int, weights: np.ndarray, start: np.ndarray, seen: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each page's updated items with their occurrence counts and half-precision deltas."""
        buckets = self.grid.buckets
        for role, bucket in enumerate(divmod(task % buckets**2, buckets)):
            for page in range(math.ceil(self.grid.rows / PAGE_ROWS)):
                page_slice = np.s_[role, page * PAGE_ROWS : (page + 1) * PAGE_ROWS]
                delta = (weights[page_slice] - start[page_slice]).astype("f2")
                if not np.isfinite(delta).all():
                    raise FloatingPointError(
                        "training has diverged; lower learning_rate"
                    )
                if len(updated_rows := np.flatnonzero(delta.any(axis=1))):
                    columns = {
                        "page": [page * buckets + bucket],
                        "task": np.array([task], "i4"),
                        "role": np.array([role], "i4"),
                        "idx": [
                            (
                                (page * PAGE_ROWS + updated_rows) * buckets + bucket
                            ).astype("i4")
                        ],
                        "seen": [seen[page_slice][updated_rows]],
                        "move": [delta[updated_rows].tobytes()],
                    }
                    yield pa.record_batch(columns)

    def _merge(self, model: DataFrame, deltas: DataFrame) -> DataFrame:
        """Apply deltas page by page, summing them for rare items and averaging for frequent ones."""
        size, buckets = self.size, self.grid.buckets

        def merge_page(items: pa.Table, deltas: pa.Table) -> pa.Table:
            items = items.sort_by("idx")
            deltas = deltas.sort_by("task")
            item_indices = items["idx"].to_numpy()
            delta_sum = np.zeros((len(items), 2, size), "f4")
            count_sum, progress_sum = np.zeros((2, len(items), 2))
            for role, idx, seen, delta in zip(
                *deltas.drop_columns(["page", "task"]).columns
            ):
                index = (item_indices.searchsorted(idx.values.to_numpy()), role.as_py())
                delta_sum[index] += np.frombuffer(delta.as_py(), "f2").reshape(-1, size)
                count_sum[index] += seen.values.to_numpy()
                progress_sum[index] += progress(seen.values.to_numpy())
            scale = np.divide(
                progress(count_sum),
                progress_sum,
                np.ones_like(progress_sum),
                where=progress_sum > 0,
            )
            weights = read_weights(items, size) + delta_sum * scale[:, :, None].astype(
                "f4"
            )
            metadata = items.drop_columns(["page", "weights"])
            return metadata.append_column("weights", to_list_array(weights))

        page = F.expr(f"idx DIV {buckets * PAGE_ROWS} * {buckets} + idx % {buckets}")
        pages = hash_repartition(model.withColumn("page", page), "page").groupBy("page")
        cogrouped = pages.cogroup(hash_repartition(deltas, "page").groupBy("page"))
        return cogrouped.applyInArrow(merge_page, model.schema.toNullable())


def _read_role_weights(items: pa.RecordBatch, size: int) -> np.ndarray:
    """Return each row's vector for its ``role``, initialized from its seed if untrained."""
    is_untrained = pc.binary_length(items["weights"]).to_numpy() == 0
    initial_weights = initialize_weights(items["seed"].to_numpy()[is_untrained], size)
    vectors = np.empty((len(items), size), "f4")
    vectors[~is_untrained] = np.frombuffer(
        b"".join(items["weights"].to_pylist()), "f2"
    ).reshape(-1, size)
    vectors[is_untrained] = initial_weights[
        np.arange(len(initial_weights)), items["role"].to_numpy()[is_untrained]
    ]
    return vectors
