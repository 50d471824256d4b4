"""An inverted file (IVF) index that partitions vectors into k-means cells to avoid a full scan.

The number of cells a query must probe depends on the data, so it is calibrated: a sample of vectors
is searched exactly, and the probe *depth* is the smallest that would have met the target recall.

Nearby cells are grouped into *regions* of about one block of the tiled search. A query is sent once
to each region that it probes, and most of its cells fall in the same few regions.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.operators.kernels.arrays import strips, to_list_array, to_unit_matrix
from simrec.operators.kernels.cells import (
    SEARCH_BOUND_TOLERANCE,
    assign_cells_to_regions,
    compute_centroid_scores,
)
from simrec.operators.kernels.matching import TIE_TOLERANCE
from simrec.operators.tiles import Matcher, compare_in_tiles
from simrec.runtime import checkpoint, checkpoint_and_count, hash_repartition

# Target number of vectors per region; each region is searched as one block.
MAX_BLOCK_ROWS = 131072

KMEANS_ITERATIONS = 2

# Number of vectors scored against all centroids at a time.
CHUNK_VECTORS = 256


def calibration_sample_size(recall: float) -> int:
    """Return the sample size at which two standard errors of recall equal ``(1 - recall) / 4``."""
    return math.ceil(2**2 * recall * (1 - recall) / ((1 - recall) / 4) ** 2)


class CellIndex:
    """Index of usable ``vectors``, with about ``2 * sqrt(n)`` ``centers`` and their ``regions``."""

    def __init__(
        self, vectors: DataFrame, size: int, seed: int, min_cell_size: int = 1
    ):
        self.vectors, self.total = checkpoint_and_count(
            hash_repartition(vectors, "item")
        )
        self.size, self.seed = size, seed
        self.centers, cell_sizes = self._fit_centers(min_cell_size)
        self.regions = assign_cells_to_regions(self.centers, cell_sizes, MAX_BLOCK_ROWS)

    def depth_for(
        self, recall: float, *searches: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Estimate how many cells a query must probe to reach ``recall`` on each exact search."""
        if recall == 1:
            return len(self.centers)
        sample = checkpoint(
            self._sample(calibration_sample_size(recall), self.seed + 1)
        )
        results = (
            find(sample).withColumn("search", F.lit(i))
            for i, find in enumerate(searches)
        )
        ground_truth = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), results
        )
        # Exclude identical vectors: they are always found and would inflate the recall estimate.
        pairs = ground_truth.filter(F.col("cosine") < 1 - TIE_TOLERANCE)
        neighbors = pairs.join(
            self.vectors.selectExpr("item AS neighbor", "vector"), "neighbor"
        )
        target_cells = neighbors.select(
            "search", "item", _assign_cell(self.centers).alias("cell")
        )
        probe_orders = sample.select(
            "item", _cell_probe_order(self.centers).alias("tour")
        )
        counts = (
            target_cells.groupBy("search", "item", "cell")
            .count()
            .join(probe_orders, "item")
        )
        depth = F.percentile(
            F.array_position("tour", F.col("cell")), recall, F.col("count")
        )
        depths = dict(counts.groupBy("search").agg(depth).collect())
        return math.ceil(max(depths.values(), default=1))

    def visits(self, depth: int) -> DataFrame:
        """Return (item, vector, reach, region, home), one row per vector and probed region.

        ``home`` is the vector's assigned cell in its own region, and null in other regions.
        """
        probes = self.vectors.withColumn(
            "probe", _probe(self.centers, depth, self.regions)
        )
        exploded = probes.withColumn("region", F.explode_outer("probe.regions"))
        home = F.when(
            F.col("region") == F.col("probe.home_region"), F.col("probe.home")
        )
        columns = ["item", "vector", "probe.reach", "region", home.alias("home")]
        return checkpoint(exploded.select(*columns))

    def search(
        self,
        probes: DataFrame,
        queries: DataFrame,
        match: Matcher,
        **of_queries: Column
    ) -> DataFrame:
        """Run ``match`` for ``queries``, a subset of ``probes``; return (item, neighbor, cosine)."""
        return compare_in_tiles(
            partial(match, centers=self.centers),
            probes.filter("home IS NOT NULL"),
            queries,
            self.size,
            by=["region"],
            of_queries={"reaches": F.col("reach"), **of_queries},
            of_candidates={"homes": F.col("home")},
        ).drop("region")

    def _sample(self, rows: int, seed: int) -> DataFrame:
        return self.vectors.orderBy(F.xxhash64("item", F.lit(seed))).limit(rows)

    def _fit_centers(self, min_cell_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Run k-means on all vectors and return centroids and sizes, dropping undersized cells."""
        if not self.total:
            return np.zeros((1, self.size)), np.zeros(1)
        seeds = self._sample(2 * math.isqrt(self.total), self.seed).select("vector")
        means = to_unit_matrix(seeds.toArrow()["vector"])
        for _ in range(KMEANS_ITERATIONS + 1):
            # Rounding merges duplicate centroids and masks float noise from task summation order.
            centers = np.unique(np.round(means, 4), axis=0)
            cells, sums, cell_sizes = self._cell_totals(centers)
            means = sums / cell_sizes[:, None]
        meets_min_size = cell_sizes >= min(min_cell_size, cell_sizes.max())
        return centers[cells[meets_min_size]], cell_sizes[meets_min_size]

    def _cell_totals(
        self, centers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, unit-vector sums and sizes of the non-empty cells."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(centers), centers.shape[1] + 1))
            for batch in batches:
                augmented = np.column_stack(
                    [to_unit_matrix(batch["vector"]), np.ones(len(batch))]
                )
                np.add.at(totals, _nearest_cells(batch["vector"], centers), augmented)
            yield pa.record_batch(
                {"place": np.flatnonzero(totals), "part": totals[totals != 0]}
            )

        partials = self.vectors.select("vector").mapInArrow(
            sum_partition, "place long, part double"
        )
        flat_indices, sums = partials.groupBy("place").sum("part").toArrow().columns
        totals = np.zeros((len(centers), self.size + 1))
        totals.flat[flat_indices.to_numpy()] = sums.to_numpy()
        cells = np.flatnonzero(totals[:, -1])
        return cells, totals[cells, :-1], totals[cells, -1]


def _similarity_chunks(vectors: pa.Array, centers: np.ndarray) -> Iterator[np.ndarray]:
    normalized = to_unit_matrix(vectors).astype(np.float32)
    return (
        compute_centroid_scores(normalized[rows], centers)
        for rows in strips(len(normalized), CHUNK_VECTORS)
    )


def _nearest_cells(vectors: pa.Array, centers: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [scores.argmax(axis=1) for scores in _similarity_chunks(vectors, centers)]
    )


def _assign_cell(centers: np.ndarray) -> Column:
    """Return the id of the nearest cell for the ``vector`` column."""

    @F.arrow_udf("long")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_nearest_cells(vectors, centers))

    return find_nearest_cell("vector")


def _cell_probe_order(centers: np.ndarray) -> Column:
    """Return all cell ids in probe order, nearest first, for the ``vector`` column."""

    @F.arrow_udf("array<long>")
    def rank_cells(vectors: pa.Array) -> pa.Array:
        chunks = _similarity_chunks(vectors, centers)
        return to_list_array(np.concatenate([np.argsort(-scores) for scores in chunks]))

    return rank_cells("vector")


def _probe(centers: np.ndarray, depth: int, regions: np.ndarray) -> Column:
    """Return each vector's own cell and region, and the ``regions`` of its ``depth`` nearest cells.

    The ``reach`` field is the similarity cutoff: the lowest centroid score among those cells.
    """

    @F.arrow_udf(
        "struct<home:long, home_region:long, reach:float, regions:array<long>>"
    )
    def probe(vectors: pa.Array) -> pa.Array:
        chunks = []
        for scores in _similarity_chunks(vectors, centers):
            home = scores.argmax(axis=1)
            cutoff = np.partition(scores, -depth)[:, -depth]
            rows, cells = np.nonzero(scores >= cutoff[:, None] - SEARCH_BOUND_TOLERANCE)
            is_probed = np.zeros((len(scores), regions.max() + 1), bool)
            is_probed[rows, regions[cells]] = True
            offsets = np.cumulative_sum(
                is_probed.sum(axis=1), dtype=np.int32, include_initial=True
            )
            region_ids = pa.ListArray.from_arrays(offsets, np.nonzero(is_probed)[1])
            fields = {
                "home": home,
                "home_region": regions[home],
                "reach": cutoff,
                "regions": region_ids,
            }
            chunks.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(chunks)

    return probe("vector")
