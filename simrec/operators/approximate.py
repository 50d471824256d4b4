"""Approximate cosine search, for catalogues too large to compare every pair.

Each vector is compared only with the members of its nearest k-means cells. This can miss some true
neighbours, but every reported cosine is exact.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_positive, require_fraction
from simrec.operators import neighbors
from simrec.operators.cell_index import CellIndex
from simrec.operators.embeddings import filter_usable_vectors
from simrec.operators.joins import join_lookup
from simrec.operators.kernels.cells import probed_best_matches, probed_later_matches
from simrec.operators.ranking import top_k_per_group
from simrec.runtime import checkpoint

RECALL = 0.95


def approximate_neighbors(
    vectors: DataFrame,
    size: int,
    count: int = neighbors.DEFAULT_TOP_K,
    recall: float = RECALL,
    seed: int = 1,
) -> DataFrame:
    """Return full top-k lists as (item, rank, neighbor, cosine), at about the target ``recall``.

    An index cannot separate duplicate vectors, so only the first ``count + 1`` of each are searched.
    That is enough to fill any list, and the remaining duplicates reuse the last one's neighbours.
    """
    require_positive(count=count)
    require_fraction(recall=recall)
    digest = F.xxhash64("vector").alias("digest")
    usable = filter_usable_vectors(vectors, size).select("item", "vector", digest)
    capped_vectors = top_k_per_group(usable, ["digest", "vector"], ["item"], count + 1)
    index = CellIndex(capped_vectors, size, seed, min_cell_size=count + 1)

    def find_exact_neighbors(sample: DataFrame) -> DataFrame:
        return neighbors.find_nearest_neighbors(
            index.vectors, size, count, queries=sample
        )

    top_k = _probe_neighbors(
        index, index.depth_for(recall, find_exact_neighbors), count
    )
    representatives = index.vectors.filter(F.col("rank") > count).drop("rank")
    return (
        top_k
        if representatives.isEmpty()
        else _propagate_neighbors_to_duplicates(
            checkpoint(top_k), representatives, usable
        )
    )


def _probe_neighbors(index: CellIndex, depth: int, count: int) -> DataFrame:
    """Search each vector's own region first, then use its k-th cosine to prune other regions."""
    probes = index.visits(depth)
    match = partial(probed_best_matches, count=count)
    neg_inf = F.lit(float("-inf"))
    local_matches = index.search(
        probes, probes.filter("home IS NOT NULL"), match, floors=neg_inf
    )
    top_k = neighbors.rank_neighbors(local_matches, count)
    if not index.regions.any():
        return top_k
    top_k = checkpoint(top_k)
    kth_cosines = top_k.filter(F.col("rank") == count).select("item", "cosine")
    queries = probes.filter("home IS NULL").join(kth_cosines, "item", "left")
    remote_matches = index.search(
        probes, queries, match, floors=F.coalesce("cosine", neg_inf)
    )
    return neighbors.rank_neighbors(
        remote_matches.unionByName(top_k.drop("rank")), count
    )


def _propagate_neighbors_to_duplicates(
    top_k: DataFrame, representatives: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Extend ``top_k`` by copying each representative's neighbours to its unindexed duplicates."""
    shared = top_k.join(representatives, "item").withColumnRenamed("item", "stand_in")
    duplicates = join_lookup(vectors, shared, ["digest", "vector"]).filter(
        "item > stand_in"
    )
    return top_k.unionByName(duplicates.select(*top_k.columns))


def approximate_pairs(
    vectors: DataFrame,
    size: int,
    threshold: float,
    recall: float = RECALL,
    seed: int = 1,
) -> DataFrame:
    """Return (item, neighbor, cosine) for about ``recall`` or more of pairs meeting ``threshold``.

    A pair is found once, when its smaller item probes the other's cell. Every vector probes its
    own cell, so identical vectors are always compared.
    """
    require_fraction(recall=recall)
    index = CellIndex(
        filter_usable_vectors(vectors, size).select("item", "vector"), size, seed
    )

    def find_exact_pairs(sample: DataFrame) -> DataFrame:
        return neighbors.find_similar_pairs(
            index.vectors, size, threshold, queries=sample
        )

    def find_exact_neighbors(sample: DataFrame) -> DataFrame:
        return neighbors.find_nearest_neighbors(index.vectors, size, 1, queries=sample)

    # Also calibrate on nearest neighbours, in case similar pairs are too rare to be sampled.
    probes = index.visits(
        index.depth_for(recall, find_exact_pairs, find_exact_neighbors)
    )
    matches = index.search(
        probes, probes, partial(probed_later_matches, floor=threshold)
    )
    return neighbors.filter_by_min_cosine(matches, threshold)
