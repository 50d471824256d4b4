"""Exact cosine similarity search over DataFrames of (item, vector).

Invalid vectors (null, wrong size, non-finite or all zero) are excluded. Neighbour lists are
ordered by cosine rounded to six decimals, descending, then by neighbour.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.functions.lists import collect_in_order
from simrec.functions.vectors import COSINE_DECIMALS
from simrec.operators.kernels.matching import best_matches, later_matches
from simrec.operators.ranking import round_score, top_k_per_group
from simrec.operators.tiles import MAX_BLOCK_ROWS, compare_in_tiles

DEFAULT_TOP_K = 10


def find_nearest_neighbors(
    candidates: DataFrame,
    vector_size: int,
    count: int = DEFAULT_TOP_K,
    *,
    queries: DataFrame | None = None,
    by: Sequence[str] = (),
    differ_in: str | None = "item",
    floor: Column | float | None = None,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Return the ``count`` nearest candidates per query as (by, item, rank, neighbor, cosine).

    ``queries`` defaults to the candidates. The search runs within each group of ``by``. A
    neighbour must differ from its query in the column ``differ_in``; pass ``None`` for ad hoc
    query vectors. If low cosines are not needed, set a minimum ``floor`` (a constant or a column
    of the queries) to save work.
    """
    require_positive(count=count)
    top_k_per_tile = compare_in_tiles(
        partial(best_matches, count=count),
        candidates,
        queries,
        vector_size,
        by=by,
        differ_in=differ_in,
        of_queries={"floors": F.coalesce(F.lit(floor), F.lit(-1.0))},
        block_rows=block_rows,
    )
    return rank_neighbors(top_k_per_tile, count, by)


def find_similar_pairs(
    candidates: DataFrame,
    vector_size: int,
    threshold: float,
    *,
    queries: DataFrame | None = None,
) -> DataFrame:
    """Return the pairs (item, neighbor, cosine) whose rounded cosine is at least ``threshold``.

    A query is paired only with candidates that sort after it, so every pair appears once.
    """
    match_fn = partial(later_matches, floor=threshold)
    return filter_by_min_cosine(
        compare_in_tiles(match_fn, candidates, queries, vector_size), threshold
    )


def filter_by_min_cosine(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the scored pairs whose rounded cosine is at least ``threshold``."""
    return pairs.filter(round_score("cosine", COSINE_DECIMALS) >= threshold)


def rank_neighbors(pairs: DataFrame, count: int, by: Sequence[str] = ()) -> DataFrame:
    """Rank each item's scored pairs (item, neighbor, cosine) and keep the top ``count``."""
    order_by = [round_score("cosine", COSINE_DECIMALS).desc(), "neighbor"]
    top_k = top_k_per_group(pairs, ["item", *by], order_by, count)
    return top_k.select(*by, "item", "rank", "neighbor", "cosine")


def with_neighbor_lists(
    items: DataFrame, neighbors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each item's ranked ``neighbors`` as a possibly empty array of (neighbor, cosine)."""
    entries = collect_in_order(F.struct("neighbor", "cosine"), "rank")
    neighbor_lists = neighbors.groupBy("item", *by).agg(entries.alias("neighbors"))
    joined = items.join(neighbor_lists, ["item", *by], "left")
    return joined.withColumn("neighbors", F.coalesce("neighbors", F.array()))
