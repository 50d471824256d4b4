"""Compare two sets of vectors using distributed block matrix multiplication.

Both sets are hash-partitioned into blocks. Each (query block, candidate block) pair forms a *tile*
that is multiplied by a single task, which keeps a bounded number of candidates in memory and
streams the queries. Only vectors are shuffled, never pairs, and each task emits only the selected
matches. Skew is handled by assigning more tiles to larger groups.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.functions.vectors import is_usable
from simrec.operators.joins import LookupTable
from simrec.operators.kernels.arrays import to_unit_matrix
from simrec.operators.kernels.matching import Block, Matches
from simrec.runtime import checkpoint_and_measure, get_total_cores

# Maximum candidates a task keeps in memory, and the number of queries it processes per batch.
MAX_BLOCK_ROWS = 1 << 18
PORTION_QUERIES = 1 << 14

# Minimum comparisons that justify a separate task, and the target maximum per task.
MIN_TASK_PAIRS = 1 << 20
MAX_TASK_PAIRS = 1 << 36

# Shuffle cost of a query relative to a candidate. Each query also emits a partial list per tile.
QUERY_COST = 1.5

# Each group starts at a hashed partition ID. Extra partitions per core reduce tile collisions.
SLOTS_PER_CORE = 4

# Finds the matches between a block of queries and a block of candidates.
Matcher = Callable[..., Iterator[Matches]]


def compare_in_tiles(
    match: Matcher,
    candidates: DataFrame,
    queries: DataFrame | None,
    size: int,
    *,
    by: Sequence[str] = (),
    differ_in: str | None = "item",
    of_queries: Mapping[str, Column] | None = None,
    of_candidates: Mapping[str, Column] | None = None,
    block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Apply ``match`` to each tile of each group and return (by, item, neighbor, cosine).

    Both inputs have (item, vector) rows; unusable vectors are filtered out. If ``queries`` is None,
    the candidates are compared with each other. ``match`` receives a batch of queries and all of
    the tile's candidates, sorted by item, with identities encoded as integers in ``differ_in``
    order. The ``of_queries`` and ``of_candidates`` columns are passed as keyword arguments.
    """
    identity = (F.col(differ_in) if differ_in else F.lit(None).cast("string")).alias(
        "identity"
    )
    has_usable_vector = is_usable(F.col("vector"), size)
    of_queries = of_queries or {}
    of_candidates = of_candidates or {}
    extra_names = (list(of_queries), list(of_candidates))
    query_columns = {"item": F.col("item"), **of_queries}
    candidate_columns = {"neighbor": F.col("item"), **of_candidates}

    def select_vectors(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        aliased = (column.alias(name) for name, column in columns.items())
        return df.filter(has_usable_vector).select(*by, identity, "vector", *aliased)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_batches in _split_tiles(batches, [*by, "tile"]):
            yield from _compare_tile(tile_batches, match, by, *extra_names)

    if queries is None:
        vectors = select_vectors(candidates, query_columns | candidate_columns)
    else:
        vectors = select_vectors(queries, query_columns).unionByName(
            select_vectors(candidates, candidate_columns), True
        )
    schema = (
        vectors.select(*by, "item", "neighbor")
        .schema.toNullable()
        .add("cosine", "double")
    )
    return _sort_into_tiles(vectors, by, block_rows).mapInArrow(
        compare_partition, schema
    )


def _sort_into_tiles(
    vectors: DataFrame, by: Sequence[str], block_rows: int
) -> DataFrame:
    """Partition and sort by tile, with candidates (``neighbor``) before queries (``item``)."""
    with_counts, num_tasks = _with_block_counts(vectors, by, block_rows)
    if by:
        num_tasks = max(
            num_tasks,
            SLOTS_PER_CORE * min(num_tasks, get_total_cores(vectors.sparkSession)),
        )
    replicated = _replicate_to_tiles(with_counts, "item", "neighbor").unionByName(
        _replicate_to_tiles(with_counts, "neighbor", "item"), True
    )
    tile_id = F.col("item_block") * F.col("neighbor_blocks") + F.col("neighbor_block")
    partition_id = F.pmod(tile_id + F.hash(F.lit(0), *by), F.lit(num_tasks)).cast("int")
    tiles = replicated.select(
        partition_id.alias("task"), tile_id.alias("tile"), *vectors.columns
    )
    partitioned = tiles.repartitionById(num_tasks, F.col("task")).drop("task")
    return partitioned.sortWithinPartitions(
        *by, "tile", F.asc_nulls_last("neighbor"), "item"
    )


def _with_block_counts(
    vectors: DataFrame, by: Sequence[str], block_rows: int
) -> tuple[DataFrame, int]:
    """Add per-group ``item_blocks`` and ``neighbor_blocks`` columns and choose a task count.

    Each group gets tiles in proportion to its share of all comparisons, shaped to minimize shuffle
    size. More tiles mean more replication, so only enough are created to keep the cores busy.
    """
    count_exprs = {"queries": F.count("item"), "candidates": F.count("neighbor")}
    vectors, totals = checkpoint_and_measure(vectors, **count_exprs)
    if by:
        group_counts = vectors.groupBy(*by).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        lookup = LookupTable(group_counts)
        num_pairs = (
            lookup.table.selectExpr("sum(double(queries) * candidates)").first()[0] or 1
        )
        with_counts = lookup.join(vectors, by)
    else:
        num_pairs = totals["queries"] * totals["candidates"] or 1
        with_counts = vectors.withColumns(
            {name: F.lit(count) for name, count in totals.items()}
        )

    parallelism = min(
        get_total_cores(vectors.sparkSession), math.ceil(num_pairs / MIN_TASK_PAIRS)
    )
    num_tasks = max(parallelism, math.ceil(num_pairs / MAX_TASK_PAIRS))
    num_queries = F.col("queries")
    num_candidates = F.col("candidates")
    target_tiles = num_queries / (num_pairs / num_tasks) * num_candidates

    def to_block_count(estimate: Column) -> Column:
        return F.greatest(F.rint(estimate).cast("long"), F.lit(1))

    optimal_blocks = num_candidates / math.sqrt(QUERY_COST * num_pairs / num_tasks)
    neighbor_blocks = F.greatest(
        F.ceil(num_candidates / block_rows),
        to_block_count(F.least(target_tiles, optimal_blocks)),
    )
    # Round down: having one more tile than tasks would double one task's runtime.
    item_blocks = to_block_count(
        F.floor(to_block_count(target_tiles) / neighbor_blocks)
    )
    block_counts = {"item_blocks": item_blocks, "neighbor_blocks": neighbor_blocks}
    return (
        with_counts.filter((num_queries > 0) & (num_candidates > 0)).withColumns(
            block_counts
        ),
        num_tasks,
    )


def _replicate_to_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
    """Hash each ``role`` vector into a block and replicate it for every ``other_role`` block."""
    return (
        df.filter(F.col(role).isNotNull())
        .drop(other_role)
        .withColumn(f"{role}_block", F.pmod(F.xxhash64(role), F.col(f"{role}_blocks")))
        .withColumn(
            f"{other_role}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_role}_blocks") - 1)),
        )
    )


def _split_tiles(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches by tile, slicing them so each contains only candidates or only queries."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_columns = [*batch.select(keys).columns, pc.is_valid(batch["item"])]
            key_changed = reduce(
                pc.or_,
                (pc.not_equal(column[1:], column[:-1]) for column in key_columns),
            )
            bounds = np.flatnonzero(
                np.r_[True, key_changed.to_numpy(zero_copy_only=False), True]
            )
            yield from (batch[start:end] for start, end in pairwise(bounds))

    return (
        tile
        for _, tile in groupby(
            iter_slices(), lambda batch: batch[:1].select(keys).to_pylist()
        )
    )


def _iter_vector_batches(
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield (other columns, unit vectors) for a tile's candidates, then for each query batch.

    Vectors are appended to a single buffer as they arrive to avoid a second copy in memory.
    """
    for is_query, batches in groupby(pieces, lambda batch: batch["item"][0].is_valid):
        while True:
            metadata_batches = []
            vector_buffer = bytearray()
            num_rows = 0
            for batch in batches:
                vector_buffer += to_unit_matrix(batch["vector"]).data
                # take() copies the rows; a slice would keep the whole batch in memory.
                metadata_batches.append(
                    batch.drop_columns("vector").take(np.arange(len(batch)))
                )
                num_rows += len(batch)
                if is_query and num_rows >= PORTION_QUERIES:
                    break
            if not num_rows:
                break
            metadata = pa.Table.from_batches(metadata_batches).combine_chunks()
            yield metadata, np.frombuffer(vector_buffer).reshape(num_rows, -1)


def _compare_tile(
    pieces: Iterator[pa.RecordBatch],
    match: Matcher,
    by: Sequence[str],
    of_queries: Sequence[str],
    of_candidates: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    vector_batches = _iter_vector_batches(pieces)
    candidates, candidate_vectors = next(vector_batches)
    if candidates["neighbor"].null_count:
        return
    for queries, query_vectors in vector_batches:
        identities = pa.concat_tables([queries, candidates])["identity"]
        codes = pc.index_in(identities, identities.unique().drop_null().sort())
        query_block = Block(
            query_vectors, codes[: len(queries)].fill_null(-1).to_numpy()
        )
        candidate_block = Block(
            candidate_vectors, codes[len(queries) :].fill_null(-2).to_numpy()
        )
        match_kwargs = {name: queries[name].to_numpy() for name in of_queries}
        match_kwargs |= {name: candidates[name].to_numpy() for name in of_candidates}
        for query_rows, candidate_rows, cosines in match(
            query_block, candidate_block, **match_kwargs
        ):
            if len(cosines):
                pairs = queries.select([*by, "item"]).take(query_rows)
                pairs = pairs.append_column(
                    "neighbor", candidates["neighbor"].take(candidate_rows)
                )
                yield from pairs.append_column("cosine", pa.array(cosines)).to_batches()
