"""Cluster near-duplicate documents using SimHash fingerprints and pivot distance tables.

Pivot tables prune candidate pairs within a task, but cannot by themselves keep the number of
tasks linear. Fingerprints are therefore partitioned into cells by blocks of bits, so that every
near-duplicate pair shares a cell. Only distinct fingerprints are shuffled to the cells, and only
spanning edges are returned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.llm.components import connected_components
from simrec.llm.kernels.pivots import find_spanning_edges
from simrec.llm.texts import map_texts, to_utf8_bytes
from simrec.operators.joins import LookupTable, join_lookup, join_skewed
from simrec.runtime import hash_repartition, stage, unique_name

BITS = 64
HASH_SEED = 42

# Estimated cost of shuffling a fingerprint to one more cell, measured in pairwise comparisons.
COMPARISONS_PER_REPLICA = 64


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash options. Only ``shingle_words`` and ``max_distance`` affect the result.

    The other options tune performance. A cell is keyed by ``key_blocks`` of the
    ``max_distance + key_blocks`` bit blocks. The defaults give 15 cells per fingerprint with 21-bit
    keys; ``sized_for`` increases ``key_blocks`` for a large corpus. A cell with more than
    ``tile_rows`` fingerprints is split into tiles of about that size.
    """

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 32
    key_blocks: int = 2
    tile_rows: int = 2048

    def __post_init__(self) -> None:
        require_positive(shingle_words=self.shingle_words, pivots=self.pivots)
        require_positive(key_blocks=self.key_blocks, tile_rows=self.tile_rows)
        if not 0 <= self.max_distance <= BITS - self.key_blocks:
            raise ValueError(f"max_distance must be from 0 to {BITS - self.key_blocks}")

    def sized_for(self, n_fingerprints: int) -> "SimHashSettings":
        """Return a copy with the lowest-cost ``key_blocks`` at or above the current value.

        Longer keys replicate a fingerprint to more cells, but cause fewer random collisions.
        """

        def estimate_cost(key_blocks: int) -> float:
            n_blocks = self.max_distance + key_blocks
            expected_collisions = n_fingerprints / 2 ** (BITS * key_blocks / n_blocks)
            return math.comb(n_blocks, key_blocks) * (
                COMPARISONS_PER_REPLICA + expected_collisions
            )

        candidates = range(self.key_blocks, BITS - self.max_distance + 1)
        return replace(self, key_blocks=min(candidates, key=estimate_cost))

    def cell_masks(self) -> list[int]:
        """Return signed bit masks such that any near-duplicate pair matches under at least one."""
        n_blocks = self.max_distance + self.key_blocks
        blocks = [
            sum(1 << bit for bit in range(i, BITS, n_blocks)) for i in range(n_blocks)
        ]
        masks = map(sum, combinations(blocks, self.key_blocks))
        return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def near_duplicate_components(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row; the fingerprint is a signed long.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Null and empty texts have fingerprint zero and are
    matched like any other. Duplicate rows are preserved. Rows with a null id are also matched, and
    a component containing only such rows has a null id.
    """
    fingerprints = stage(
        documents.select("doc_id", fingerprint(settings.shingle_words))
    )
    return _with_component_min(fingerprints, "doc_id", settings).select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id (nulls last).

    Ties on id are broken by text hash, and ties on both id and text are broken arbitrarily. Texts
    are not shuffled as long as the keys to drop are small enough to broadcast.
    """
    key_col = unique_name("key")
    keep_col = unique_name("stays")
    row_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    keyed = documents.withColumn(key_col, row_key)
    fingerprints = stage(keyed.select(key_col, fingerprint(settings.shingle_words)))
    members = _with_component_min(fingerprints, key_col, settings)
    key_counts = members.groupBy(
        key_col, (F.col(key_col) == F.col("first")).alias(keep_col)
    ).count()
    duplicate_keys = stage(key_counts.filter(~F.col(keep_col) | (F.col("count") > 1)))
    deduped = join_lookup(keyed, duplicate_keys.select(key_col), [key_col], "anti")
    tied_keys = duplicate_keys.filter(keep_col).select(key_col)
    if not tied_keys.isEmpty():
        deduped = deduped.unionAll(
            join_lookup(keyed, tied_keys, [key_col], "semi").dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def fingerprint(shingle_words: int) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    fingerprint_fn = partial(_compute_fingerprint, shingle_words=shingle_words)
    return map_texts(fingerprint_fn, "long", to_utf8_bytes()).alias("fingerprint")


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``node, parent`` edges with the same connectivity as the full near-duplicate graph."""

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, values in _rebatch_by_tile(batches):
            edges = find_spanning_edges(
                tiles, values, settings.max_distance, settings.pivots
            )
            yield pa.record_batch(list(edges), names=["node", "parent"])

    sorted_tiles = hash_repartition(
        _partition_into_tiles(fingerprints, settings), "tile"
    ).sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(find_tile_edges, "node long, parent long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _with_component_min(
    df: DataFrame, id_col: str, settings: SimHashSettings
) -> DataFrame:
    """Add a ``first`` column with the minimum of ``id_col`` in each row's component."""
    nodes = stage(df.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    edges = find_near_duplicate_edges(nodes, settings.sized_for(nodes.count()))
    roots = connected_components(edges).toDF("fingerprint", "root")
    nodes_with_root = nodes.join(roots, "fingerprint", "left")
    nodes_with_root = stage(
        nodes_with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_mins = nodes_with_root.groupBy("root").agg(F.min("first").alias("first"))
    labels = join_skewed(nodes_with_root.drop("first"), component_mins, ["root"]).drop(
        "root"
    )
    return join_skewed(df, labels, ["fingerprint"])


def _partition_into_tiles(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``tile, fingerprint`` rows so each near-duplicate pair shares a tile of bounded size.

    Large clusters of near duplicates skew some cells. Those cells are repeatedly split on blocks
    of the bits that still vary within them, until they are small enough to split into a few strips.
    """
    masks = F.lit(settings.cell_masks()).cast("array<long>")
    cells = _split_into_subcells(
        fingerprints.withColumns({"cell": F.lit(0), "masks": masks})
    )
    tiles = []
    while True:
        skewed_cells = LookupTable(_find_skewed_cells(cells, settings))
        annotated_cells = skewed_cells.join(cells, ["cell"], "left")
        tiles.append(_assign_strip_pair_tiles(annotated_cells.filter("masks IS NULL")))
        if (
            skewed_cells.is_empty
            or skewed_cells.table.filter("masks IS NOT NULL").isEmpty()
        ):
            return reduce(DataFrame.unionAll, tiles)
        cells = stage(_split_into_subcells(annotated_cells))


def _split_into_subcells(cells: DataFrame) -> DataFrame:
    """Explode ``masks`` into one ``fingerprint, cell`` row per mask."""
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    exploded = cells.select("fingerprint", "cell", F.explode("masks").alias("mask"))
    return exploded.select(
        "fingerprint", F.xxhash64("cell", "mask", masked_bits).alias("cell")
    )


def _find_skewed_cells(cells: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``cell, strips, masks`` for cells with more than ``tile_rows`` fingerprints.

    ``masks`` is null unless splitting by mask replicates far fewer rows than splitting by strip.
    """
    n_blocks = settings.max_distance + 1
    count = F.col("count")
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    cell_stats = cells.groupBy("cell").agg(F.count("*").alias("count"), varying_bits)
    bit_positions = f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    masks = F.expr(f"""
        transform(sequence(0, {n_blocks - 1}), block -> aggregate(
            filter({bit_positions}, (bit, nth) -> nth % {n_blocks} = block),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")
    should_split = (count > n_blocks * settings.tile_rows) & (
        F.bit_count("varying") >= 2 * n_blocks
    )
    return cell_stats.filter(count > settings.tile_rows).select(
        "cell",
        F.ceil(2 * count / settings.tile_rows).alias("strips"),
        F.when(should_split, masks).alias("masks"),
    )


def _assign_strip_pair_tiles(cells: DataFrame) -> DataFrame:
    """Return ``tile, fingerprint`` rows with one tile per pair of strips (hash buckets) in a cell.

    A cell without strips becomes a single tile.
    """
    strip = F.pmod(F.xxhash64("fingerprint"), "strips")
    paired_strip = F.pmod(strip + F.col("step"), "strips")
    tile = F.xxhash64(
        "cell", F.least(strip, paired_strip), F.greatest(strip, paired_strip)
    )
    exploded = cells.withColumn(
        "step", F.explode_outer(F.sequence(F.lit(1), F.col("strips") - 1))
    )
    return exploded.select(tile.alias("tile"), "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer
