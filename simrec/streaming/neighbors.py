"""Exact nearest-neighbor lists, updated incrementally as new package vectors arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from simrec.operators.embeddings import filter_usable_vectors
from simrec.operators.neighbors import (
    DEFAULT_TOP_K,
    find_nearest_neighbors,
    rank_neighbors,
    with_neighbor_lists,
)
from simrec.runtime import checkpoint
from simrec.sinks.keyed_table import NUM_BUCKETS, KeyedTable
from simrec.sources.schemas import IMPORTED_VECTOR_SIZE


def neighbors_table(
    spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Return the table maintained by ``track_neighbors``."""
    entry_type = "struct<neighbor:string,cosine:double>"
    schema = f"item string, vector array<float>, neighbors array<{entry_type}>"
    return KeyedTable(spark, folder, schema, ["item"], buckets)


def explode_neighbor_lists(neighbor_lists: DataFrame) -> DataFrame:
    """Explode rows of the neighbors table into (item, rank, neighbor, cosine)."""
    entries = neighbor_lists.select(
        "item", F.posexplode("neighbors").alias("at", "entry")
    )
    return entries.selectExpr("item", "at + 1 AS rank", "entry.*")


def track_neighbors(
    package_vectors: DataFrame,
    table: KeyedTable,
    size: int = IMPORTED_VECTOR_SIZE,
    count: int = DEFAULT_TOP_K,
) -> DataStreamWriter:
    """Maintain the ``count`` nearest neighbors of every package with a usable vector.

    New items are compared with all items. Existing items are compared only with new ones, since
    their stored lists reflect all earlier comparisons. A list is re-ranked only if a new item
    scores at least as high as its last entry. A redelivered item keeps its first vector.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(
            batch.groupBy("item").agg(F.min("vector").alias("vector"))
        )
        new_items = checkpoint(
            incoming.join(table.look_up(incoming, batch_id), "item", "left_anti")
        )
        existing = table.read(before=batch_id)
        all_items = existing.drop("neighbors").unionByName(new_items)

        min_cosine = F.get("neighbors", count - 1)["cosine"]
        existing_matches = find_nearest_neighbors(
            new_items, size, count, queries=existing, floor=min_cosine
        )
        new_matches = find_nearest_neighbors(all_items, size, count, queries=new_items)
        candidates = checkpoint(existing_matches.unionByName(new_matches))
        affected = checkpoint(table.look_up(candidates, batch_id))
        ranked = rank_neighbors(
            candidates.unionByName(explode_neighbor_lists(affected)), count
        )
        previous = affected.withColumnRenamed("neighbors", "before").unionByName(
            new_items, True
        )
        table.upsert(
            with_neighbor_lists(previous, ranked).filter("NOT before <=> neighbors"),
            batch_id,
        )

    vectors = package_vectors.withColumnRenamed("pak_id", "item")
    return filter_usable_vectors(vectors, size).writeStream.foreachBatch(upsert_batch)
