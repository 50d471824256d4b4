"""Time-ordered event histories, partitioned so that no history has to fit in a single task.

A placeholder device id can account for a third of a log, which rules out a per-user window or
list. Instead, events are range-partitioned and sorted by (user, time), spreading a large history
over as many tasks as it needs. Each task splits its sorted rows into pages; a *run* is one user's
events within one page. Only a run at a page boundary can be part of a longer history. A per-user
window over the lengths and last items of those runs gives each its start position and previous
item, so the events are shuffled only once. Positions, transitions and sentences are then array
expressions over the runs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.functions.lists import collect_in_order
from simrec.operators.joins import join_lookup
from simrec.runtime import checkpoint, task_count

PAGE_BITS = 16
MAX_SENTENCE_LENGTH = 1000


@dataclass(frozen=True)
class Histories:
    """Event histories grouped by ``keys``.

    Each row of ``runs`` holds consecutive ``items`` of one history, their ``start`` position, the
    ``previous`` item (null for the first run) and an ``at_edge`` flag for runs at a page boundary.
    """

    runs: DataFrame
    keys: Sequence[str]

    def positions(self) -> DataFrame:
        """Return (keys, pos, item) for every event, with contiguous 0-based positions."""
        exploded = self.runs.select(
            *self.keys, "start", F.posexplode("items").alias("at", "item")
        )
        return exploded.select(
            *self.keys, (F.col("start") + F.col("at")).alias("pos"), "item"
        )

    def transitions(self) -> DataFrame:
        """Return (keys, item, next_item) for every pair of consecutive events."""
        previous_items = F.concat(
            F.array("previous"), F.slice("items", 1, F.size("items") - 1)
        )
        pairs = F.arrays_zip(
            previous_items.alias("item"), F.col("items").alias("next_item")
        )
        return self.runs.select(*self.keys, F.inline(pairs)).filter("item IS NOT NULL")

    def sentences(self, length: int = MAX_SENTENCE_LENGTH) -> DataFrame:
        """Return (keys, chunk, items), splitting each history every ``length`` events."""
        may_be_partial = F.col("at_edge") & (F.size("items") < length)
        return _merge_partial_runs(
            split_runs_into_chunks(self.runs, length),
            [*self.keys, "chunk"],
            may_be_partial,
        )

    def whole(self) -> DataFrame:
        """Return one (keys, items) row per history.

        A row is limited to 2 GB; use ``sentences`` for histories of unbounded size.
        """
        return _merge_partial_runs(self.runs, self.keys, F.col("at_edge"))


def build_histories(
    events: DataFrame,
    keys: Sequence[str] = ("user_id",),
    order: Sequence[str] = ("event_time", "item"),
    value: str = "item",
    page_bits: int = PAGE_BITS,
) -> Histories:
    """Collect ``value`` per key, sorted by ``order``, in pages of ``2 ** page_bits`` rows.

    Events with a null in any of these columns are dropped. ``value`` must be determined by the
    key and order columns, so that tied events are interchangeable.
    """
    # Using the input partition id as the last sort key lets even exact duplicates be split. They
    # compress to almost nothing, so fix the partition count to stop Spark from coalescing them.
    sort_keys = [*keys, *order, "origin"]
    sorted_events = (
        events.select(*dict.fromkeys([*keys, *order, value]))
        .dropna()
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(task_count(events.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*keys, value, F.monotonically_increasing_id().alias("row"))
    )

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 1 << page_bits):
                yield _extract_page_runs(
                    batch.slice(offset, 1 << page_bits), keys, value
                )

    template_df = sorted_events.selectExpr(
        *keys, "row", f"array({value}) AS items", "true AS at_edge"
    )
    runs = checkpoint(
        sorted_events.mapInArrow(extract_runs, template_df.schema.toNullable())
    )

    history_window = Window.partitionBy(*keys).orderBy("row")
    boundary_runs = runs.filter("at_edge").select(
        *keys,
        "row",
        F.size("items").alias("length"),
        F.element_at("items", -1).alias("last"),
    )
    run_offsets = boundary_runs.select(
        *keys,
        "row",
        (F.sum("length").over(history_window) - F.col("length")).alias("start"),
        F.lag("last").over(history_window).alias("previous"),
    ).filter("start > 0")
    runs_with_offsets = join_lookup(runs, run_offsets, [*keys, "row"], "left")
    return Histories(runs_with_offsets.fillna(0, ["start"]).drop("row"), keys)


def split_runs_into_chunks(runs: DataFrame, length: int) -> DataFrame:
    """Split runs (start, items) at every multiple of ``length``, adding a ``chunk`` column."""
    require_positive(length=length)
    chunk_ids = F.expr(
        f"sequence(start DIV {length}, (start + size(items) - 1) DIV {length})"
    )
    offset = F.col("chunk") * length - F.col("start")
    slice_start = F.greatest(offset, F.lit(0))
    chunk_items = F.slice(
        "items",
        (slice_start + 1).cast("int"),
        (offset + length - slice_start).cast("int"),
    )
    return runs.withColumn("chunk", F.explode(chunk_ids)).withColumn(
        "items", chunk_items
    )


def _extract_page_runs(
    page: pa.RecordBatch, keys: Sequence[str], value: str
) -> pa.RecordBatch:
    """Return (keys, row, items, at_edge) per run, where ``row`` is the id of its first event."""
    key_changed = reduce(
        pc.or_, (pc.not_equal(page[key][1:], page[key][:-1]) for key in keys)
    )
    offsets = np.flatnonzero(
        np.r_[True, key_changed.to_numpy(zero_copy_only=False), True]
    )
    runs = page.select([*keys, "row"]).take(offsets[:-1])
    runs = runs.append_column("items", pa.ListArray.from_arrays(offsets, page[value]))
    return runs.append_column(
        "at_edge", pa.array((offsets[:-1] == 0) | (offsets[1:] == len(page)))
    )


def _merge_partial_runs(
    runs: DataFrame, keys: Sequence[str], may_be_partial: Column
) -> DataFrame:
    """Merge runs into (keys, items) rows, shuffling only the few that may be partial."""
    merged_items = F.flatten(collect_in_order("items", "start")).alias("items")
    merged_runs = runs.filter(may_be_partial).groupBy(*keys).agg(merged_items)
    return runs.filter(~may_be_partial).select(*keys, "items").unionByName(merged_runs)
