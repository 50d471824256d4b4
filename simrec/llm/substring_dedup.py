"""Exact substring deduplication with FM-indexes: remove passages found in an earlier document.

Searching every shard for every document would be quadratic, so shards are partitioned by content:
all copies of a window have the same anchor, and the anchor is the shard key.

1. Shuffle only the anchors to find the runs of windows that are duplicate candidates.
2. Shuffle the words of those runs to their shards. Each shard builds an FM-index, and backward
   search finds the intervals that match an earlier document for at least one full window.
3. Join the intervals back to their documents as bitmaps and remove the matched words.

Anchors shared by many runs are hot keys. To limit skew, their windows are sharded individually,
and each batch of documents emits the text of only its earliest copy of such a window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.llm.kernels.anchors import compute_anchor_runs
from simrec.llm.kernels.repeats import find_repeated_windows
from simrec.llm.texts import map_texts, slice_by_bytes, to_utf8_bytes
from simrec.operators.joins import join_lookup
from simrec.runtime import stage, task_count

# Cap on the broadcast list of hot anchors. It only affects shard balance, not correctness.
MAX_HOT_ANCHORS = 1 << 20

# The hot window cache is cleared at this size, so previously seen windows are emitted once more.
MAX_CACHED_WINDOWS = 1 << 18

_PASSAGES_SCHEMA = "shard long, doc_id long, version long, start long, passage binary"
_RESULT_SCHEMA = """struct<
    n_words long, n_removed long, spans array<struct<start long, end long>>, text string>"""


@dataclass(frozen=True)
class SubstringSettings:
    """Substring deduplication options. Only ``window_words`` affects the result.

    The other options bound the work per task. A task compares the anchors of about
    ``bucket_bytes`` of text at once, or indexes about ``shard_runs`` runs. An anchor with more
    than ``hot_runs`` runs is treated as a hot key.
    """

    window_words: int = 13
    bucket_bytes: int = 16 << 20
    shard_runs: int = 50_000
    hot_runs: int = 1000

    def __post_init__(self) -> None:
        require_positive(**vars(self))


def remove_repeated_passages(
    documents: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, n_words, n_removed, spans, text`` per row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if a
    window covering it also occurs in a document with a smaller id; repeats within one id are kept.
    ``spans`` lists the removed ranges as end-exclusive word offsets, and ``text`` is the remaining
    words joined by single spaces. Null text has no words. Rows with a null id are returned but
    excluded from matching.
    """
    docs = documents.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    # The version distinguishes different texts that share an id.
    docs = docs.withColumn("version", F.xxhash64("text"))
    join_keys = ["doc_id", "version"]
    shared_runs = stage(
        _find_shared_runs(docs.select("doc_id", "text").dropna(), settings)
    )
    passages = _extract_passages(docs, shared_runs, settings)

    def find_repeats(shard: pa.Table) -> pa.Table:
        return _find_shard_repeats(shard, settings.window_words)

    shards = _group_round_robin(passages, "shard")
    repeats = shards.applyInArrow(
        find_repeats, "doc_id long, version long, page long, bits long"
    )
    marked_docs = join_lookup(
        docs, _aggregate_bitmaps(repeats, join_keys), join_keys, "left"
    )
    remove_windows = partial(_remove_marked_windows, window_words=settings.window_words)
    result = map_texts(remove_windows, _RESULT_SCHEMA, F.col("text"), F.col("marks"))
    return marked_docs.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def _aggregate_bitmaps(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Merge 64-bit pages per key into ``marks``, a sparse bitmap of flat ``page, bits`` pairs."""
    merged = pages.groupBy(*keys, "page").agg(F.bit_or("bits").alias("bits"))
    marks = F.flatten(F.collect_list(F.array("page", "bits")))
    return merged.groupBy(*keys).agg(marks.alias("marks"))


def _decode_bitmap(marks: list[int]) -> np.ndarray:
    pages = np.array(marks[::2], np.int64)
    bits = np.array(marks[1::2], "<i8")
    positions = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    return pages[positions >> 6] * 64 + (positions & 63)


def _group_count(df: DataFrame, total_size: int | None, group_size: int) -> int:
    """Return the number of groups needed, rounded up to a multiple of the task count."""
    n_tasks = task_count(df.sparkSession)
    return n_tasks * math.ceil((total_size or 1) / (group_size * n_tasks))


def _group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Assign numbered groups to tasks round-robin to avoid the skew of hash partitioning."""
    n_tasks = task_count(df.sparkSession)
    assigned = df.withColumn("task", (F.col(group_col) % n_tasks).cast("int"))
    return assigned.repartitionById(n_tasks, F.col("task")).groupBy("task", group_col)


def _find_shared_runs(docs: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Return a bitmap entry for each run whose anchor occurs more than once.

    Representative runs of a hot anchor also include the anchor and its occurrence count.
    """
    total_bytes = docs.agg(F.sum(F.length("text"))).first()[0]
    n_buckets = _group_count(docs, total_bytes, settings.bucket_bytes)

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], settings.bucket_bytes):
                yield _anchors_by_bucket(
                    batch[row_slice], n_buckets, settings.window_words
                )

    def compare_bucket(bucket: pa.Table) -> pa.Table:
        return _compare_anchors(bucket, settings.hot_runs)

    schema = "bucket long, anchor array<long>, doc_id array<long>, run array<int>, copies array<int>"
    buckets = _group_round_robin(docs.mapInArrow(bucket_anchors, schema), "bucket")
    return buckets.applyInArrow(
        compare_bucket, "doc_id long, page long, bits long, hot long, copies long"
    )


def _anchors_by_bucket(
    batch: pa.RecordBatch, n_buckets: int, window_words: int
) -> pa.RecordBatch:
    """Group a batch's anchor runs into one row of list columns per bucket.

    The first run of each anchor is bucketed by anchor, with ``copies`` set to its count in the
    batch. Later runs are already known to be shared, so they get zero and are distributed evenly.
    """
    chunks = []
    for row_slice in slice_by_bytes(batch["text"]):
        doc_words = [text.split() for text in batch["text"][row_slice].to_pylist()]
        runs = compute_anchor_runs(doc_words, window_words)
        chunks.append(
            [
                runs.anchors,
                batch["doc_id"][row_slice].to_numpy()[runs.rows],
                runs.numbers,
            ]
        )
    anchors, doc_ids, run_ids = np.hstack(chunks)
    _, first_indices, counts = np.unique(anchors, return_index=True, return_counts=True)
    copies = np.zeros(len(anchors), np.int32)
    copies[first_indices] = counts
    bucket_ids = np.where(copies, anchors, np.arange(len(anchors)) // 64) % n_buckets
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    columns = {
        "anchor": anchors,
        "doc_id": doc_ids,
        "run": np.int32(run_ids),
        "copies": copies,
    }
    offsets = np.append(0, np.cumsum(bucket_sizes))
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": unique_buckets, **list_cols})


def _compare_anchors(bucket: pa.Table, hot_threshold: int) -> pa.Table:
    anchors, doc_ids, run_ids, copies = (
        bucket[name].combine_chunks().flatten().to_numpy().astype(np.int64, copy=False)
        for name in ("anchor", "doc_id", "run", "copies")
    )
    group_ids = np.unique_inverse(anchors).inverse_indices
    anchor_counts = np.bincount(group_ids, copies).astype(np.int64)[group_ids]
    is_shared = (copies == 0) | (anchor_counts > 1)
    is_cold = anchor_counts[is_shared] <= hot_threshold
    return pa.table(
        {
            "doc_id": doc_ids[is_shared],
            "page": run_ids[is_shared] >> 6,
            "bits": 1 << (run_ids[is_shared] & 63),
            "hot": pa.array(anchors[is_shared], mask=is_cold),
            "copies": pa.array(anchor_counts[is_shared], mask=is_cold),
        }
    )


def _extract_passages(
    docs: DataFrame, shared_runs: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Extract the passages of all shared runs and assign each to a shard."""
    n_shards = _group_count(docs, shared_runs.count(), settings.shard_runs)
    ranked_anchors = (
        shared_runs.select("hot", "copies")
        .dropna()
        .distinct()
        .orderBy(F.desc("copies"), "hot")
    )
    hot_anchors = ranked_anchors.limit(MAX_HOT_ANCHORS).toArrow()["hot"].to_numpy()
    hot_broadcast = docs.sparkSession.sparkContext.broadcast(hot_anchors)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extractor = _PassageExtractor(
                hot_broadcast.value, n_shards, settings.window_words
            )
            sorted_batch = batch.sort_by("doc_id")
            yield from (
                extractor.cut(sorted_batch[row_slice])
                for row_slice in slice_by_bytes(sorted_batch["text"])
            )

    candidates = join_lookup(
        docs, _aggregate_bitmaps(shared_runs, ["doc_id"]), ["doc_id"]
    )
    return candidates.mapInArrow(extract_partition, _PASSAGES_SCHEMA)


class _PassageExtractor:
    """Extract passages from documents, which must arrive in ascending id order.

    A hot window already seen in an earlier document is a known duplicate and gets a null passage.
    """

    def __init__(self, hot: np.ndarray, shards: int, window_words: int) -> None:
        self._hot = hot
        self._shards = shards
        self._size = window_words
        self._first_holder: dict[bytes, int] = {}

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_words = [text.split() for text in batch["text"].to_pylist()]
        runs = compute_anchor_runs(doc_words, self._size)
        run_offsets = np.searchsorted(runs.rows, np.arange(len(doc_words) + 1))
        is_shared = np.zeros(len(runs.rows), bool)
        for row, run_ids in enumerate(map(_decode_bitmap, batch["marks"].to_pylist())):
            doc_mask = is_shared[run_offsets[row] : run_offsets[row + 1]]
            doc_mask[run_ids[run_ids < len(doc_mask)]] = True

        doc_ids = batch["doc_id"].to_pylist()
        locations = []
        passages = []
        hot_flags = np.isin(runs.anchors[is_shared], self._hot).tolist()
        fields = (field[is_shared].tolist() for field in runs)
        for is_hot, row, start, n_windows, anchor in zip(hot_flags, *fields):
            if not is_hot:
                locations += anchor % self._shards, row, start
                passages.append(
                    b" ".join(
                        doc_words[row][start : start + n_windows + self._size - 1]
                    )
                )
                continue
            for offset in range(start, start + n_windows):
                window = b" ".join(doc_words[row][offset : offset + self._size])
                is_new = self._holder(window, doc_ids[row]) == doc_ids[row]
                shard_key = (
                    xxhash.xxh3_64_intdigest(window)
                    if is_new
                    else doc_ids[row] + offset // 64
                )
                locations += shard_key % self._shards, row, offset
                passages.append(window if is_new else None)
        shard_ids, row_indices, starts = np.array(locations, np.int64).reshape(-1, 3).T
        doc_keys = {
            name: batch[name].take(row_indices) for name in ("doc_id", "version")
        }
        return pa.record_batch(
            {
                "shard": shard_ids,
                **doc_keys,
                "start": starts,
                "passage": pa.array(passages, pa.binary()),
            }
        )

    def _holder(self, window: bytes, doc_id: int) -> int:
        if len(self._first_holder) >= MAX_CACHED_WINDOWS:
            self._first_holder.clear()
        return self._first_holder.setdefault(window, doc_id)


def _find_shard_repeats(shard: pa.Table, window_words: int) -> pa.Table:
    """Return bitmap pages marking the start offset of each duplicate window in a shard."""
    passages = shard["passage"].combine_chunks()
    needs_search = passages.is_valid().to_numpy(zero_copy_only=False)
    doc_ids = shard["doc_id"].to_numpy()
    bits = np.ones(len(shard), np.uint64)
    bits[needs_search] = find_repeated_windows(
        passages.drop_null(), doc_ids[needs_search], window_words
    )
    page, shift = np.divmod(shard["start"].to_numpy(), 64)
    shift = shift.astype(np.uint64)
    page_bits = np.array([bits << shift, bits >> 64 - shift]).view(np.int64)
    page_offsets, rows = np.nonzero(page_bits)
    doc_keys = {name: shard[name].take(rows) for name in ("doc_id", "version")}
    return pa.table(
        {
            **doc_keys,
            "page": page[rows] + page_offsets,
            "bits": page_bits[page_offsets, rows],
        }
    )


def _remove_marked_windows(
    text: bytes, marks: list[int] | None, window_words: int
) -> tuple:
    words = text.split()
    if not marks:
        return len(words), 0, [], b" ".join(words)
    window_starts = np.sort(_decode_bitmap(marks))
    gaps = np.diff(window_starts) > window_words
    starts = window_starts[np.append(True, gaps)].tolist()
    ends = (window_starts[np.append(gaps, True)] + window_words).tolist()
    kept_words = [
        word
        for low, high in zip([0, *ends], [*starts, None])
        for word in words[low:high]
    ]
    return (
        len(words),
        len(words) - len(kept_words),
        list(zip(starts, ends)),
        b" ".join(kept_words),
    )
