"""Pack tokenized documents into as few training sequences as possible.

Pieces of equal length are interchangeable, so one bin-packing plan is computed for the whole
corpus from its length histogram, which has at most ``capacity`` rows. Each piece is then assigned
a slot by rank. Sharding does not reduce packing efficiency, and no text is shuffled.
"""

import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.llm.byte_bpe import Encoder
from simrec.llm.kernels.bin_completion import BinPattern, complete_bins
from simrec.llm.texts import map_texts, to_utf8_bytes
from simrec.operators.ranking import with_row_index
from simrec.runtime import create_local_df, stage

SEARCH_STEPS = 3_000_000

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
_PIECES_SCHEMA = (
    "array<struct<piece int, start long, length long, ids_crc32 long, ids binary>>"
)
_SLOTS_SCHEMA = (
    "length long, first_rank long, pieces long, each long, first_sequence long, at long"
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, ids``. Only a document's first piece may be
    shorter than ``capacity``. ``ids`` holds little-endian uint32 values, or null if ``with_ids``
    is false. A null or empty text yields only ``eos_id``. Each row is treated as a separate
    document, regardless of its ``doc_id``.
    """
    require_positive(capacity=capacity)
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    eos_bytes = eos_id.to_bytes(4, "little")

    def tokenize_and_split(text: bytes) -> list[tuple]:
        ids = (
            encoder.encode(text.decode()).astype("<u4", copy=False).tobytes()
            + eos_bytes
        )
        num_tokens = len(ids) // 4
        bounds = pairwise(
            [0, *range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)]
        )
        chunks = ((start, ids[4 * start : 4 * stop]) for start, stop in bounds)
        return [
            (
                index,
                start,
                len(chunk) // 4,
                zlib.crc32(chunk),
                chunk if with_ids else None,
            )
            for index, (start, chunk) in enumerate(chunks)
        ]

    pieces = documents.select(
        "doc_id",
        map_texts(tokenize_and_split, _PIECES_SCHEMA, to_utf8_bytes()).alias("pieces"),
    )
    return pieces.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int, search_steps: int = SEARCH_STEPS
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from ``tokenize_into_pieces``.

    Pieces are contiguous within a sequence. Bin completion improves on best fit for up to
    ``search_steps`` steps. This limits only the search effort: every piece is assigned. Pieces of
    equal length are assigned in ``doc_id`` order.
    """
    staged = stage(pieces.select(*_PIECE_COLUMNS))
    histogram = dict(staged.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must hold from 1 to {capacity} tokens")
    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    slots = create_local_df(
        pieces.sparkSession,
        _build_slots(complete_bins(counts, search_steps)),
        _SLOTS_SCHEMA,
    )

    # The input partition ID breaks ties so range partitioning can split heavily duplicated rows.
    sort_keys = ["length", "doc_id", "piece", "ids_crc32", "origin"]
    ranked = with_row_index(
        staged.withColumn("origin", F.spark_partition_id()), sort_keys, "rank"
    )
    joined = ranked.join(F.broadcast(slots), "length")
    joined = joined.withColumn("place", F.col("rank") - F.col("first_rank"))
    return joined.filter("place >= 0 AND place < pieces").select(
        *_PIECE_COLUMNS,
        F.expr("first_sequence + place DIV each").alias("sequence_id"),
        F.expr("at + place % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of ``sequence_id, ids, doc_ids, offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _build_slots(plan: list[BinPattern]) -> list[dict]:
    """Build one row per bin pattern and piece length, with the range of ranks assigned to it.

    ``each`` is the number of pieces of that length per bin.
    """
    slots, sequence_id = [], 0
    for lengths, num_bins in plan:
        offset = 0
        for length, per_bin in Counter(lengths).items():
            position = {"first_sequence": sequence_id, "at": offset}
            slots.append(
                {
                    "length": length,
                    "pieces": per_bin * num_bins,
                    "each": per_bin,
                    **position,
                }
            )
            offset += per_bin * length
        sequence_id += num_bins
    rank = 0
    for slot in sorted(slots, key=lambda slot: slot["length"]):
        slot["first_rank"] = rank
        rank += slot["pieces"]
    return slots
