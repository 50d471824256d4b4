"""Helpers for running Python UDFs on size-bounded slices of text and updating text columns."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a column as UTF-8, treating null as empty and replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).cast(
        "binary"
    )


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices that exceed ``size`` bytes by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_slices(
    fn_factory: Callable[[], Callable[..., Sequence]],
    result_type: str,
    texts: Column,
    *extra_cols: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to ``texts`` and ``extra_cols``, one slice of rows at a time.

    ``fn_factory`` runs once per task. It returns a function that takes a list of values per column
    and returns one result per row.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_fn = fn_factory()
        for batch in batches:
            columns = batch.flatten()
            results = (
                slice_fn(*(column[row_slice].to_pylist() for column in columns))
                for row_slice in slice_by_bytes(columns[0], size)
            )
            yield pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.struct(texts, *extra_cols)
    )


def map_texts(
    row_fn: Callable, result_type: str, texts: Column, *extra_cols: Column
) -> Column:
    """Return a column that evaluates ``row_fn(text, *extra_cols)`` for each row."""

    def compute_slice(*columns: list) -> list:
        return list(map(row_fn, *columns))

    return map_slices(lambda: compute_slice, result_type, texts, *extra_cols)


def replace_text(documents: DataFrame, new_text: Column) -> DataFrame:
    """Update ``text``, and ``n_chars`` if present, in rows where ``new_text`` is not null."""
    updates = {"text": F.coalesce(new_text, "text")}
    if "n_chars" in documents.columns:
        length = F.length(new_text).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return documents.withColumns(updates)
