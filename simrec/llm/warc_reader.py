"""Parallel reader for plain or gzipped WARC archives of any size, with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from an archive embedded in a payload.
Each task therefore first reports every candidate record offset in its byte range, along with the
offset at which that record chain exits the range. Pointer jumping from the start of each file then
keeps only reachable offsets, which identifies each range's first record. No payload is shuffled.
"""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from simrec.errors import require_positive
from simrec.llm.kernels.warc_ranges import (
    HEADER_TERMINATOR,
    ByteRange,
    Record,
    open_range,
    parse_header_fields,
)
from simrec.operators.joins import join_lookup
from simrec.runtime import hash_repartition, stage

RANGE_BYTES = 8 << 20

_RECORDS_SCHEMA = """path string, offset long, record_type string, page_id long, url string,
    refers_to long, payload_bytes long, payload_digest string, headers map<string, string>,
    payload binary"""


class CorruptArchiveError(ValueError):
    """Raised when a file is not a contiguous sequence of records from start to end."""


def read_warc(
    spark: SparkSession,
    input_dir: str,
    range_bytes: int = RANGE_BYTES,
    *,
    with_payloads: bool = True,
) -> DataFrame:
    """Read one row per record from the files in ``input_dir``, which executors open with PyArrow.

    The columns are ``path, offset, record_type, page_id, url, refers_to, payload_bytes,
    payload_digest, headers, payload``. Size and SHA-256 are computed from the bytes read. Revisit
    records have a null payload and take both values from their headers. Compressed files must have
    one gzip member per record, as the standard recommends. Files that do not, or that are truncated
    or corrupt, raise ``CorruptArchiveError`` instead of silently dropping records.
    """
    require_positive(range_bytes=range_bytes)
    files = spark.read.format("binaryFile").load(input_dir).select("path", "length")
    files = stage(files.where("length > 0"))
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = hash_repartition(
        files.select("path", starts.alias("offset")), "path", "offset"
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def find_exit_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, _, byte_range in _open_ranges(batches, range_bytes):
            offsets, targets = byte_range.exits()
            columns = [pa.repeat(path, len(offsets)), offsets, targets]
            yield pa.record_batch(columns, names=["path", "offset", "target"])

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, first_offset, byte_range in _open_ranges(batches, range_bytes):
            for records in _batch_records(
                byte_range.records(first_offset), range_bytes
            ):
                rows = [_row(path, record, with_payloads) for record in records]
                yield pa.RecordBatch.from_pylist(rows, schema)

    exits = stage(
        ranges.mapInArrow(find_exit_offsets, "path string, offset long, target long")
    )
    first_offsets = _find_first_record_offsets(files, exits, range_bytes)
    return hash_repartition(first_offsets, "path", "offset").mapInArrow(
        read_records, _RECORDS_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id, url, html`` for every response and revisit record.

    Expects ``read_warc`` output with payloads. A revisit takes the payload of a response with the
    same SHA-256 digest, and has null ``html`` if there is none. Payloads are decoded as UTF-8, with
    invalid bytes replaced by U+FFFD.
    """
    join_key = ["payload_digest"]
    staged = stage(
        records.select("record_type", "page_id", "url", *join_key, "payload")
    )
    responses = staged.where("record_type = 'response'")
    revisits = staged.where("record_type = 'revisit'").drop("payload")
    revisited = join_lookup(
        responses, revisits.select(join_key).distinct(), join_key, "semi"
    )
    originals = revisited.select(*join_key, "payload").dropDuplicates(join_key)
    pages = responses.unionByName(join_lookup(revisits, originals, join_key, "left"))
    html = F.make_valid_utf8(F.col("payload").cast("string"))
    return pages.select("page_id", "url", html.alias("html"))


def _find_first_record_offsets(
    files: DataFrame, exits: DataFrame, range_bytes: int
) -> DataFrame:
    """Return ``path, offset`` of the first real record starting in each range, if any.

    After step ``n``, ``jumps`` spans ``2**n`` ranges and the first ``2**n`` offsets are reached.
    """
    keys = ["path", "offset"]
    reached = files.select("path", F.lit(0).cast("long").alias("offset"))
    referenced = exits.select("path", "target").toDF(*keys).unionAll(reached).distinct()
    jumps = stage(exits.join(referenced, keys, "semi"))
    max_file_bytes = files.agg(F.max("length")).first()[0] or 1
    for step in range(((max_file_bytes - 1) // range_bytes).bit_length()):
        if step:
            next_jumps = jumps.toDF("path", "target", "beyond")
            doubled = jumps.join(next_jumps, ["path", "target"]).select(*keys, "beyond")
            jumps = stage(doubled.toDF(*keys, "target"))
        reached = stage(
            reached.unionAll(reached.join(jumps, keys).select("path", "target"))
        )

    boundaries = reached.join(jumps, keys, "left").join(files, "path")
    reaches_eof = boundaries.where(
        F.col("length").isin(F.col("offset"), F.col("target"))
    )
    if corrupt_file := files.join(reaches_eof, "path", "anti").first():
        raise CorruptArchiveError(
            f"{corrupt_file.path} is not a complete chain of WARC records"
        )
    return boundaries.where(F.col("offset") < F.col("length")).select(*keys)


def _open_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[tuple[str, int, ByteRange]]:
    """Yield each ``path, offset`` with a ``ByteRange`` from that offset to the end of its range."""
    for batch in batches:
        for path, offset in zip(batch["path"].to_pylist(), batch["offset"].to_pylist()):
            with _open(path) as file:
                end = min((offset // range_bytes + 1) * range_bytes, file.size())
                yield path, offset, open_range(file, offset, end)


def _open(path: str) -> pa.NativeFile:
    """Open a Hadoop path, which unlike a URI is not percent-encoded."""
    scheme, authority, name = re.fullmatch(
        "([^:]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    filesystem, root = FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority or ''}/"
    )
    return filesystem.open_input_file(root.rstrip("/") + name)


def _batch_records(
    records: Iterator[Record], batch_bytes: int
) -> Iterator[list[Record]]:
    """Yield batches exceeding ``batch_bytes`` by at most one record, at any compression ratio."""
    batch, size = [], 0
    for record in records:
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(record)
        size += len(record.block)
    yield batch


def _row(path: str, record: Record, with_payload: bool) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(HEADER_TERMINATOR)
    if fields.get("warc-type") == "revisit":
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        size = _parse_int(parse_header_fields(http_header).get("content-length"))
        payload = None
        digest = digest if algorithm == "sha256" else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "path": path,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "headers": fields,
        "payload": payload if with_payload else None,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"\s*-?[0-9]{1,19}\s*", value) else None
