import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest

from simrec.llm.warc_reader import CorruptArchiveError, read_warc, restore_pages
from simrec.llm.warc_writer import write_warc
from simrec.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import count_rows_by, prose, with_conflicting_columns
from tests.support import create_df

PAGE_SCHEMA = "page_id long, url string, html string"


def build_warc_record(block: str, content_length: int | None = None) -> str:
    size = len(block.encode()) if content_length is None else content_length
    return f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {size}\r\n\r\n{block}\r\n\r\n"


def build_gzip_member(block: bytes, compression_level: int = 6) -> bytes:
    header = build_warc_record("", len(block)).encode()[:-4]
    return gzip.compress(header + block + b"\r\n\r\n", compression_level)


# Fake WARC records to embed in payloads: a long sequence, one whose last record ends exactly
# where the enclosing record does, and one whose Content-Length extends far past the end of the file.
FAKE_RECORDS = [
    build_warc_record("forged") * 60,
    build_warc_record(build_warc_record("inner") * 9)[:-4],
    build_warc_record("x", 10**12),
]


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, configure, tmp_path
):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    duplicate_html = "é" * 50
    html_bodies = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        duplicate_html,
        "\r\n\r\n\0",
        prose("long", 9000),
        *FAKE_RECORDS,
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(html_bodies)]
    rows += [(100 + n, None, duplicate_html) for n in range(300)] + [
        rows[4],
        (None, "", duplicate_html),
    ]
    rows += [(-(2**63), "a\r\nContent-Length: 0\r\n\r\n" + "b" * 9000, "short")]
    archive_dir = str(tmp_path / "an archive%20")
    write_warc(
        with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)), archive_dir
    )

    expected = Counter()
    for page_id, url, html in rows:
        payload = (html or "").encode()
        is_duplicate = html == duplicate_html and page_id != 4
        record_fields = (
            ("revisit", 4, None) if is_duplicate else ("response", None, payload)
        )
        escaped_url = url and url.replace("\r\n", "%0D%0A")
        expected[
            page_id,
            escaped_url,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        ] += 1
    columns = (
        "page_id url payload_bytes payload_digest record_type refers_to payload".split()
    )
    for range_bytes in (1 << 20, 997):
        assert (
            count_rows_by(read_warc(spark, archive_dir, range_bytes), *columns)
            == expected
        )


@pytest.mark.parametrize("ranges", [2, 4, 5])
def test_reads_records_starting_at_range_boundaries(spark, tmp_path, ranges):
    (tmp_path / "a.warc").write_bytes(build_warc_record("block").encode() * ranges)
    record_size = len(build_warc_record("block"))
    actual = count_rows_by(
        read_warc(spark, str(tmp_path), record_size), "offset", "payload"
    )
    assert actual == Counter((n * record_size, b"block") for n in range(ranges))


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        (build_warc_record("abc") * 4)[:-6],
        "junk" + build_warc_record("a"),
        build_warc_record("a") + "x" + build_warc_record("b") * 3,
    ],
    ids=["cut short", "junk first", "junk between"],
)
def test_corrupt_archive_raises_error(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content.encode())
    with pytest.raises(CorruptArchiveError, match="bad.warc"):
        read_warc(spark, str(tmp_path), 150)


@pytest.mark.parametrize("range_bytes", [1 << 20, 4001])
def test_reads_compressed_and_uncompressed_files_together(spark, tmp_path, range_bytes):
    # Compression level 0 stores a block verbatim, so the fake gzip members appear in the raw file.
    fake_members = build_gzip_member(b"forged") * 200
    blocks = [
        b"",
        fake_members,
        random.Random(0).randbytes(40_000),
        b"\0" * 3_000_000,
        b"last",
    ]
    members = [
        build_gzip_member(block, 0 if block is fake_members else 6) for block in blocks
    ]
    assert fake_members in members[1]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "b.warc").write_bytes(build_warc_record("plain").encode())
    expected = Counter(
        [*zip(accumulate(map(len, members), initial=0), blocks), (0, b"plain")]
    )
    assert (
        count_rows_by(read_warc(spark, str(tmp_path), range_bytes), "offset", "payload")
        == expected
    )


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        (build_gzip_member(b"abc") * 2)[:-3],
        build_gzip_member(b"abc", 0).replace(b"abc", b"abd"),
        gzip.compress(build_warc_record("a").encode() * 2),
    ],
    ids=["cut short", "wrong checksum", "two records in a member"],
)
def test_corrupt_compressed_archive_raises_error(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(CorruptArchiveError, match="bad.warc.gz"):
        read_warc(spark, str(tmp_path))


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_restore_pages_resolves_revisit_records(
    spark, configure, tmp_path, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rows = [(n, f"http://example.org/{n}", prose(min(n, 5), 40)) for n in range(400)]
    rows += [(None, None, rows[0][2]), (400, "", ""), rows[1]]
    write_warc(create_df(spark, rows, PAGE_SCHEMA), str(tmp_path / "archive"))
    records_df = read_warc(spark, str(tmp_path / "archive"))
    assert count_rows_by(restore_pages(records_df)) == Counter(rows)
    assert count_rows_by(
        restore_pages(records_df.filter("page_id = 6")), "html"
    ) == Counter([(None,)])


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "empty"))
    records_df = read_warc(spark, str(tmp_path / "empty"))
    assert records_df.isEmpty() and restore_pages(records_df).isEmpty()
