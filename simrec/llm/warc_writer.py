"""Write pages as uncompressed WARC 1.1 archives with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.llm.texts import to_utf8_bytes
from simrec.operators.joins import join_lookup

MIN_REVISIT_BYTES = 100

# The WARC standard's profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to ``output_dir``, which must not exist.

    Among identical payloads of at least ``min_revisit_bytes``, rows with the smallest id become
    responses and the rest become revisits that refer to them. If no duplicate has an id, all are
    responses. Null ``html`` becomes an empty payload, a null id or URL omits its header, and line
    breaks in URLs are percent-encoded. Spark's own writer commits the output, so a failed task
    leaves no partial files.
    """
    payloads = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    payloads = payloads.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.length("payload")}
    )
    by_digest = payloads.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    joined = join_lookup(
        payloads, originals.filter("copies > 1").drop("copies"), ["digest"], "left"
    )
    is_duplicate = ~F.col("page_id").eqNullSafe(F.col("original"))
    records = joined.withColumn("original", F.when(is_duplicate, F.col("original")))
    record_text = _record(captured_at or datetime.now(UTC))
    records.select(record_text).write.text(
        output_dir, compression="none", lineSep="\r\n\r\n"
    )


def _record(captured_at: datetime) -> Column:
    is_revisit = F.isnotnull("original")
    http_header = _head(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    target_uri = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_head("WARC/1.1", fields), http_header, body)


def _head(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    return F.concat(
        F.lit("<urn:page:"), F.concat_ws(":", page_id_col, "digest"), F.lit(">")
    )
