"""Incremental keyword extraction from new and updated package descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from simrec.functions.lists import collect_in_order
from simrec.operators.catalog import latest_descriptions
from simrec.operators.keywords import KEYWORD_COUNT, extract_keywords
from simrec.operators.word_graph import build_noun_documents
from simrec.runtime import checkpoint
from simrec.sinks.keyed_table import NUM_BUCKETS, KeyedTable


def keywords_table(
    spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Return the table maintained by ``track_keywords``."""
    schema = "pak_id string, doc_id bigint, keywords array<string>"
    return KeyedTable(spark, folder, schema, ["pak_id"], buckets)


def track_keywords(
    descriptions: DataFrame, table: KeyedTable, count: int = KEYWORD_COUNT
) -> DataStreamWriter:
    """Maintain the keywords of each package's latest description (highest ``doc_id``).

    A description that arrives after a newer one is dropped before any text is parsed.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        stored = table.look_up(batch, before=batch_id).selectExpr(
            "pak_id", "doc_id AS stored_id"
        )
        joined = latest_descriptions(batch).join(stored, "pak_id", "left")
        newer = checkpoint(joined.filter("stored_id IS NULL OR doc_id > stored_id"))
        keywords_by_doc = extract_keywords(build_noun_documents(newer), count).groupBy(
            "doc_id"
        )
        keyword_lists = keywords_by_doc.agg(
            collect_in_order("word", "rank").alias("keywords")
        )
        updates = newer.join(keyword_lists, "doc_id", "left")
        table.upsert(
            updates.withColumn("keywords", F.coalesce("keywords", F.array())), batch_id
        )

    return descriptions.writeStream.foreachBatch(upsert_batch)
