"""Queries that run each corpus operator with production settings, given ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``pages``, ``labels`` and ``benchmark`` Parquet tables.
The results are reports: text and span outputs are summarized with counts and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm import html_extraction, pii, toxicity
from simrec.llm.decontamination import find_contamination
from simrec.llm.html_examples import generate_example_pages
from simrec.llm.packing import pack_pieces, tokenize_into_pieces
from simrec.llm.pii_patterns import BASE_KINDS
from simrec.llm.quality import evaluate_quality
from simrec.llm.simhash import near_duplicate_components
from simrec.llm.substring_dedup import remove_repeated_passages
from simrec.llm.token_counts import count_tokens
from simrec.llm.warc_reader import read_warc
from simrec.llm.warc_writer import write_warc
from simrec.runtime import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

TOXICITY_CATEGORIES = ("insult", "other_abuse", "toxic")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, *, with_ids: bool = False
) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a training sequence."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids=with_ids
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS)
    return packed if with_ids else packed.drop("ids")


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train the toxicity classifier chain on a sample of the labelled documents."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    sample = toxicity.sample_labelled_documents(documents, labels, ["toxic"])
    return toxicity.train_chain(toxicity.split_toxic_label(sample), TOXICITY_CATEGORIES)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = near_duplicate_components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted article text and its length in characters."""
    tree = html_extraction.train_block_tree(
        html_extraction.label_blocks(generate_example_pages(spark))
    )
    extracted = html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), tree
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction and per-category probabilities."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(documents, train_toxicity_chain(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory and read back the record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, base span digest and full PII span list."""
    documents = read_table(spark, data_dir, "documents")
    detections = pii.detect_pii(documents, pii.train_span_classifier(documents))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and failed rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "broken_rules")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and its deduplicated text's digest."""
    result = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
