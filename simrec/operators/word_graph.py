"""Build a word co-occurrence graph for each document.

Documents are (doc_id, sentences, title) rows: ``sentences`` holds word lists that context windows
never cross, and ``title`` holds the distinct title words. Documents are partitioned by ``doc_id``
once, so building, weighting and ranking their graphs needs no further shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from simrec.errors import require_positive
from simrec.functions import tagged_text
from simrec.operators.joins import join_lookup
from simrec.operators.kernels.graphs import GraphBatch, iter_graph_batches
from simrec.runtime import hash_repartition

WINDOW = 5
TITLE_WEIGHT = 10.0

# Longer sentences are split into chunks of this many words, plus overlap, before window expansion.
CHUNK_WORDS = 1000


def build_noun_documents(
    descriptions: DataFrame,
    *,
    title: str | None = None,
    by_sentence: bool = False,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Build documents from the nouns in POS-tagged descriptions (doc_id, pos_text).

    ``title`` names an optional title column, and ``keep`` lists extra columns to pass through.
    """
    text = F.col("pos_text")
    nouns = (
        tagged_text.nouns_by_sentence(text)
        if by_sentence
        else F.array(tagged_text.nouns(text))
    )
    title_words = F.array_distinct(
        tagged_text.pieces(F.col(title) if title else F.lit(""))
    )
    parsed_columns = [nouns.alias("sentences"), title_words.alias("title")]
    return descriptions.select("doc_id", *parsed_columns, *keep)


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Return the number of documents containing each word as (word, df), ignoring titles."""
    words = documents.select(
        F.explode(F.array_distinct(F.flatten("sentences"))).alias("word")
    )
    return words.groupBy("word").agg(F.count("*").alias("df"))


def inverse_document_frequency(frequency: Column, num_documents: int) -> Column:
    """Return ``ln(num_documents / (1 + frequency))``, negative for a word in every document."""
    return F.ln(num_documents / (1.0 + F.coalesce(frequency, F.lit(0))))


def build_word_nodes(
    documents: DataFrame, window: int = WINDOW, title_weight: float = TITLE_WEIGHT
) -> DataFrame:
    """Return one node per document and distinct word, including isolated nodes.

    Words are linked if they co-occur within a ``window`` or both appear in the title. Columns:
    doc_id, word, links (the adjacency list), position_weight, degree and neighbor_weight (the sum
    of the linked words' position weights).
    """
    require_positive(window=window, title_weight=title_weight)
    contexts = _extract_word_contexts(hash_repartition(documents, "doc_id"), window)
    linked_words = F.array_except(
        F.flatten(F.collect_list("around")), F.array("word", F.lit(None))
    )
    grouped = contexts.groupBy("doc_id", "word")
    nodes = grouped.agg(linked_words.alias("links"), F.first("title").alias("title"))
    is_title_word = F.array_contains("title", F.col("word"))
    degree = F.size("links")
    num_title_links = F.size(F.array_intersect("links", "title"))
    node_metrics = {
        "position_weight": F.when(is_title_word, title_weight).otherwise(1.0),
        "degree": degree.cast("long"),
        "neighbor_weight": degree + num_title_links * (title_weight - 1.0),
    }
    return nodes.withColumns(node_metrics).drop("title")


def merge_edges_by_group(
    nodes: DataFrame, groups: DataFrame, group_column: str
) -> DataFrame:
    """Union the document graphs of each group into distinct (group, src, dst) edges.

    ``groups`` has (doc_id, group) rows. A word isolated in any document also gets a null ``dst``.
    """
    nodes_with_group = join_lookup(nodes, groups, ["doc_id"])
    return nodes_with_group.selectExpr(
        group_column, "word AS src", "explode_outer(links) AS dst"
    ).distinct()


def map_graphs(
    nodes: DataFrame, key: str, compute: Callable[[GraphBatch], list], columns_ddl: str
) -> DataFrame:
    """Apply ``compute`` to batches of graphs built from ``nodes`` (key, word, links).

    ``compute`` returns arrays for ``key`` and ``columns_ddl``. Each graph must fit in task memory.
    """
    schema = StructType.fromDDL(f"{key} {dict(nodes.dtypes)[key]}, {columns_ddl}")

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for graphs in iter_graph_batches(batches, key):
            yield pa.record_batch(compute(graphs), names=schema.names)

    return (
        hash_repartition(nodes, key)
        .sortWithinPartitions(key)
        .mapInArrow(map_partition, schema)
    )


def _extract_word_contexts(documents: DataFrame, window: int) -> DataFrame:
    """Return each word occurrence and its context words as (doc_id, title, word, around).

    Occurrences in a chunk overlap appear twice but add no extra edges. A null chunk is the title.
    """
    chunk_starts = f"sequence(1, greatest(size(sentence), 1), {CHUNK_WORDS})"
    sentence_chunks = f"transform({chunk_starts}, at -> slice(sentence, at, {CHUNK_WORDS + window - 1}))"
    chunks = f"array_append(flatten(transform(sentences, sentence -> {sentence_chunks})), NULL)"
    context_words = ", ".join(
        f"get(stretch, at + {offset})" for offset in range(1 - window, window)
    )
    text_contexts = f"transform(stretch, (word, at) -> struct(word, array({context_words}) AS around))"
    title_contexts = "transform(title, word -> struct(word, title AS around))"
    exploded = documents.selectExpr("doc_id", "title", f"explode({chunks}) AS stretch")
    return exploded.selectExpr(
        "doc_id", "title", f"inline(coalesce({text_contexts}, {title_contexts}))"
    )
