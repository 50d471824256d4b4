"""Keyword extraction, and document content vectors built by summing keyword vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.functions.lists import collect_in_order
from simrec.functions.vectors import add_scaled, is_well_formed
from simrec.operators.joins import join_lookup
from simrec.operators.link_weights import UNIFORM_MIX, EdgeWeightMix, with_weight_inputs
from simrec.operators.ranking import round_score, top_k_per_group
from simrec.operators.textrank import TextRankSettings, rank_graphs, rank_small_graphs
from simrec.operators.word_graph import (
    TITLE_WEIGHT,
    WINDOW,
    merge_edges_by_group,
    build_word_nodes,
)

KEYWORD_COUNT = 4

# Scores that are equal to this many decimal places are treated as ties.
SCORE_DECIMALS = 8


@dataclass(frozen=True)
class KeywordSettings:
    """Settings for word graph construction, edge weighting and ranking."""

    window: int = WINDOW
    title_weight: float = TITLE_WEIGHT
    mix: EdgeWeightMix = UNIFORM_MIX
    ranking: TextRankSettings = TextRankSettings()

    def __post_init__(self):
        require_positive(window=self.window, title_weight=self.title_weight)


def score_words(
    documents: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
    word_vectors: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, word, score, iterations) with each word's TextRank within its document."""
    nodes = build_word_nodes(documents, settings.window, settings.title_weight)
    nodes = with_weight_inputs(nodes, documents, settings.mix, word_vectors)
    return rank_small_graphs(nodes, "doc_id", settings.ranking, settings.mix)


def extract_keywords(
    documents: DataFrame,
    count: int = KEYWORD_COUNT,
    settings: KeywordSettings = KeywordSettings(),
    word_vectors: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, rank, word, score) for the top ``count`` words of each document."""
    return select_top_words(
        score_words(documents, settings, word_vectors), "doc_id", count
    )


def group_keywords(
    documents: DataFrame, groups: DataFrame, group_col: str, count: int
) -> DataFrame:
    """Return (group_col, rank, word, score) for the top ``count`` words of each group.

    ``groups`` (doc_id, group_col) assigns documents to groups, each ranked as one merged graph.
    """
    edges = merge_edges_by_group(build_word_nodes(documents), groups, group_col)
    return select_top_words(rank_graphs(edges, group_col), group_col, count)


def select_top_words(scores: DataFrame, key: str, count: int) -> DataFrame:
    """Return (key, rank, word, score) for the top ``count`` words of each graph.

    Words are ranked by score rounded to eight decimal places, with ties broken by word.
    """
    order_by = [round_score("score", SCORE_DECIMALS).desc(), "word"]
    return top_k_per_group(scores, [key], order_by, count).select(
        key, "rank", "word", "score"
    )


def build_content_vectors(
    documents: DataFrame, keywords: DataFrame, word_vectors: DataFrame, size: int
) -> DataFrame:
    """Return (doc_id, used, vector) with the sum of each document's keyword vectors.

    Keywords without a well-formed vector in ``word_vectors`` (item, vector) are skipped; ``used``
    counts the rest. Documents with no usable keywords get a zero vector.
    """
    valid_vectors = word_vectors.filter(is_well_formed(F.col("vector"), size))
    keyword_vectors = join_lookup(
        keywords, valid_vectors.selectExpr("item AS word", "vector"), ["word"]
    )
    vectors_by_doc = keyword_vectors.groupBy("doc_id").agg(
        collect_in_order("vector", "word").alias("terms")
    )
    all_docs = documents.select("doc_id").join(vectors_by_doc, "doc_id", "left")
    vectors = F.coalesce("terms", F.array())
    zero_vector = F.array_repeat(F.lit(0.0), size)
    vector_sum = F.aggregate(
        vectors, zero_vector, lambda acc, vector: add_scaled(acc, 1.0, vector)
    )
    return all_docs.select(
        "doc_id", F.size(vectors).alias("used"), vector_sum.alias("vector")
    )


def compute_keyword_coverage(
    keywords: DataFrame,
    word_counts: DataFrame,
    word_vectors: DataFrame,
    size: int,
    min_count: int,
) -> DataFrame:
    """Return each keyword's document count, occurrence count and vector availability.

    ``trainable`` flags words that meet ``min_count``; ``imported`` flags those with a well-formed
    imported vector.
    """
    doc_counts = keywords.groupBy(F.col("word").alias("item")).agg(
        F.count("*").alias("descriptions")
    )
    imported = word_vectors.select(
        "item", is_well_formed(F.col("vector"), size).alias("imported")
    )
    joined = doc_counts.join(word_counts, "item").join(imported, "item", "left")
    return joined.select(
        F.col("item").alias("word"),
        "descriptions",
        F.col("cnt").alias("occurrences"),
        (F.col("cnt") >= min_count).alias("trainable"),
        F.coalesce("imported", F.lit(False)).alias("imported"),
    )
