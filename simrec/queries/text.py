"""Queries for tokens, word statistics and word graphs from POS-tagged descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions import tagged_text
from simrec.operators import word_graph
from simrec.operators.catalog import with_all_app_names
from simrec.operators.link_weights import build_weighted_edges, with_weight_inputs
from simrec.operators.vocabulary import build_vocabulary
from simrec.plans.imported import read_well_formed_word_vectors
from simrec.queries.standard import (
    FULL_MIX,
    TAGGING_DAY,
    build_titled_documents,
    count_words,
)
from simrec.sources.warehouse import Warehouse


def parse_named_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract words and nouns, returning one row per description and catalog app name."""
    warehouse = Warehouse(spark, data_dir)
    text = F.col("pos_text")
    catalog = warehouse.snapshot("app_catalog", TAGGING_DAY)
    return with_all_app_names(warehouse.descriptions(), catalog).select(
        "doc_id",
        "app_name",
        tagged_text.words(text).alias("words"),
        tagged_text.nouns(text).alias("nouns"),
    )


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that meet the minimum training count, indexed by descending frequency."""
    vocabulary = build_vocabulary(count_words(Warehouse(spark, data_dir)))
    return vocabulary.withColumnRenamed("item", "word")


def noun_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and inverse document frequency of each noun."""
    descriptions = Warehouse(spark, data_dir).descriptions()
    idf = word_graph.inverse_document_frequency(F.col("df"), descriptions.count())
    documents = word_graph.build_noun_documents(descriptions)
    return word_graph.document_frequencies(documents).withColumn("idf", idf)


def noun_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description's edges, in both directions, for nouns co-occurring in a window."""
    descriptions = Warehouse(spark, data_dir).descriptions()
    nodes = word_graph.build_word_nodes(word_graph.build_noun_documents(descriptions))
    return nodes.selectExpr("doc_id", "word AS src", "explode(links) AS dst")


def title_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word nodes of each description and its title, with weights and degrees."""
    nodes = word_graph.build_word_nodes(
        build_titled_documents(Warehouse(spark, data_dir))
    )
    return nodes.select(
        "doc_id", "word", "position_weight", "degree", "neighbor_weight"
    )


def graph_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's weight under the four weighting schemes, plus the combined weight."""
    warehouse = Warehouse(spark, data_dir)
    documents = build_titled_documents(warehouse)
    vectors = read_well_formed_word_vectors(warehouse)
    nodes = with_weight_inputs(
        word_graph.build_word_nodes(documents), documents, FULL_MIX, vectors
    )
    return build_weighted_edges(nodes, "doc_id", FULL_MIX)
