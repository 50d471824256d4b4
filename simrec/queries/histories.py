"""Queries that build histories, vocabularies, sentences and co-occurrence counts from events."""

from pyspark.sql import DataFrame, SparkSession

from simrec.operators import vocabulary
from simrec.operators.behavior import device_installs, store_installs
from simrec.operators.cooccurrence import context_pairs, cooccurring_items
from simrec.operators.corpus import Corpus, build_history_corpus
from simrec.operators.histories import build_histories
from simrec.operators.neighbors import DEFAULT_TOP_K
from simrec.operators.skipgram import TrainingSettings
from simrec.queries.standard import ALL_HISTORY, ROLLING_DAYS, read_all_installs
from simrec.runtime import checkpoint
from simrec.sources.warehouse import Warehouse


def _build_install_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    installs = read_all_installs(spark, data_dir)
    return build_history_corpus(
        installs, vocabulary.build_vocabulary(vocabulary.count_items(installs))
    )


def device_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each install with its position in the device's history."""
    return (
        build_histories(read_all_installs(spark, data_dir))
        .positions()
        .toDF("imei", "pos", "pak_id")
    )


def store_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store user's installed packages per segment, ordered by event time."""
    events = checkpoint(store_installs(Warehouse(spark, data_dir), ROLLING_DAYS))
    return (
        build_histories(events, ["segment", "user_id"])
        .whole()
        .toDF("segment", "umid", "items")
    )


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packages that meet the minimum install count, indexed by descending frequency."""
    counts = vocabulary.count_items(read_all_installs(spark, data_dir))
    return vocabulary.build_vocabulary(counts).withColumnRenamed("item", "pak_id")


def drop_rare_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter install events to packages with more than 20 installs."""
    filtered = vocabulary.drop_rare_item_events(
        read_all_installs(spark, data_dir), more_than=20
    )
    return filtered.selectExpr(
        "user_id AS imei", "item AS pak_id", "event_time AS oper_time"
    )


def encoded_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode device histories as training sentences of vocabulary indices."""
    return _build_install_corpus(spark, data_dir).sentences.toDF(
        "imei", "chunk", "idxs"
    )


def context_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of packages co-occurs within a context window."""
    return context_pairs(
        _build_install_corpus(spark, data_dir), TrainingSettings.window
    )


def cooccurrence_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank similar packages by co-occurrence, a baseline that needs no training or random seed."""
    neighbors = cooccurring_items(
        _build_install_corpus(spark, data_dir), TrainingSettings.window, DEFAULT_TOP_K
    )
    return neighbors.withColumnRenamed("item", "pak_id")


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-segment statistics for the daily external job's training corpus."""
    events = device_installs(Warehouse(spark, data_dir), ALL_HISTORY)
    column_mapping = {"users": "devices", "single_event_users": "single_event_devices"}
    return vocabulary.describe_corpus(events).withColumnsRenamed(column_mapping)


def min_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary size and install coverage for several minimum count thresholds."""
    counts = vocabulary.count_items(read_all_installs(spark, data_dir))
    min_counts = (1, 2, 5, 10, 20, 50, 100)
    return vocabulary.sweep_min_count(counts, min_counts, TrainingSettings.vector_size)
