"""Count items and build the vocabulary of those frequent enough to train on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import EmptyVocabularyError, VocabularyTooLargeError
from simrec.operators.joins import join_lookup
from simrec.operators.ranking import with_row_index

MIN_COUNT = 5

# A model stores two 4-byte weights per vector component.
BYTES_PER_COMPONENT = 8
MODEL_BYTES_LIMIT = 2147483647


def count_items(events: DataFrame) -> DataFrame:
    """Return the number of events per item as (item, cnt)."""
    return events.groupBy("item").agg(F.count("*").alias("cnt"))


def build_vocabulary(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return (item, cnt, idx) for items that reach ``min_count``, indexed by descending count."""
    return with_row_index(
        counts.filter(F.col("cnt") >= min_count), [F.desc("cnt"), "item"], "idx"
    )


def drop_rare_item_events(events: DataFrame, more_than: int) -> DataFrame:
    """Keep only events whose item occurs more than ``more_than`` times."""
    frequent_items = count_items(events).filter(F.col("cnt") > more_than).select("item")
    return join_lookup(events, frequent_items, ["item"], "left_semi").select(
        *events.columns
    )


def build_popularity_lists(vocabulary: DataFrame, count: int) -> DataFrame:
    """Return (item, rank, neighbor) with the ``count`` most frequent other items for each item."""
    top_items = [row.item for row in vocabulary.orderBy("idx").take(count + 1)]
    neighbors = F.slice(
        F.array_remove(F.lit(top_items).cast("array<string>"), F.col("item")), 1, count
    )
    exploded = vocabulary.select(
        "item", F.posexplode(neighbors).alias("at", "neighbor")
    )
    return exploded.selectExpr("item", "at + 1 AS rank", "neighbor")


def check_trainable(vocabulary_size: int, vector_size: int) -> None:
    """Raise an error if the vocabulary is empty or its model would be too large."""
    if vocabulary_size == 0:
        raise EmptyVocabularyError(
            "no item reaches min_count; lower it or read more days"
        )
    if vocabulary_size * vector_size * BYTES_PER_COMPONENT >= MODEL_BYTES_LIMIT:
        raise VocabularyTooLargeError(
            f"{vocabulary_size} vectors of size {vector_size} need over {MODEL_BYTES_LIMIT} bytes; "
            "raise min_count or lower vector_size"
        )


def sweep_min_count(
    counts: DataFrame, min_counts: Sequence[int], vector_size: int
) -> DataFrame:
    """Report vocabulary size, event coverage and trainability for each minimum count."""
    count = F.col("cnt")
    threshold_stats = [
        F.struct(
            F.lit(min_count).alias("min_count"),
            F.count_if(count >= min_count).alias("vocabulary_size"),
            F.coalesce(F.sum(F.when(count >= min_count, count)), F.lit(0)).alias(
                "training_events"
            ),
        )
        for min_count in min_counts
    ]
    totals = counts.agg(
        F.sum(count).alias("events"), F.array(*threshold_stats).alias("settings")
    )
    model_bytes = F.col("vocabulary_size") * vector_size * BYTES_PER_COMPONENT
    return (
        totals.select("events", F.inline("settings"))
        .withColumn("coverage", F.try_divide("training_events", "events"))
        .withColumn("trainable", (model_bytes > 0) & (model_bytes < MODEL_BYTES_LIMIT))
        .drop("events")
    )


def describe_corpus(events: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Report event, user, item and vocabulary counts and history length statistics per segment."""
    grouping_sets = [["segment", "user_id"], ["segment", "item"]]
    counts = events.groupingSets(grouping_sets, "segment", "user_id", "item").agg(
        F.when(F.grouping("item") == 1, F.count("*")).alias("of_user"),
        F.when(F.grouping("item") == 0, F.count("*")).alias("of_item"),
    )
    in_vocabulary = F.col("of_item") >= min_count
    return counts.groupBy("segment").agg(
        F.sum("of_item").alias("events"),
        F.count("of_user").alias("users"),
        F.count("of_item").alias("distinct_items"),
        F.count_if(in_vocabulary).alias("vocabulary_size"),
        F.sum(F.when(in_vocabulary, F.col("of_item")).otherwise(0)).alias(
            "training_events"
        ),
        F.max("of_user").alias("longest_history"),
        F.count_if(F.col("of_user") == 1).alias("single_event_users"),
    )
