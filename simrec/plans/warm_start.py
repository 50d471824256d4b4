"""Update an item model incrementally by warm-starting training on each new day's events.

The model is stored as a day-partitioned table of each item's cumulative count and weights. Counts
are also tracked for items below ``min_count``, so an item enters the vocabulary on the same day
as it would with a full retrain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions.days import DAY_COLUMN, DayRange, shift_day
from simrec.functions.vectors import cosine
from simrec.operators.behavior import device_actions
from simrec.operators.corpus import build_history_corpus
from simrec.operators.skipgram import TrainingSettings, train
from simrec.operators.vocabulary import build_vocabulary, count_items
from simrec.runtime import checkpoint
from simrec.sinks.day_folders import (
    day_partition_path,
    replace_days,
    list_partition_days,
)
from simrec.sources.warehouse import Warehouse


def start_model(
    warehouse: Warehouse,
    day: int,
    folder: str,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on all device installs up to ``day``, then save and return that day's model."""
    _require_unsaved_day(warehouse.spark, folder, day)
    installs = device_actions(warehouse.days("device_log", DayRange(None, day)))
    counts = checkpoint(count_items(installs))
    vocabulary = build_vocabulary(counts, training.min_count)
    model = train(
        build_history_corpus(installs, vocabulary, training.sentence_length), training
    )
    return _save(folder, day, model, counts.filter(F.col("cnt") < training.min_count))


def continue_model(
    warehouse: Warehouse,
    day: int,
    folder: str,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train the previous day's model on installs from ``day`` only, then save and return it.

    Vectors of packages with no installs that day are unchanged.
    """
    _require_unsaved_day(warehouse.spark, folder, day)
    installs = device_actions(warehouse.days("device_log", DayRange(day, day)))
    previous_model, previous_counts = _load(warehouse.spark, folder, shift_day(day, -1))
    counts = count_items(installs).join(
        previous_counts.toDF("item", "earlier"), "item", "full"
    )
    counts = checkpoint(
        counts.fillna(0).withColumn("total", F.col("cnt") + F.col("earlier"))
    )

    # Cumulative counts determine the vocabulary; training uses only the current day's counts.
    eligible_items = counts.filter(F.col("total") >= training.min_count).select(
        "item", "cnt", "total"
    )
    corpus = build_history_corpus(
        installs, build_vocabulary(eligible_items, 0), training.sentence_length
    )
    model = train(corpus, training, start_from=previous_model).withColumn(
        "cnt", F.col("total")
    )
    rare_counts = counts.filter(F.col("total") < training.min_count).selectExpr(
        "item", "total AS cnt"
    )
    return _save(folder, day, model, rare_counts)


def diff_models(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return (item, cnt, status, cosine_to_previous, vector) for each item in ``current``.

    ``status`` is ``new``, ``updated`` or ``unchanged`` relative to ``previous``.
    """
    previous_vector = F.col("before")
    vector = F.col("vector")
    status = (
        F.when(previous_vector.isNull(), "new")
        .when(previous_vector == vector, "unchanged")
        .otherwise("updated")
    )
    joined = current.join(
        previous.selectExpr("item", "vector AS before"), "item", "left"
    )
    similarity = cosine(previous_vector, vector).alias("cosine_to_previous")
    return joined.select("item", "cnt", status.alias("status"), similarity, vector)


def _require_unsaved_day(spark: SparkSession, folder: str, day: int) -> None:
    if day in list_partition_days(spark, folder):
        raise FileExistsError(
            f"{folder} has a model for {day}, on which later days may build"
        )


def _save(folder: str, day: int, model: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Atomically write the model and ``rare_counts`` to one table; return the saved model."""
    trained_items = model.select("item", "cnt", "vector", "context_vector")
    state = trained_items.unionByName(rare_counts, allowMissingColumns=True)
    replace_days(state.withColumn(DAY_COLUMN, F.lit(day)), folder)
    return _load(model.sparkSession, folder, day)[0]


def _load(spark: SparkSession, folder: str, day: int) -> tuple[DataFrame, DataFrame]:
    state = spark.read.parquet(day_partition_path(folder, day))
    return state.filter("vector IS NOT NULL"), state.select("item", "cnt")
