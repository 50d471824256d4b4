"""Offline job that trains one model on a single source and publishes scored lists.

Training and publishing can run together, or separately using a saved model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.errors import require_positive
from simrec.functions.days import DayRange, as_date
from simrec.operators.behavior import source_events
from simrec.operators.neighbors import DEFAULT_TOP_K, find_nearest_neighbors
from simrec.operators.published_lists import scored_lists
from simrec.operators.skipgram import TrainingSettings, train_on_events
from simrec.runtime import stage
from simrec.sinks.day_table import SCORED_LAYOUT, DayPartitionedTable, Output
from simrec.sinks.vector_model import (
    load_trained_model,
    require_empty_folder,
    save_trained_model,
)
from simrec.sources.warehouse import Warehouse


def run_offline(
    warehouse: Warehouse,
    source: str,
    days: DayRange,
    output: Output,
    training: TrainingSettings = TrainingSettings(),
    list_length: int = DEFAULT_TOP_K,
    most_used: int | None = None,
    publish_day: int | None = None,
) -> DataFrame:
    """Train on ``source`` events in ``days`` and publish a list for every trained item.

    ``most_used`` limits lists to the N most frequent items; all items remain candidates. Overwrites
    the ``publish_day`` partition (by default the last of ``days``) and returns it as stored:
    (id, app_package, sim_apps, stat_date), where ``id`` ranks items by frequency.
    """
    target = _PublishTarget(
        warehouse.spark, publish_day or days.last, output, list_length, most_used
    )
    return target.publish(
        _train(warehouse, source, days, training), training.vector_size
    )


def train_offline_model(
    warehouse: Warehouse,
    source: str,
    days: DayRange,
    path: str,
    training: TrainingSettings = TrainingSettings(),
) -> None:
    """Train as in ``run_offline`` and save the model and its summary to a new ``path``."""
    require_empty_folder(warehouse.spark, path)
    save_trained_model(
        _train(warehouse, source, days, training), path, training.vector_size
    )


def publish_saved_model(
    spark: SparkSession,
    path: str,
    day: int,
    output: Output,
    list_length: int = DEFAULT_TOP_K,
    most_used: int | None = None,
) -> DataFrame:
    """Publish and return the ``day`` partition as in ``run_offline``, using only a saved model."""
    target = _PublishTarget(spark, day, output, list_length, most_used)
    model = load_trained_model(spark, path)
    return target.publish(model.vectors, model.vector_size)


def _train(
    warehouse: Warehouse, source: str, days: DayRange, training: TrainingSettings
) -> DataFrame:
    events = source_events(warehouse, source, days).select(
        "user_id", "item", "event_time"
    )
    return train_on_events(stage(events), training)


class _PublishTarget:
    """Output partition and list settings, validated before any expensive work starts."""

    def __init__(
        self,
        spark: SparkSession,
        day: int,
        output: Output,
        length: int,
        most_used: int | None,
    ):
        require_positive(list_length=length, most_used=most_used)
        as_date(day)
        self.table = DayPartitionedTable(spark, output, SCORED_LAYOUT)
        self.day = day
        self.length = length
        self.most_used = most_used

    def publish(self, model: DataFrame, vector_size: int) -> DataFrame:
        top_items = (
            None
            if self.most_used is None
            else model.filter(F.col("idx") < self.most_used)
        )
        neighbors = find_nearest_neighbors(
            model, vector_size, self.length, queries=top_items
        )
        query_items = model if top_items is None else top_items
        items = query_items.selectExpr("item", "idx AS id", "item AS name")
        self.table.publish(scored_lists(items, neighbors), self.day)
        return self.table.read(self.day)
