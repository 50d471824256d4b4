"""Daily job that trains the app and game models and publishes their plain lists together."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.errors import require_choice, require_positive, require_fraction
from simrec.functions.days import (
    DAY_COLUMN,
    DAYS_BACK,
    DayRange,
    rolling_range,
    shift_day,
)
from simrec.functions.log_rules import SEGMENTS
from simrec.operators.approximate import approximate_neighbors
from simrec.operators.behavior import (
    device_installs,
    store_installs,
    store_page_updates,
)
from simrec.operators.neighbors import DEFAULT_TOP_K, find_nearest_neighbors
from simrec.operators.published_lists import plain_lists
from simrec.operators.skipgram import TrainingSettings, train_on_events
from simrec.runtime import map_concurrently, stage
from simrec.sinks.day_table import (
    PLAIN_LAYOUT,
    SEGMENTED_LAYOUT,
    DayPartitionedTable,
    Output,
)
from simrec.sources.warehouse import Warehouse

BEHAVIORS = {
    "external": device_installs,
    "install": store_installs,
    "update": store_page_updates,
}


@dataclass(frozen=True)
class DailySettings:
    """Input, training and list length settings for the daily job.

    The ``external`` behavior reads the full device history; the marketplace behaviors ``install``
    and ``update`` read yesterday and the preceding ``days_back`` days. Setting ``recall`` switches
    from exact to approximate search, which pays off for catalogs of several hundred thousand items.
    """

    behavior: str
    days_back: int = DAYS_BACK
    training: TrainingSettings = TrainingSettings()
    list_length: int = DEFAULT_TOP_K
    recall: float | None = None

    def __post_init__(self):
        require_choice("behavior", self.behavior, BEHAVIORS)
        require_positive(list_length=self.list_length)
        if self.recall is not None:
            require_fraction(recall=self.recall)
        if self.days_back < 0:
            raise ValueError(f"days_back must not be negative, but is {self.days_back}")

    def log_days(self, run_day: int) -> DayRange:
        """Return the input date range for ``run_day``; its last day is the output partition."""
        days = rolling_range(run_day, self.days_back)
        return DayRange(None, days.last) if self.behavior == "external" else days

    def neighbors(self, model: DataFrame) -> DataFrame:
        """Return nearest neighbors as (item, rank, neighbor, cosine) for one segment's model."""
        if self.recall is None:
            return find_nearest_neighbors(
                model, self.training.vector_size, self.list_length
            )
        vector_size = self.training.vector_size
        seed = self.training.seed
        return approximate_neighbors(
            model, vector_size, self.list_length, self.recall, seed
        )


@dataclass(frozen=True)
class DailyRun:
    """A run's input events, trained models and published lists, each with a ``segment`` column."""

    events: DataFrame
    models: DataFrame
    lists: DataFrame

    def diagnostics(self) -> DataFrame:
        """Count distinct items, trained items, training events and rows written per segment.

        The total row count was already validated against the output files during publishing.
        """
        input_stats = self.events.groupBy("segment").agg(
            F.count_distinct("item").alias("distinct_items")
        )
        training_stats = self.models.groupBy("segment").agg(
            F.count("vector").alias("trained_items"),
            F.sum("cnt").alias("training_events"),
        )
        output_stats = self.lists.groupBy("segment").agg(
            F.count("*").alias("rows_written")
        )
        return input_stats.join(training_stats, "segment").join(output_stats, "segment")


def run_daily(
    warehouse: Warehouse, settings: DailySettings, run_day: int, output: Output
) -> DailyRun:
    """Publish (items, simitems) for the day before ``run_day``.

    Lists never cross segments. Nothing is written unless training succeeds for both segments.
    """
    table = DayPartitionedTable(warehouse.spark, output, PLAIN_LAYOUT)
    return _publish_day(warehouse, settings, run_day, table)


def run_backfill(
    warehouse: Warehouse,
    settings: DailySettings,
    days: DayRange,
    output: Output,
    max_days: int | None = None,
) -> DataFrame:
    """Backfill (segment, items, simitems) for missing partitions in ``days``; return the table.

    Each partition uses only the data available as of that day. Days are processed oldest first, up
    to ``max_days`` per run. Rerun the job to resume after any interruption.
    """
    require_positive(max_days=max_days)
    requested_days = days.days()
    table = DayPartitionedTable(warehouse.spark, output, SEGMENTED_LAYOUT)
    for day in sorted(set(requested_days) - set(table.published_days()))[:max_days]:
        _publish_day(warehouse, settings, shift_day(day, 1), table)
    return table.read()


def _publish_day(
    warehouse: Warehouse,
    settings: DailySettings,
    run_day: int,
    table: DayPartitionedTable,
) -> DailyRun:
    days = settings.log_days(run_day)
    events = stage(
        BEHAVIORS[settings.behavior](warehouse, days).drop(DAY_COLUMN), "segment"
    )

    def process_segment(segment: str) -> tuple[DataFrame, ...]:
        model = train_on_events(
            events.filter(F.col("segment") == segment), settings.training
        )
        results = (model, plain_lists(model, settings.neighbors(model)))
        return tuple(df.select(F.lit(segment).alias("segment"), "*") for df in results)

    segment_results = map_concurrently(warehouse.spark, process_segment, SEGMENTS)
    models, lists = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*segment_results)
    )
    return DailyRun(events, models, table.publish(lists, days.last))
