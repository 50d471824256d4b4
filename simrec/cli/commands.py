"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from argparse import Namespace
from dataclasses import fields

from simrec.functions.days import DayRange
from simrec.operators.behavior import store_items
from simrec.operators.keywords import KeywordSettings
from simrec.operators.link_weights import EdgeWeightMix
from simrec.operators.skipgram import TrainingSettings
from simrec.operators.textrank import TextRankSettings
from simrec.plans.content import list_new_apps, run_content, train_word_model
from simrec.plans.daily import DailySettings, run_backfill, run_daily
from simrec.plans.imported import export_named_lists
from simrec.plans.incremental import run_incremental
from simrec.plans.offline import publish_saved_model, run_offline, train_offline_model
from simrec.plans.warm_start import continue_model, start_model
from simrec.sinks.day_table import Output
from simrec.sources.warehouse import Warehouse
from simrec.streaming import counts, histories, installs, keywords, neighbors
from simrec.streaming.arrivals import run_available_now, read_file_stream

# Maps each tracked table to (source table, table factory, streaming job that updates it).
TRACKED = {
    "vocabulary": ("device_log", counts.vocabulary_table, counts.track_vocabulary),
    "rolling-counts": (
        "device_log",
        counts.rolling_counts_table,
        counts.track_rolling_counts,
    ),
    "histories": (
        "device_log",
        histories.recent_histories_table,
        histories.track_recent_histories,
    ),
    "keywords": ("app_descriptions", keywords.keywords_table, keywords.track_keywords),
    "neighbors": (
        "package_vectors",
        neighbors.neighbors_table,
        neighbors.track_neighbors,
    ),
}


def offline(warehouse: Warehouse, options: Namespace) -> None:
    """Scored lists from one source."""
    run_offline(
        warehouse,
        options.source,
        DayRange(options.first_day, options.last_day),
        _build_settings(Output, options),
        _build_settings(TrainingSettings, options),
        options.list_length,
        options.most_used,
        options.publish_day,
    )


def train_model(warehouse: Warehouse, options: Namespace) -> None:
    """Train on one source, and save the model with a summary."""
    days = DayRange(options.first_day, options.last_day)
    training = _build_settings(TrainingSettings, options)
    train_offline_model(warehouse, options.source, days, options.model_dir, training)


def publish_model(warehouse: Warehouse, options: Namespace) -> None:
    """Scored lists from a saved model."""
    day = options.publish_day
    output = _build_settings(Output, options)
    publish_saved_model(
        warehouse.spark,
        options.model_dir,
        day,
        output,
        options.list_length,
        options.most_used,
    )


def daily(warehouse: Warehouse, options: Namespace) -> None:
    """Yesterday's app and game lists."""
    result = run_daily(
        warehouse,
        _build_daily_settings(options),
        options.run_day,
        _build_settings(Output, options),
    )
    if options.diagnostics:
        result.diagnostics().show()


def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """The daily job for unpublished days."""
    days = DayRange(options.first_day, options.last_day)
    output = _build_settings(Output, options)
    run_backfill(
        warehouse, _build_daily_settings(options), days, output, options.max_days
    )


def incremental(warehouse: Warehouse, options: Namespace) -> None:
    """App and game lists from the saved models and one more day."""
    output = _build_settings(Output, options)
    training = _build_settings(TrainingSettings, options)
    run_incremental(
        warehouse, options.day, options.model_dir, output, training, options.list_length
    )


def warm_start(warehouse: Warehouse, options: Namespace) -> None:
    """Train the model of all packages on one day."""
    train_fn = start_model if options.from_scratch else continue_model
    train_fn(
        warehouse,
        options.day,
        options.model_dir,
        _build_settings(TrainingSettings, options),
    )


def content(warehouse: Warehouse, options: Namespace) -> None:
    """Scored lists from descriptions."""
    run_content(
        warehouse,
        options.catalog_day,
        options.publish_day,
        _build_settings(Output, options),
        _build_settings(TrainingSettings, options),
        options.list_length,
        options.keyword_count,
        _build_keyword_settings(options),
    )


def train_words(warehouse: Warehouse, options: Namespace) -> None:
    """Train on the descriptions, and save the word model with a summary."""
    training = _build_settings(TrainingSettings, options)
    train_word_model(warehouse, options.catalog_day, options.model_dir, training)


def new_apps(warehouse: Warehouse, options: Namespace) -> None:
    """Lists for the apps added since a word model was saved."""
    neighbor_lists = list_new_apps(
        warehouse,
        options.model_dir,
        options.trained_day,
        options.catalog_day,
        options.list_length,
        options.keyword_count,
        _build_keyword_settings(options),
    )
    neighbor_lists.write.parquet(options.output_dir)


def export(warehouse: Warehouse, options: Namespace) -> None:
    """Lists by app name from the imported vectors; prints the table's Hive definition."""
    table = export_named_lists(
        warehouse, options.day, _build_settings(Output, options), options.list_length
    )
    print(*(f"{statement};" for statement in table.hive_statements()), sep="\n")


def track(warehouse: Warehouse, options: Namespace) -> None:
    """Bring a table up to date with new files."""
    source, table_factory, track_fn = TRACKED[options.what]
    stream_df = read_file_stream(warehouse.spark, source, options.inbox)
    table = table_factory(warehouse.spark, options.table_dir, options.buckets)
    run_available_now(track_fn(stream_df, table), options.progress_dir)


def append_installs(warehouse: Warehouse, options: Namespace) -> None:
    """Extract new installs."""
    stream_df = read_file_stream(warehouse.spark, "store_log", options.inbox)
    items = store_items(warehouse, options.snapshot_day)
    run_available_now(
        installs.append_installs(stream_df, items, options.table_dir),
        options.progress_dir,
    )


def _build_settings(settings_cls: type, options: Namespace):
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def _build_daily_settings(options: Namespace) -> DailySettings:
    training = _build_settings(TrainingSettings, options)
    return DailySettings(
        options.behavior,
        options.days_back,
        training,
        options.list_length,
        options.recall,
    )


def _build_keyword_settings(options: Namespace) -> KeywordSettings:
    mix = _build_settings(EdgeWeightMix, options)
    ranking = _build_settings(TextRankSettings, options)
    return KeywordSettings(options.keyword_window, mix=mix, ranking=ranking)
