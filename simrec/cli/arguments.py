"""Argument parser definitions for the CLI subcommands."""

from argparse import ArgumentParser
from collections.abc import Callable
from dataclasses import fields
from datetime import date

from simrec.cli import commands
from simrec.functions.days import DAYS_BACK, as_date, as_day, shift_day
from simrec.operators.behavior import SOURCES
from simrec.operators.keywords import KEYWORD_COUNT, KeywordSettings
from simrec.operators.neighbors import DEFAULT_TOP_K
from simrec.operators.skipgram import TrainingSettings
from simrec.plans.daily import BEHAVIORS
from simrec.sinks.day_table import STORAGES, Output
from simrec.sinks.keyed_table import NUM_BUCKETS

# Registers a handler as a subcommand with the given option groups and returns its subparser.
AddJob = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsed options expose the subcommand's handler as ``run``."""
    parser = ArgumentParser(
        prog="simrec", description="Publish lists of similar items."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(handler: Callable, *option_groups: Callable) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        job = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job.set_defaults(run=handler)
        for add_options in (_input_options, *option_groups):
            add_options(job)
        return job

    for add_jobs in (_offline_jobs, _daily_jobs, _content_jobs, _stream_jobs):
        add_jobs(add_job)
    return parser


def day(text: str) -> int:
    """Parse and validate a ``yyyyMMdd`` argument."""
    return as_day(as_date(int(text)))


def _offline_jobs(add_job: AddJob) -> None:
    job = add_job(commands.offline, _source_options, _training_options, _output_options)
    job.add_argument("--publish-day", type=day, help="default: the last day")
    job.add_argument(
        "--most-used", type=int, help="publish only the most frequent items"
    )

    add_job(commands.train_model, _source_options, _model_option, _training_options)

    job = add_job(commands.publish_model, _model_option, _output_options)
    _add_day_option(job, "--publish-day")
    job.add_argument(
        "--most-used", type=int, help="publish only the most frequent items"
    )

    _add_day_option(add_job(commands.export, _output_options), "--day")


def _daily_jobs(add_job: AddJob) -> None:
    job = add_job(commands.daily, _behavior_options, _training_options, _output_options)
    job.add_argument(
        "--run-day", type=day, default=as_day(date.today()), help="default: today"
    )
    job.add_argument(
        "--diagnostics", action="store_true", help="print counts per segment"
    )

    job = add_job(
        commands.backfill, _behavior_options, _training_options, _output_options
    )
    job.add_argument("--first-day", type=day, required=True)
    _add_day_option(job, "--last-day")
    job.add_argument(
        "--max-days", type=int, help="stop after publishing this many days"
    )

    job = add_job(
        commands.incremental, _model_option, _training_options, _output_options
    )
    _add_day_option(job, "--day")

    job = add_job(commands.warm_start, _model_option, _training_options)
    _add_day_option(job, "--day")
    job.add_argument(
        "--from-scratch", action="store_true", help="train on all history instead"
    )


def _content_jobs(add_job: AddJob) -> None:
    option_groups = (
        _catalog_option,
        _training_options,
        _keyword_options,
        _output_options,
    )
    _add_day_option(add_job(commands.content, *option_groups), "--publish-day")

    add_job(commands.train_words, _model_option, _catalog_option, _training_options)

    job = add_job(commands.new_apps, _model_option, _catalog_option, _keyword_options)
    job.add_argument(
        "--trained-day", type=day, required=True, help="the model's catalogue day"
    )
    job.add_argument(
        "--output-dir", required=True, help="a new folder for the lists as Parquet"
    )
    job.add_argument("--list-length", type=int, default=DEFAULT_TOP_K)


def _stream_jobs(add_job: AddJob) -> None:
    job = add_job(commands.track, _stream_options)
    job.add_argument("what", choices=commands.TRACKED)
    job.add_argument(
        "--buckets", type=int, default=NUM_BUCKETS, help="hash buckets of a new table"
    )

    _add_day_option(
        add_job(commands.append_installs, _stream_options), "--snapshot-day"
    )


def _add_day_option(job: ArgumentParser, flag: str) -> None:
    yesterday = shift_day(as_day(date.today()), -1)
    job.add_argument(flag, type=day, default=yesterday, help="default: yesterday")


def _add_dataclass_options(job: ArgumentParser, title: str, defaults: object) -> None:
    """Add one option per field of a dataclass whose fields are all numeric."""
    group = job.add_argument_group(title)
    for field in fields(defaults):
        flag = f"--{field.name.replace('_', '-')}"
        default = getattr(defaults, field.name)
        group.add_argument(
            flag, type=field.type, default=default, help="default: %(default)s"
        )


def _input_options(job: ArgumentParser) -> None:
    group = job.add_argument_group("input")
    group.add_argument(
        "--data-dir", help="a folder of <table>.parquet; default: the catalog"
    )
    group.add_argument(
        "--input-table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "CATALOG_NAME"),
        help="read an input table from the catalog under another name",
    )
    group.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )


def _training_options(job: ArgumentParser) -> None:
    _add_dataclass_options(job, "training", TrainingSettings())


def _keyword_options(job: ArgumentParser) -> None:
    job.add_argument("--keyword-count", type=int, default=KEYWORD_COUNT)
    job.add_argument("--keyword-window", type=int, default=KeywordSettings.window)
    _add_dataclass_options(job, "keyword ranking", KeywordSettings.ranking)
    _add_dataclass_options(job, "mix of link weights", KeywordSettings.mix)


def _source_options(job: ArgumentParser) -> None:
    job.add_argument("source", choices=SOURCES)
    job.add_argument("--first-day", type=day, help="default: all history")
    _add_day_option(job, "--last-day")


def _model_option(job: ArgumentParser) -> None:
    job.add_argument("model_dir", help="the folder of the saved model")


def _catalog_option(job: ArgumentParser) -> None:
    job.add_argument(
        "--catalog-day", type=day, required=True, help="the snapshot that names apps"
    )


def _output_options(job: ArgumentParser) -> None:
    group = job.add_argument_group("output")
    group.add_argument("--table", required=True, help="created if it is missing")
    group.add_argument("--location", help="the folder of a new table")
    group.add_argument(
        "--view", default=Output.view, help="a temporary view of the result"
    )
    group.add_argument("--storage", choices=STORAGES, default=Output.storage)
    group.add_argument("--list-length", type=int, default=DEFAULT_TOP_K)


def _behavior_options(job: ArgumentParser) -> None:
    job.add_argument("behavior", choices=BEHAVIORS)
    job.add_argument("--days-back", type=int, default=DAYS_BACK)
    job.add_argument(
        "--recall", type=float, help="search approximately; default: exactly"
    )


def _stream_options(job: ArgumentParser) -> None:
    group = job.add_argument_group("stream")
    group.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    group.add_argument(
        "--table-dir", required=True, help="the folder of the table to maintain"
    )
    group.add_argument(
        "--progress-dir", required=True, help="where the next run resumes from"
    )
