"""Command-line interface with one subcommand per scheduled job."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from simrec.cli.arguments import build_parser
from simrec.session import build_session
from simrec.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected job, creating a SparkSession if none is given."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("simrec").setLevel(logging.INFO)
    spark = spark or build_session(f"simrec-{options.job}", hive=options.hive)
    options.run(Warehouse(spark, options.data_dir, dict(options.input_table)), options)
