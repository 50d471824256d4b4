"""Day-partitioned catalog tables, published atomically one partition at a time.

Each publish writes to a new directory, ``stat_date=<day>/<version>``. The partition location is
updated only after the write completes, so readers see either the old or the new version, even
after a failure. Cleanup of superseded directories is left to a retention policy.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec import files
from simrec.errors import SchemaError, require_choice
from simrec.functions.days import DAY_COLUMN, as_date
from simrec.functions.text_lines import parse_line, to_line
from simrec.runtime import checkpoint_and_count, create_local_df, unique_name
from simrec.sinks.day_folders import day_partition_path, list_partition_days

logger = logging.getLogger(__name__)

# Schemas of the published tables, excluding the partition column.
SCORED_LAYOUT = {"id": "bigint", "app_package": "string", "sim_apps": "string"}
PLAIN_LAYOUT = {"items": "string", "simitems": "string"}
SEGMENTED_LAYOUT = {"segment": "string", **PLAIN_LAYOUT}

STORAGES = ("text", "parquet")

_PUBLISHED_MARKER = "_PUBLISHED"

# Storage format DDL for Hive and for Spark's built-in catalog. The latter does not support
# escaping without quotes, so it returns text fields still escaped and reads empty ones as null.
_HIVE_FORMATS = {
    "text": r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\001' ESCAPED BY '\\' STORED AS TEXTFILE",
    "parquet": "STORED AS PARQUET",
}
_HIVE_TEXT_PROPERTIES = "TBLPROPERTIES ('serialization.escape.crlf' = 'true')"
_SPARK_FORMATS = {
    "text": r"USING csv OPTIONS (sep '\001', quote '', nullValue '\\N')",
    "parquet": "USING parquet",
}


@dataclass(frozen=True)
class Output:
    """A job's output destination: a table with an optional ``location``, and a temporary view."""

    table: str
    location: str | None = None
    view: str = "similar_items"
    storage: str = "text"

    def __post_init__(self):
        require_choice("storage", self.storage, STORAGES)
        if not re.fullmatch(r"\w+(\.\w+){0,2}", self.table, re.ASCII):
            raise ValueError(f"{self.table!r} is not a table name")
        if (
            not re.fullmatch(r"\w+", self.view, re.ASCII)
            or self.view.lower() == self.table.lower()
        ):
            raise ValueError(
                f"{self.view!r} is not a view name that differs from the table's"
            )


class DayPartitionedTable:
    """The table for an ``Output``. An existing table's schema must match ``layout``."""

    def __init__(self, spark: SparkSession, output: Output, layout: dict[str, str]):
        self.spark = spark
        self.output = output
        self.layout = layout
        if spark.catalog.tableExists(output.table):
            actual_dtypes = spark.table(output.table).dtypes
            if actual_dtypes != [*layout.items(), (DAY_COLUMN, "bigint")]:
                raise SchemaError(
                    f"{output.table} exists with other columns: {actual_dtypes}"
                )

    def publish(self, rows: DataFrame, day: int) -> DataFrame:
        """Overwrite only the ``day`` partition with ``rows``, even if ``rows`` is empty.

        The files are read back to verify the row count before the partition is swapped. The
        returned DataFrame includes the partition column and any columns not in the layout, and
        is also registered as the temporary view.
        """
        as_date(day)
        result_df, row_count = checkpoint_and_count(rows)
        self._create_if_missing()
        partition_dir = day_partition_path(self._location(), day)
        existing_versions = (
            int(name[:6]) for name in _versions(self.spark, partition_dir)
        )
        version_dir = f"{partition_dir}/{unique_name(f'{max(existing_versions, default=0) + 1:06d}')}"
        self._write(result_df, version_dir)
        if (written_count := self._rows_in([version_dir]).count()) != row_count:
            raise OSError(
                f"{version_dir} holds {written_count} rows instead of {row_count}"
            )
        self._attach(day, version_dir)
        files.write_text(self.spark, f"{version_dir}/{_PUBLISHED_MARKER}")
        logger.info(
            "published %d rows as day %d of %s", row_count, day, self.output.table
        )

        result_df = result_df.withColumn(DAY_COLUMN, F.lit(day).cast("long"))
        result_df.createOrReplaceTempView(self.output.view)
        return result_df

    def read(self, day: int | None = None, *, with_lines: bool = False) -> DataFrame:
        """Read one or all published days; ``with_lines`` includes a text table's raw ``line``."""
        self._create_if_missing()
        df = self._rows_in(list(self._published_folders(day).values()))
        return df if with_lines else df.drop("line")

    def published_days(self) -> list[int]:
        """List the days that were published successfully."""
        self._create_if_missing()
        return list(self._published_folders())

    def hive_statements(self) -> list[str]:
        """Return Hive DDL that registers the table and its published partitions outside Spark."""
        self._create_if_missing()
        partitions = self._published_folders().items()
        partition_ddl = (
            statement for entry in partitions for statement in self._attachment(*entry)
        )
        return [self._definition(self._location(), hive=True), *partition_ddl]

    def _write(self, rows: DataFrame, path: str) -> None:
        typed_df = rows.select(
            *(F.col(name).cast(dtype) for name, dtype in self.layout.items())
        )
        if self.output.storage == "text":
            typed_df.select(to_line(self.layout)).write.text(path, compression="none")
        else:
            typed_df.write.parquet(path)

    def _rows_in(self, paths: list[str]) -> DataFrame:
        is_text = self.output.storage == "text"
        schema = "line string" if is_text else self._columns()
        if paths:
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            df = reader.load(paths, self.output.storage)
            file_path = F.col("_metadata.file_path")
        else:
            df = create_local_df(self.spark, [], schema)
            file_path = F.lit(None)
        day = F.regexp_extract(
            file_path, f"{DAY_COLUMN}=([0-9]+)/[^/]+/[^/]+$", 1
        ).cast("long")
        data_cols = (
            [*parse_line(F.col("line"), self.layout), "line"]
            if is_text
            else self.layout
        )
        return df.select(*data_cols, day.alias(DAY_COLUMN))

    def _published_folders(self, day_filter: int | None = None) -> dict[int, str]:
        """Map each day to the directory of its latest published version."""
        location, dirs_by_day = self._location(), {}
        for day in (
            list_partition_days(self.spark, location)
            if day_filter is None
            else [day_filter]
        ):
            partition_dir = day_partition_path(location, day)
            for version in reversed(_versions(self.spark, partition_dir)):
                if files.exists(
                    self.spark, f"{partition_dir}/{version}/{_PUBLISHED_MARKER}"
                ):
                    dirs_by_day[day] = f"{partition_dir}/{version}"
                    break
        return dirs_by_day

    def _create_if_missing(self) -> None:
        """Create the table if needed and recover partitions already published at its location."""
        if self.spark.catalog.tableExists(self.output.table):
            return
        location = self.output.location and files.make_directory(
            self.spark, self.output.location
        )
        hive = self.spark.conf.get("spark.sql.catalogImplementation") == "hive"
        self.spark.sql(self._definition(location, hive))
        for day, version_dir in self._published_folders().items():
            self._attach(day, version_dir)

    def _definition(self, location: str | None, hive: bool) -> str:
        table = self.output.table
        storage = self.output.storage
        partition_clause = f"PARTITIONED BY ({DAY_COLUMN} bigint)"
        clauses = [
            f"CREATE {'EXTERNAL ' if hive and location else ''}TABLE IF NOT EXISTS {table}",
            f"({self._columns()})",
            (
                f"{partition_clause} {_HIVE_FORMATS[storage]}"
                if hive
                else f"{_SPARK_FORMATS[storage]} {partition_clause}"
            ),
            location and f"LOCATION {_quote_sql_literal(location)}",
            hive and storage == "text" and _HIVE_TEXT_PROPERTIES,
        ]
        return " ".join(filter(None, clauses))

    def _attach(self, day: int, version_dir: str) -> None:
        for statement in self._attachment(day, version_dir):
            self.spark.sql(statement)

    def _attachment(self, day: int, version_dir: str) -> list[str]:
        alter_table = f"ALTER TABLE {self.output.table}"
        partition_spec = f"PARTITION ({DAY_COLUMN} = {day})"
        return [
            f"{alter_table} ADD IF NOT EXISTS {partition_spec} LOCATION {_quote_sql_literal(version_dir)}",
            f"{alter_table} {partition_spec} SET LOCATION {_quote_sql_literal(version_dir)}",
        ]

    def _columns(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.layout.items())

    def _location(self) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.output.table}"
        ).collect()
        return next(row.data_type for row in details if row.col_name == "Location")


def _versions(spark: SparkSession, parent: str) -> list[str]:
    """List the names of a partition's version directories, oldest first."""
    return [
        name
        for name in files.list_directory(spark, parent)
        if re.fullmatch(r"\d{6}_\w+", name)
    ]


def _quote_sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
