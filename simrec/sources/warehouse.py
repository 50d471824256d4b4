"""Resolve input tables and read them in full or by day partition."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.errors import require_choice
from simrec.functions.days import DAY_COLUMN, DayRange
from simrec.runtime import repartition_if_small
from simrec.sources.schemas import SCHEMAS, enforce_schema


@dataclass(frozen=True)
class Warehouse:
    """Reader for the input tables that validates their schemas on every read.

    Tables are resolved first from ``catalog_names`` (a catalog table or view under another name),
    then from ``folder`` (as ``<table>.parquet``), and finally from the catalog by their own name.
    """

    spark: SparkSession
    folder: str | None = None
    catalog_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for name in self.catalog_names:
            require_choice("table", name, SCHEMAS)

    def table(self, name: str, *, exact: bool = False) -> DataFrame:
        """Read a full table, rejecting undeclared columns if ``exact`` is set."""
        require_choice("table", name, SCHEMAS)
        if self.folder is None or name in self.catalog_names:
            df = self.spark.table(self.catalog_names.get(name, name))
        else:
            df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return enforce_schema(df, name, exact=exact)

    def days(self, name: str, day_range: DayRange) -> DataFrame:
        """Read the rows whose load date falls within ``day_range``."""
        return self.table(name).filter(day_range.holds(F.col(DAY_COLUMN)))

    def snapshot(self, name: str, day: int) -> DataFrame:
        """Read a table's daily snapshot for ``day``."""
        return self.days(name, DayRange(day, day))

    def descriptions(self) -> DataFrame:
        """Read the POS-tagged descriptions, repartitioning small inputs for CPU-bound parsing."""
        return repartition_if_small(self.table("app_descriptions"), "doc_id")

    def vectors(self, name: str) -> DataFrame:
        """Read imported vectors with the (item, vector) schema that operators expect."""
        return self.table(name).toDF("item", "vector")
