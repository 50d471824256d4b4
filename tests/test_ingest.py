import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from simrec.functions.days import DayRange, rolling_range
from simrec.plans.ingest import load_store_log, quarantine_installs
from simrec.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, get_executed_plan, write_tables


def cast_map_to_string(df):
    return df.withColumn("misc_map", F.col("misc_map").cast("string"))


def test_load_store_log_preserves_rows_and_overwrites_reloaded_partition(
    spark, awkward_dir, tmp_path
):
    raw_warehouse = Warehouse(spark, awkward_dir)
    output_path = f"{tmp_path}/store_log.parquet"
    rows = cast_map_to_string(raw_warehouse.table("store_log")).collect()
    assert_rows_equal(
        cast_map_to_string(load_store_log(raw_warehouse, output_path)), rows
    )

    corrected_row = ("user", "", "search", None, None, None, 20170601)
    corrected_warehouse = Warehouse(
        spark, write_tables(tmp_path / "again", store_log=[corrected_row])
    )
    expected = [corrected_row, *(row for row in rows if row.stat_date != 20170601)]
    assert_rows_equal(
        cast_map_to_string(load_store_log(corrected_warehouse, output_path)), expected
    )

    filtered_df = Warehouse(spark, str(tmp_path)).days(
        "store_log", rolling_range(20170602)
    )
    assert (
        ">= 20170525" in get_executed_plan(filtered_df).partition("PartitionFilters")[2]
    )


def test_rejected_installs_are_quarantined_unchanged(spark, tmp_path):
    # The device ID is synthetic.
    attributes = {"appid": "7", "status": "1", "type": "01"}
    install_row = (
        "user",
        "",
        "install_status",
        "com.example.store",
        "1" * 15,
        attributes,
        20170601,
    )
    tables = {
        "store_log": [install_row] * 2,
        "store_apps": [("7", "name", 1, 20170601)] * 2,
    }
    days = DayRange(20170601, 20170601)
    output_path = f"{tmp_path}/quarantine"

    unmapped_warehouse = Warehouse(spark, write_tables(tmp_path / "unmapped", **tables))
    assert_rows_equal(
        quarantine_installs(unmapped_warehouse, days, output_path),
        [(20170601, "no_package", 2)],
    )
    quarantined_df = spark.read.parquet(output_path)
    assert_rows_equal(quarantined_df, [(*install_row[:-1], "no_package", 20170601)] * 2)

    mapping = [("7", 70, 1, 20170601), ("7", 71, 1, 20170601)]
    mapped_warehouse = Warehouse(
        spark, write_tables(tmp_path / "mapped", package_map=mapping, **tables)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        quarantine_installs(mapped_warehouse, days, output_path)
    assert_rows_equal(
        quarantine_installs(mapped_warehouse, days, f"{output_path}_2"),
        [(20170601, "accepted", 2)],
    )
    assert_rows_equal(
        spark.read.schema(quarantined_df.schema).parquet(f"{output_path}_2"), []
    )
