from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from simrec.errors import SchemaError
from simrec.runtime import unique_name
from simrec.sinks import day_table
from simrec.sinks.day_table import (
    PLAIN_LAYOUT,
    SCORED_LAYOUT,
    DayPartitionedTable,
    Output,
)
from tests.support import assert_rows_equal, create_df

SCHEMA = "items string, simitems string"


def read_data_files(output: Output, day: int) -> dict[str, bytes]:
    partition_dir = Path(output.location, f"stat_date={day}")
    return {path.name: path.read_bytes() for path in partition_dir.glob("*/part-*")}


def test_text_is_plain_and_uncompressed(spark, output):
    df = create_df(spark, [('a "b"', " c,d\t")], SCHEMA)
    DayPartitionedTable(spark, output, PLAIN_LAYOUT).publish(df, 20170601)
    assert b"".join(read_data_files(output, 20170601).values()) == b'a "b"\x01 c,d\t\n'
    assert_rows_equal(spark.table(output.view), [('a "b"', " c,d\t", 20170601)])


def test_writes_one_line_per_row_with_empty_fields_and_escapes(spark, output):
    df = create_df(
        spark, [("a", ""), ("", ""), ("x\ny\r", "\\N\x01"), ("z", None)], SCHEMA
    )
    table = DayPartitionedTable(spark, output, PLAIN_LAYOUT)
    table.publish(df.coalesce(1), 20170601)
    expected = b"a\x01\n" + b"\x01\n" + b"x\\ny\\r\x01\\\\N\\\x01\n" + b"z\x01\\N\n"
    assert list(read_data_files(output, 20170601).values()) == [expected]
    assert_rows_equal(table.read().drop("stat_date"), df.collect())


def test_generates_hive_text_table_ddl(spark, output):
    table = DayPartitionedTable(spark, output, PLAIN_LAYOUT)
    table.publish(create_df(spark, [("a", "b")], SCHEMA), 20170601)
    table_ddl, *partition_statements = table.hive_statements()
    assert (
        r"FIELDS TERMINATED BY '\001' ESCAPED BY '\\' STORED AS TEXTFILE" in table_ddl
    )
    assert "serialization.escape.crlf" in table_ddl
    assert partition_statements and all(
        "stat_date=20170601/000001_" in statement for statement in partition_statements
    )
    spark._jsparkSession.sessionState().sqlParser().parsePlan(table_ddl)


@pytest.mark.parametrize("storage", ["text", "parquet"])
def test_special_characters_round_trip(spark, output, storage):
    # Generate every short combination of the characters that text formats treat specially.
    special_chars = [
        "",
        "N",
        "n",
        "b",
        "r",
        " ",
        '"',
        "\\",
        "\n",
        "\r",
        "\x01",
        "\x00",
        "#",
        "🎲",
    ]
    rows = [
        (text, text[::-1])
        for text in {"".join(parts) for parts in product(special_chars, repeat=3)}
    ]
    table = DayPartitionedTable(spark, replace(output, storage=storage), PLAIN_LAYOUT)
    table.publish(create_df(spark, rows, SCHEMA), 20170601)
    assert_rows_equal(table.read().drop("stat_date"), rows)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_publish_overwrites_only_target_partition(spark, configure, output, mode):
    configure({"spark.sql.sources.partitionOverwriteMode": mode})
    table = DayPartitionedTable(spark, output, PLAIN_LAYOUT)
    for day in (20170531, 20170601):
        table.publish(create_df(spark, [("a", "b"), ("b", "a")], SCHEMA), day)
    other_partition_files = read_data_files(output, 20170531)

    table.publish(create_df(spark, [("c", "")], SCHEMA), 20170601)
    assert_rows_equal(table.read(20170601), [("c", "", 20170601)])
    table.publish(create_df(spark, [], SCHEMA), 20170601)
    assert_rows_equal(table.read(), [("a", "b", 20170531), ("b", "a", 20170531)])
    assert_rows_equal(spark.table(output.table), table.read().collect())
    assert (
        other_partition_files
        and read_data_files(output, 20170531) == other_partition_files
    )
    assert table.published_days() == [20170531, 20170601]


def test_failed_job_preserves_existing_partition(spark, output):
    table = DayPartitionedTable(spark, output, PLAIN_LAYOUT)
    table.publish(create_df(spark, [("a", "b")], SCHEMA), 20170601)
    failing_expr = F.when(F.col("id") < 9, "x").otherwise(F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.publish(
            spark.range(10).withColumns(dict.fromkeys(PLAIN_LAYOUT, failing_expr)),
            20170601,
        )
    assert_rows_equal(table.read(), [("a", "b", 20170601)])


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("if(items < 9, items, raise_error('disk full'))", "disk full"),
        (r"'x\ny'", "20 rows"),
    ],
    ids=["a task fails", "rows are garbled"],
)
def test_failed_write_preserves_existing_partition(
    spark, output, monkeypatch, line, complaint
):
    table = DayPartitionedTable(spark, output, PLAIN_LAYOUT)
    table.publish(create_df(spark, [("a", "b")], SCHEMA), 20170601)
    monkeypatch.setattr(day_table, "to_line", lambda _: F.expr(line))
    with pytest.raises(Exception, match=complaint):
        table.publish(
            spark.range(10).selectExpr("id AS items", "'' AS simitems"), 20170601
        )
    assert table.published_days() == [20170601]
    for df in (table.read(), spark.table(output.table)):
        assert_rows_equal(df, [("a", "b", 20170601)])


def test_new_catalog_table_recovers_only_committed_partitions(spark, output):
    DayPartitionedTable(spark, output, PLAIN_LAYOUT).publish(
        create_df(spark, [("a", "b")], SCHEMA), 20170531
    )
    uncommitted_dir = Path(output.location, "stat_date=20170601", "000001_interrupted")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.csv").write_text("x\x01y\n")

    table = DayPartitionedTable(
        spark, replace(output, table=unique_name("lists")), PLAIN_LAYOUT
    )
    assert table.published_days() == [20170531]
    assert_rows_equal(spark.table(table.output.table), [("a", "b", 20170531)])
    assert_rows_equal(table.read(), [("a", "b", 20170531)])
    table.publish(create_df(spark, [("c", "d")], SCHEMA), 20170601)
    assert_rows_equal(table.read(20170601), [("c", "d", 20170601)])


def test_rejects_existing_table_with_mismatched_schema(spark):
    managed_target = Output(unique_name("lists"))
    DayPartitionedTable(spark, managed_target, PLAIN_LAYOUT).publish(
        create_df(spark, [("a", "b")], SCHEMA), 20170601
    )
    with pytest.raises(SchemaError):
        DayPartitionedTable(spark, managed_target, SCORED_LAYOUT)


@pytest.mark.parametrize(
    "change",
    [{"table": "a; b"}, {"view": "a.b"}, {"view": "LISTS"}, {"storage": "paper"}],
)
def test_rejects_invalid_output_targets(change):
    with pytest.raises(ValueError):
        replace(Output("lists"), **change)
