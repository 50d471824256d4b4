"""File source streams, either live or replayed from a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import MapType

from simrec import files
from simrec.errors import require_positive
from simrec.runtime import unsorted_writes, new_scratch_path
from simrec.sources.schemas import SCHEMAS
from simrec.sources.warehouse import Warehouse

StreamJob = Callable[[DataFrame], DataStreamWriter]


def read_file_stream(spark: SparkSession, table: str, input_dir: str) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table``."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_as_stream(
    warehouse: Warehouse, table: str, job: StreamJob, num_batches: int = 3
) -> None:
    """Build a streaming job's output by replaying a stored table as a file stream.

    Rows are hash-partitioned, unmodified, into ``num_batches`` batches, so they arrive out of
    event-time order. The job stops after each batch and resumes from its checkpoint for the next.
    """
    require_positive(deliveries=num_batches)
    spark = warehouse.spark
    df = warehouse.table(table)
    replay_dir = new_scratch_path(spark, f"{table}_replay")
    hashable_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, MapType)
    ]
    batched_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64(*hashable_cols), F.lit(num_batches))
    )
    with unsorted_writes(spark):
        batched_df.write.partitionBy("delivery").parquet(f"{replay_dir}/pending")

    for name in files.list_directory(spark, f"{replay_dir}/pending"):
        if name.startswith("delivery="):
            batch_id = name.removeprefix("delivery=")
            files.move(
                spark, f"{replay_dir}/pending/{name}", f"{replay_dir}/inbox/{batch_id}"
            )
            run_available_now(
                job(read_file_stream(spark, table, f"{replay_dir}/inbox")),
                f"{replay_dir}/progress",
            )
