"""Each device's latest training sentence, ordered by event time, including late-arriving installs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from simrec.operators.behavior import device_actions
from simrec.operators.histories import MAX_SENTENCE_LENGTH
from simrec.operators.ranking import top_k_per_group
from simrec.runtime import checkpoint
from simrec.sinks.keyed_table import NUM_BUCKETS, KeyedTable


def recent_histories_table(
    spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Return the table maintained by ``track_recent_histories``."""
    schema = "user_id string, installs bigint, recent array<struct<event_time:string,item:string>>"
    return KeyedTable(spark, folder, schema, ["user_id"], buckets)


def track_recent_histories(
    device_log: DataFrame, table: KeyedTable, length: int = MAX_SENTENCE_LENGTH
) -> DataStreamWriter:
    """Maintain each device's install count and its latest ``length`` installs, oldest first.

    An evicted install can never re-enter the history, so the table is the only state needed.
    Each batch is reduced to the latest installs per device before the shuffle. A stateful operator
    could not avoid the skew: it would send all rows of the placeholder device ID to one task.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("user_id").agg(F.count("*").alias("arrived"))
        latest = top_k_per_group(
            batch, ["user_id"], [F.desc("event_time"), F.desc("item")], length
        )
        entries = F.collect_list(F.struct("event_time", "item")).alias("arrivals")
        updates = checkpoint(
            latest.groupBy("user_id").agg(entries).join(counts, "user_id")
        )

        merged = F.sort_array(
            F.concat("arrivals", F.coalesce("recent", F.array())), asc=False
        )
        histories = updates.join(
            table.look_up(updates, before=batch_id), "user_id", "left"
        ).select(
            "user_id",
            (F.col("arrived") + F.coalesce("installs", F.lit(0))).alias("installs"),
            F.reverse(F.slice(merged, 1, length)).alias("recent"),
        )
        table.upsert(histories, batch_id)

    return device_actions(device_log).writeStream.foreachBatch(upsert_batch)
