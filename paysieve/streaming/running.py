"""Run streaming queries until all available input is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paysieve.streaming.keyed_table import KeyedTable

# State is unbounded without a watermark, so keep it on disk in RocksDB. Timestamps use a type
# with Parquet min/max statistics, so that queries for recent rows can skip old files.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def run_available_now(
    spark: SparkSession, output_dir: str, **writers: DataStreamWriter
) -> None:
    """Run the named streams over all input that their checkpoints haven't recorded yet.

    ``STREAM_SETTINGS`` provides temporary defaults for settings that the session leaves unset.
    """
    unset_settings = [
        setting for setting in STREAM_SETTINGS if spark.conf.get(setting, None) is None
    ]
    queries = []
    try:
        for setting in unset_settings:
            spark.conf.set(setting, STREAM_SETTINGS[setting])
        for name, writer in writers.items():
            writer = writer.option(
                "checkpointLocation", f"{output_dir}/checkpoints/{name}"
            )
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
        for setting in unset_settings:
            spark.conf.unset(setting)


def for_each_micro_batch(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` on each available micro-batch; a restart may replay the last one."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    run_available_now(stream_df.sparkSession, output_dir, deliveries=writer)


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], output_dir: str, name: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregate into a keyed table and return its contents."""
    schema_ddl = aggregate_df.schema.toNullable().toDDL()
    table = KeyedTable(
        aggregate_df.sparkSession, f"{output_dir}/{name}", keys, schema_ddl
    )
    for_each_micro_batch(aggregate_df, output_dir, table.upsert)
    return table.read()
