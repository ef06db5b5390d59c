"""Streaming ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from paysieve.operators.cleaning import drop_duplicate_rows
from paysieve.runtime import new_shared_path
from paysieve.schema import LABELLED_SCHEMA, RAW_COLUMNS
from paysieve.sources import shards
from paysieve.sources.tables import stream_table
from paysieve.streaming.running import run_available_now, upsert_aggregate


def stream_shard_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated CSV records to the labelled table and quarantine invalid lines."""
    output_dir = output_dir or new_shared_path(spark)
    validated_df = shards.validate_lines(
        stream_table(spark, data_dir, "shard_lines").where("line_no != 1")
    )
    tables = {
        "payments": drop_duplicate_rows(shards.to_labelled_payments(validated_df)),
        "quarantine": shards.get_rejected_lines(validated_df),
    }
    writers = {
        name: df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
        for name, df in tables.items()
    }
    run_available_now(spark, output_dir, **writers)
    return spark.read.schema(LABELLED_SCHEMA).parquet(f"{output_dir}/payments")


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each live payment as duplicates and corrections arrive."""
    latest_df = (
        stream_table(spark, data_dir, "payment_feed")
        .groupBy("id")
        .agg(
            max_by(struct(*RAW_COLUMNS[1:]), "received_at").alias("latest"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("id", "latest.*", "first_received_at", "last_received_at")
    )
    return upsert_aggregate(
        latest_df, ["id"], output_dir or new_shared_path(spark), "payments"
    )
