"""Readers for the Parquet input tables in a data directory, with schema validation."""

from pyspark.sql import DataFrame, SparkSession

from paysieve import schema
from paysieve.operators.cleaning import fill_nulls, keep_first_deliveries, label_batch
from paysieve.operators.reports import label_scores

TABLE_SCHEMAS = {
    "payments": schema.LABELLED_SCHEMA,
    "batch_nonfraud": schema.RAW_SCHEMA,
    "batch_fraud": schema.RAW_SCHEMA,
    "payment_feed": schema.FEED_SCHEMA,
    "payment_scores": schema.SCORES_SCHEMA,
    "shard_lines": schema.SHARD_LINES_SCHEMA,
}

FILES_PER_TRIGGER_SETTING = "spark.paysieve.filesPerDelivery"
DEFAULT_FILES_PER_TRIGGER = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return schema.enforce_schema(df, TABLE_SCHEMAS[name], name)


def fingerprint_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(f"{data_dir}/{name}.parquet")
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    files_per_trigger = spark.conf.get(
        FILES_PER_TRIGGER_SETTING, str(DEFAULT_FILES_PER_TRIGGER)
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled payment history without filling nulls."""
    return read_table(spark, data_dir, "payments")


def read_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming batch, labelled and deduplicated to one row per payment."""
    return label_batch(
        read_table(spark, data_dir, "batch_nonfraud"),
        read_table(spark, data_dir, "batch_fraud"),
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled live feed, keeping the first record received for each payment."""
    return keep_first_deliveries(read_table(spark, data_dir, "payment_feed"))


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the screening models' scores, deduplicated and joined to the null-filled payments."""
    scores_df = read_table(spark, data_dir, "payment_scores")
    return label_scores(scores_df, fill_nulls(read_payments(spark, data_dir)))
