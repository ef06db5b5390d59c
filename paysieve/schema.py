"""Schemas and column lists for job inputs and outputs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The two recognised payment statuses; any other value is treated as "unknown".
STATUS_FAILED = "PaymentFailedV0"
STATUS_SUCCEEDED = "PaymentSucceededV0"


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


RAW_SCHEMA = StructType(
    _fields(
        id=StringType(),
        sender_id=StringType(),
        receiver_id=StringType(),
        amount=DoubleType(),
        status=StringType(),
        flowname=StringType(),
        bankfees=DoubleType(),
        timestamp=TimestampType(),
        sender_age=IntegerType(),
        receiver_age=IntegerType(),
    )
)
LABELLED_SCHEMA = StructType(RAW_SCHEMA.fields + _fields(fraud=IntegerType()))
FEED_SCHEMA = StructType(RAW_SCHEMA.fields + _fields(received_at=TimestampType()))
SCORES_SCHEMA = StructType(
    _fields(id=StringType(), model=StringType(), score=DoubleType())
)
SHARD_LINES_SCHEMA = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
LABELLED_COLUMNS = tuple(LABELLED_SCHEMA.names)
NUMERIC_COLUMNS = ("amount", "bankfees", "sender_age", "receiver_age")

# Feature table columns, in output order.
FEATURE_COLUMNS = (
    "id",
    "amount",
    "status",
    "flowname",
    "bankfees",
    "sender_age",
    "receiver_age",
    "fraud",
    "amount_outlier",
    "amount_zscore",
    "sender_age_zscore",
    "receiver_age_zscore",
    "amount_zscore_sender_age",
    "amount_zscore_receiver_age",
    "bankfees_zscore_sender_age",
    "bankfees_zscore_receiver_age",
    "fee_per_transaction",
    "sender_age_zscore_receiver_age",
    "age_diff_sender_receiver",
    "transaction_frequency",
    "transaction_time_diff",
    "hour",
    "weekday",
    "day",
    "is_pension",
    "pensionpaid_transaction_days_diff",
    "sender_total_failed_transactions",
    "seconds_diff_last_failed",
    "flow_fraud_rate",
)
MODEL_INPUTS = tuple(name for name in FEATURE_COLUMNS if name not in ("id", "fraud"))


class SchemaError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, expected: StructType, table_name: str) -> DataFrame:
    """Select the expected columns in order, or raise ``SchemaError`` listing all mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: " + "; ".join(mismatches))
    return df.select(*expected.names)
