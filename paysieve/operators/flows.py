"""Integer encoding and fraud rates for payment flows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from paysieve.functions.payment import UNKNOWN_CODE
from paysieve.operators.lookup import broadcast_summary, materialize_summary
from paysieve.operators.ordered import with_row_number

DICTIONARY_COLUMNS = ("flowname", "flow_code")


def compute_flow_fraud_rates(payments: DataFrame) -> DataFrame:
    """Compute ``flow_payments``, ``flow_frauds`` and the unsmoothed ``flow_fraud_rate`` per flow."""
    return payments.groupBy("flowname").agg(
        count("*").alias("flow_payments"),
        F.sum("fraud").alias("flow_frauds"),
        avg("fraud").alias("flow_fraud_rate"),
    )


def pooled_fraud_rate(flows: DataFrame) -> Column:
    """Return the overall fraud rate of ``flows`` as a scalar subquery, or 0 if there are none."""
    return flows.selectExpr(
        "coalesce(sum(flow_frauds) / sum(flow_payments), 0D)"
    ).scalar()


def fit_flows(payments: DataFrame) -> DataFrame:
    """Compute per-flow fraud rates and a zero-based ``flow_code``, ordering names by code point."""
    numbered = with_row_number(
        materialize_summary(compute_flow_fraud_rates(payments)),
        [],
        ["flowname"],
        "flow_code",
    )
    return materialize_summary(
        numbered.withColumn("flow_code", (col("flow_code") - 1).cast("int"))
    )


def encode_flows(payments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left join the dictionary on ``flowname``. Unmatched names get ``flow_code`` -1."""
    encoded = payments.join(broadcast_summary(dictionary), "flowname", "left")
    return encoded.na.fill({"flow_code": UNKNOWN_CODE})


def fit_flows_with_dictionary(payments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Like ``fit_flows``, but with codes from ``dictionary``. Unknown flows share a pooled rate."""
    flows = materialize_summary(
        encode_flows(
            compute_flow_fraud_rates(payments), dictionary.select(*DICTIONARY_COLUMNS)
        )
    )
    is_unknown = col("flow_code") == UNKNOWN_CODE
    fraud_rate = when(is_unknown, pooled_fraud_rate(flows.where(is_unknown))).otherwise(
        col("flow_fraud_rate")
    )
    return materialize_summary(flows.withColumn("flow_fraud_rate", fraud_rate))
