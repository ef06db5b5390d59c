"""Jobs that analyse the parties and payment patterns linked to confirmed fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from paysieve.functions.payment import age_gap, is_failure
from paysieve.operators import graph
from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.history import find_failure_streaks
from paysieve.operators.skew import lookup_join
from paysieve.schema import RAW_COLUMNS, STATUS_SUCCEEDED
from paysieve.sources.tables import read_payments


def fraud_to_older_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atypical fraudulent payments whose sender is younger than the receiver."""
    frauds = fill_nulls(read_payments(spark, data_dir).where("fraud = 1"))
    return frauds.where("sender_age < receiver_age").select(
        *RAW_COLUMNS, age_gap().alias("age_diff_sender_receiver")
    )


def fraud_party_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed payments whose sender or receiver was party to a fraudulent payment."""
    payments = read_payments(spark, data_dir)
    failures = fill_nulls(payments.where(is_failure()))
    return graph.filter_by_parties(
        failures, graph.distinct_parties(payments.where("fraud = 1"))
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive failures per sender, with the next attempt's delay and fraud label."""
    return find_failure_streaks(read_payments(spark, data_dir))


def fraud_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parties into circles, the connected components of the fraudulent payment graph."""
    frauds = fill_nulls(read_payments(spark, data_dir).where("fraud = 1"))
    members = graph.connected_components(frauds)
    sender_totals = frauds.groupBy(col("sender_id").alias("party_id")).agg(
        count("*").alias("frauds"), F.sum("amount").alias("amount")
    )
    circle_totals = (
        members.join(sender_totals, "party_id", "left")
        .groupBy("circle_id")
        .agg(
            count("*").alias("circle_parties"),
            F.sum("frauds").alias("circle_frauds"),
            F.sum("amount").alias("circle_amount"),
        )
    )
    enriched = lookup_join(members, circle_totals, ["circle_id"], ["party_id"])
    return enriched.select("party_id", *circle_totals.columns)


def fraud_party_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hops from any fraud party to each party over successful payments."""
    payments = read_payments(spark, data_dir)
    sources = graph.distinct_parties(payments.where("fraud = 1"))
    distances = graph.shortest_path_lengths(
        sources, payments.where(col("status") == STATUS_SUCCEEDED)
    )
    return graph.distinct_parties(payments).join(distances, "party_id", "left")
