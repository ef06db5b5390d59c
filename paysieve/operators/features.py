"""Build the feature table from null-filled raw payments."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from paysieve.functions.payment import (
    age_gap,
    calendar_features,
    fee_ratio,
    status_code,
)
from paysieve.operators.flows import (
    encode_flows,
    fit_flows,
    pooled_fraud_rate,
    fit_flows_with_dictionary,
)
from paysieve.operators.history import with_history
from paysieve.operators.lookup import materialize_summary
from paysieve.operators.statistics import (
    fit_statistics,
    with_global_zscores,
    with_group_zscores,
)
from paysieve.runtime import run_concurrently
from paysieve.schema import FEATURE_COLUMNS
from paysieve.sources.storage import load_table, write_table


@dataclass(frozen=True)
class FeatureState:
    """Fitted statistics and flow encodings used to compute features.

    Once fitted, it transforms payments without needing their labels and, apart from
    sender history, independently of the other rows in the batch.
    """

    statistics: DataFrame
    flows: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame, dictionary: DataFrame | None = None) -> Self:
        """Fit on null-filled, labelled payments, taking flow codes from ``dictionary`` if given."""

        def fit_flow_encodings() -> DataFrame:
            if dictionary is None:
                return fit_flows(payments)
            return fit_flows_with_dictionary(payments, dictionary)

        return cls(
            *run_concurrently(
                payments.sparkSession,
                lambda: fit_statistics(payments),
                fit_flow_encodings,
            )
        )

    def transform(self, payments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Compute features for null-filled payments that have the ``with_history`` columns.

        The output includes ``fraud`` if the input does, and ends with the columns in ``keep``.
        Unseen flows fall back to the overall fraud rate of the training data.
        """
        standardized = with_group_zscores(
            with_global_zscores(payments, self.statistics), self.statistics
        )
        features = encode_flows(standardized, self.flows).withColumns(
            {
                "status": status_code(),
                "flowname": col("flow_code"),
                "flow_fraud_rate": coalesce(
                    "flow_fraud_rate", pooled_fraud_rate(self.flows)
                ),
                "fee_per_transaction": fee_ratio(),
                "age_diff_sender_receiver": age_gap(),
                **calendar_features(),
            }
        )
        has_label = "fraud" in payments.columns
        return features.selectExpr(
            *[c for c in FEATURE_COLUMNS if has_label or c != "fraud"], *keep
        )

    def save(self, path: str) -> None:
        """Write the state as two Parquet tables under ``path``."""
        write_table(self.statistics, f"{path}/statistics")
        write_table(self.flows, f"{path}/flows")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved state; raises ``MissingOutputError`` if either table is missing."""
        return cls(
            materialize_summary(
                load_table(spark, f"{path}/statistics", "feature state")
            ),
            materialize_summary(load_table(spark, f"{path}/flows", "feature state")),
        )


def build_feature_table(
    payments: DataFrame,
    dictionary: DataFrame | None = None,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Fit a ``FeatureState`` on null-filled, labelled payments and transform the same payments."""
    state, payments_with_history = run_concurrently(
        payments.sparkSession,
        lambda: FeatureState.fit(payments, dictionary),
        lambda: with_history(payments, tie_breakers),
    )
    return state.transform(payments_with_history)
