"""Train/test split and preprocessing shared by all detectors. Nothing is fitted on test rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators.cleaning import fill_nulls, ensure_unique_ids
from paysieve.operators.features import FeatureState, build_feature_table
from paysieve.operators.history import with_history
from paysieve.operators.sampling import training_rows, with_split
from paysieve.operators.scaling import Scaler
from paysieve.runtime import spooled, run_concurrently
from paysieve.sources.storage import load_table

NON_FEATURE_COLUMNS = ("id", "fraud", "split")


@dataclass(frozen=True)
class Preprocessor:
    """The fitted feature state and scaler that turn an imputed payment into a feature vector."""

    state: FeatureState
    scaler: Scaler

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature state and scaler under ``path``."""
        run_concurrently(
            spark,
            lambda: self.state.save(f"{path}/feature_state"),
            lambda: self.scaler.save(spark, f"{path}/scaler"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the feature state and scaler; raise ``MissingOutputError`` if either is missing."""
        state, scaler = run_concurrently(
            spark,
            lambda: FeatureState.load(spark, f"{path}/feature_state"),
            lambda: Scaler.load(spark, f"{path}/scaler"),
        )
        return cls(state, scaler)


@dataclass(frozen=True)
class PreparedData:
    """Imputed payments, their unscaled features with ``split``, and the fitted preprocessor."""

    payments: DataFrame
    features: DataFrame
    preprocessor: Preprocessor

    @classmethod
    def from_payments(cls, payments: DataFrame) -> Self:
        """Ensure unique ids, impute and split labelled payments, then fit on the training set."""
        return cls.from_split(with_split(fill_nulls(ensure_unique_ids(payments))))

    @classmethod
    def from_split(cls, payments: DataFrame) -> Self:
        """Fit on the training ``split`` of imputed payments. History features use all payments."""
        state, history = run_concurrently(
            payments.sparkSession,
            lambda: FeatureState.fit(training_rows(payments)),
            lambda: with_history(payments),
        )
        features = spooled(state.transform(history, keep=["split"]))
        scaler = Scaler.fit(training_rows(features))
        return cls(payments.drop("split"), features, Preprocessor(state, scaler))

    def vectors(self, keep: Sequence[str] = NON_FEATURE_COLUMNS) -> DataFrame:
        """Return each payment's scaled features in the array column ``features``."""
        return self.preprocessor.scaler.scaled_vectors(self.features, keep)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the payments, features and preprocessor so that another run can train from them."""
        run_concurrently(
            spark,
            lambda: self.payments.write.parquet(f"{path}/payments"),
            lambda: self.features.write.parquet(f"{path}/features"),
            lambda: self.preprocessor.save(spark, path),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the data written by ``save``."""
        return cls(
            load_table(spark, f"{path}/payments", "payment table"),
            load_table(spark, f"{path}/features", "feature table"),
            Preprocessor.load(spark, path),
        )


def prepare_unsplit_vectors(payments: DataFrame) -> DataFrame:
    """Return ``id``, ``fraud`` and scaled ``features``, fitted on all payments with no test set."""
    features = spooled(build_feature_table(fill_nulls(payments)))
    return Scaler.fit(features).scaled_vectors(features, ["id", "fraud"])
