"""Training helpers for the three supervised models, and the end-to-end scoring pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from paysieve.models.boosting import BoostedModel
from paysieve.models.classifier import Classifier
from paysieve.models.logistic import LogisticModel
from paysieve.models.tree import TreeModel
from paysieve.operators.history import with_history
from paysieve.operators.oversampling import BalancedSet, oversample
from paysieve.operators.preparation import PreparedData, Preprocessor
from paysieve.operators.sampling import training_rows
from paysieve.runtime import run_concurrently

CLASSIFIERS = (LogisticModel, TreeModel, BoostedModel)


def get_classifier_class(name: str) -> type[Classifier]:
    """Look up a class in ``CLASSIFIERS`` by model name."""
    classes_by_name = {
        classifier_cls.name: classifier_cls for classifier_cls in CLASSIFIERS
    }
    if name not in classes_by_name:
        raise ValueError(f"The model must be one of {', '.join(classes_by_name)}.")
    return classes_by_name[name]


def fit_logistic_and_tree(balanced: BalancedSet) -> list[Classifier]:
    """Fit the two models that need no validation set on the same balanced data."""
    spark = balanced.rows.sparkSession
    return run_concurrently(
        spark, lambda: LogisticModel.fit(balanced), lambda: TreeModel.fit(balanced)
    )


def train_all(df: DataFrame) -> list[Classifier]:
    """Train all ``CLASSIFIERS`` concurrently on the same data, which must not be oversampled yet."""
    simple_models, boosted_model = run_concurrently(
        df.sparkSession,
        lambda: fit_logistic_and_tree(oversample(df)),
        lambda: BoostedModel.train(df),
    )
    return [*simple_models, boosted_model]


@dataclass(frozen=True)
class FraudScorer:
    """All that it takes to score a payment: feature state, scaler and model."""

    preprocessor: Preprocessor
    classifier: Classifier

    @classmethod
    def train(
        cls, data: PreparedData, classifier_cls: type[Classifier] = BoostedModel
    ) -> Self:
        """Train a ``classifier_cls`` model on the training split."""
        return cls(
            data.preprocessor, classifier_cls.train(training_rows(data.vectors()))
        )

    def features(self, payments_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Build features for imputed payments, computing history from ``payments_df`` only."""
        return self.preprocessor.state.transform(with_history(payments_df), keep)

    def score(self, features_df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Score a feature table that this scorer's feature state has made."""
        return self.classifier.score(
            self.preprocessor.scaler.scaled_vectors(features_df, keep)
        )

    def save(self, spark: SparkSession, base_path: str) -> None:
        """Save the preprocessor and classifier under ``base_path``."""
        run_concurrently(
            spark,
            lambda: self.preprocessor.save(spark, base_path),
            lambda: self.classifier.save(base_path),
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        base_path: str,
        classifier_cls: type[Classifier] = BoostedModel,
    ) -> Self:
        """Load a saved scorer. Raises ``MissingOutputError`` if any component is missing."""
        preprocessor, classifier = run_concurrently(
            spark,
            lambda: Preprocessor.load(spark, base_path),
            lambda: classifier_cls.load(spark, base_path),
        )
        return cls(preprocessor, classifier)
