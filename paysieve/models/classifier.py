"""Base class and shared helpers for the three supervised models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from paysieve.functions.confusion import apply_threshold
from paysieve.operators.blocks import with_mllib_vectors
from paysieve.runtime import create_local_table
from paysieve.schema import MODEL_INPUTS
from paysieve.sources.storage import require_path


class Classifier(ABC):
    """Wrapper for an MLlib model fitted on ``id``, ``fraud`` and a scaled ``features`` array."""

    name: ClassVar[str]
    model_type: ClassVar[type]

    def __init__(self, model: Model):
        self.model = model

    @classmethod
    @abstractmethod
    def train(cls, df: DataFrame) -> Self:
        """Oversample the training data and fit a model on the result."""

    @abstractmethod
    def explanations(self, df: DataFrame) -> dict[str, DataFrame]:
        """Return model explanation tables for ``df``, keyed by name."""

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``model``, ``score`` (probability) and ``fraud_predicted``."""
        # A tree trained without fraud rows outputs no probability for that class.
        probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
        scored_df = self.model.transform(with_mllib_vectors(df)).select(
            *[column for column in df.columns if column != "features"],
            lit(self.name).alias("model"),
            probability.alias("score"),
        )
        return scored_df.withColumn("fraud_predicted", apply_threshold(col("score")))

    def save(self, base_path: str) -> None:
        """Save the model in MLlib format to ``<base_path>/models/<name>``."""
        self.model.save(f"{base_path}/models/{self.name}")

    @classmethod
    def load(cls, spark: SparkSession, base_path: str) -> Self:
        """Load a saved model. Raises ``MissingOutputError`` if it does not exist."""
        path = require_path(
            spark, f"{base_path}/models/{cls.name}", f"{cls.name} model"
        )
        return cls(cls.model_type.load(path))


def with_leaf_indices(model: Model, df: DataFrame) -> DataFrame:
    """Add a ``leaf`` column with the row's leaf index in each tree, numbered left to right."""
    unused_outputs = (model.predictionCol, model.rawPredictionCol, model.probabilityCol)
    leaf_only_params = {model.leafCol: "leaf", **dict.fromkeys(unused_outputs, "")}
    return model.transform(with_mllib_vectors(df), leaf_only_params)


def rank_features(
    spark: SparkSession, values: Sequence[float], value_col: str, sql_type: str
) -> DataFrame:
    """Rank the model's features by descending value, breaking ties by feature name."""
    pairs = sorted(
        zip(MODEL_INPUTS, values, strict=True), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (feature, value, rank) for rank, (feature, value) in enumerate(pairs, start=1)
    ]
    return create_local_table(
        spark, rows, f"feature string, {value_col} {sql_type}, {value_col}_rank int"
    )
