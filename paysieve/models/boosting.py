"""Gradient-boosted trees with early stopping on a validation metric.

MLlib supports neither early-stopping patience nor warm starts. However, earlier trees don't
depend on later ones, so we train past the expected stopping round, evaluate all rounds in one
scan of the validation set, and truncate the ensemble at the stopping round. The first tree is
MLlib's initial estimate; each later tree is a gradient step scaled by the learning rate.
"""

import json
import logging
import math
from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode

from paysieve.functions.draws import SEED
from paysieve.models.binned_trees import fit_boosted_trees
from paysieve.models.binning import BinnedRows
from paysieve.models.classifier import Classifier, rank_features, with_leaf_indices
from paysieve.models.staged_scores import staged_threshold_counts
from paysieve.models.tree_export import to_mllib_gbt_model
from paysieve.operators import metrics
from paysieve.operators.blocks import to_matrix, has_mllib_vectors
from paysieve.operators.fitting import fit_when_cache_available
from paysieve.operators.oversampling import oversample
from paysieve.operators.sampling import class_sizes, in_sample
from paysieve.runtime import (
    checkpoint_table,
    new_scratch_path,
    create_local_table,
    run_concurrently,
)
from paysieve.schema import MODEL_INPUTS

log = logging.getLogger(__name__)

MAX_ROUNDS = 100
MAX_DEPTH = 6
LEARNING_RATE = 0.3
EARLY_STOPPING_ROUNDS = 10
VALIDATION_FRACTION = Fraction(1, 5)

# Supported early-stopping metrics: 1 if higher is better, -1 if lower is better.
STOP_METRICS = {"average_precision": 1, "logloss": -1}
DEFAULT_STOP_METRIC = "average_precision"


class RoundMetrics(NamedTuple):
    """Metrics for the first ``round_no`` trees. Precision is undefined without fraud rows."""

    round_no: int
    average_precision: float | None = None
    logloss: float | None = None

    def merit(self, metric: str) -> float:
        value = getattr(self, metric)
        return -math.inf if value is None else STOP_METRICS[metric] * value


class BoostedModel(Classifier):
    """Boosted trees with logistic loss. ``validation_curve`` is only populated by training."""

    name = "boosted_trees"
    model_type = GBTClassificationModel

    def __init__(
        self,
        model: GBTClassificationModel,
        validation_curve: Sequence[RoundMetrics] = (),
    ):
        super().__init__(model)
        self.validation_curve = tuple(validation_curve)

    @classmethod
    def train(cls, df: DataFrame, stop_metric: str = DEFAULT_STOP_METRIC) -> Self:
        if stop_metric not in STOP_METRICS:
            raise ValueError(
                f"The stop metric must be one of {', '.join(STOP_METRICS)}."
            )
        return cls.fit(*split_train_validation(df), stop_metric=stop_metric)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        validation_df: DataFrame,
        max_rounds: int = MAX_ROUNDS,
        stop_metric: str = DEFAULT_STOP_METRIC,
    ) -> Self:
        """Fit until the validation metric has not improved for ``EARLY_STOPPING_ROUNDS`` rounds."""
        boosted, curves = cls.fit_past_stops(
            train_df, validation_df, [stop_metric], max_rounds
        )
        curve = curves[stop_metric]
        log.info("Boosting stopped with %s", curve[-1])
        return cls(boosted._first_trees(len(curve)), curve)

    @classmethod
    def fit_past_stops(
        cls,
        train_df: DataFrame,
        validation_df: DataFrame,
        stop_metrics: Sequence[str],
        max_rounds: int = MAX_ROUNDS,
    ) -> tuple[Self, dict[str, list[RoundMetrics]]]:
        """Return the untruncated model and each metric's curve up to its stopping round.

        Metrics plateau early when the validation set has few fraud rows, so a smaller ensemble
        is tried first in that case. This saves time and does not affect the curves.
        """
        estimated_rounds = 2 * (EARLY_STOPPING_ROUNDS + class_sizes(validation_df)[1])
        for n_trees in sorted({min(estimated_rounds, max_rounds), max_rounds}):
            boosted = cls.fit_trees(train_df, n_trees)
            curve = boosted.progress(validation_df)
            stop_rounds = {
                m: stopping_round([point.merit(m) for point in curve])
                for m in stop_metrics
            }
            if all(stop_rounds.values()):
                break
        return boosted, {
            metric: curve[:stop_round] for metric, stop_round in stop_rounds.items()
        }

    @classmethod
    def fit_trees(
        cls, df: DataFrame, n_trees: int, whole_rows: int | None = None
    ) -> Self:
        """Fit ``n_trees`` trees, using MLlib for vector features and ``BinnedRows`` for arrays."""
        estimator = GBTClassifier(
            labelCol="fraud",
            maxIter=n_trees,
            maxDepth=MAX_DEPTH,
            stepSize=LEARNING_RATE,
            seed=SEED,
        )
        if has_mllib_vectors(df):
            return cls(fit_when_cache_available(estimator, df))
        binned = BinnedRows.of(df, estimator.getMaxBins(), whole_rows)
        weights = [1.0] + [LEARNING_RATE] * (n_trees - 1)
        trees = fit_boosted_trees(binned, weights, MAX_DEPTH)
        return cls(
            to_mllib_gbt_model(df.sparkSession, estimator, trees, weights, binned.edges)
        )

    def explanations(self, df: DataFrame) -> dict[str, DataFrame]:
        spark = df.sparkSession
        schema = "round_no int, average_precision double, logloss double"
        return {
            "validation_curve": create_local_table(
                spark, self.validation_curve, schema
            ),
            "split_counts": self.split_counts(spark),
        }

    def split_counts(self, spark: SparkSession) -> DataFrame:
        """Rank features by the number of splits that use them."""
        split_features = self._nodes["feature"].to_numpy()
        counts = np.bincount(
            split_features[split_features >= 0], minlength=len(MODEL_INPUTS)
        )
        return rank_features(spark, counts.tolist(), "split_count", "long")

    def score_by_round(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and ``round_no``, with the ``score`` after that round."""
        leaf_values, tree_offsets = self._leaf_steps()

        @arrow_udf("array<double>")
        def staged_margins(leaf_indices: pa.Array) -> pa.Array:
            margins = leaf_values[
                to_matrix(leaf_indices).astype(int) + tree_offsets
            ].cumsum(axis=1)
            return pa.array(list(margins))

        passthrough_cols = [column for column in df.columns if column != "features"]
        return (
            with_leaf_indices(self.model, df)
            .select(
                *passthrough_cols,
                posexplode(staged_margins(vector_to_array("leaf"))).alias(
                    "tree", "margin"
                ),
            )
            .selectExpr(
                *passthrough_cols,
                "tree + 1 AS round_no",
                "1 / (1 + exp(-2 * margin)) AS score",
            )
        )

    def steps_by_round(self, df: DataFrame) -> DataFrame:
        """Aggregate per-round scores with ``staged_threshold_counts`` for metric computation."""
        leaf_values, tree_offsets = self._leaf_steps()
        leaves_df = with_leaf_indices(self.model, df.select("fraud", "features"))
        leaves_df = leaves_df.select(
            "fraud", vector_to_array("leaf", "float32").alias("leaves")
        )
        return staged_threshold_counts(
            leaves_df, np.split(leaf_values, tree_offsets[1:])
        )

    def progress(self, df: DataFrame) -> list[RoundMetrics]:
        """Evaluate the model on labelled data after each boosting round."""
        counts_df = self.steps_by_round(df).withColumnRenamed("round_no", "model")
        grouped = metrics.with_cumulative_counts(counts_df).groupBy("model")
        metrics_df = grouped.agg(*metrics.curve_area_aggregates(), metrics.logloss())
        by_round = {
            r.model: r for r in metrics_df.select("model", *STOP_METRICS).collect()
        }
        return [
            RoundMetrics(*by_round.get(n, [n]))
            for n in range(1, self.model.getNumTrees + 1)
        ]

    @cached_property
    def _saved(self) -> str:
        """Path to a saved copy of the model. MLlib only exposes tree nodes in its saved format."""
        path = new_scratch_path(SparkSession.active())
        self.model.save(path)
        return path

    @cached_property
    def _nodes(self) -> pa.Table:
        """All nodes sorted by tree and ID (leaves left to right). Leaves have ``feature`` -1."""
        nodes_df = SparkSession.active().read.parquet(f"{self._saved}/data")
        nodes_df = nodes_df.select(col("treeID").alias("tree"), "nodeData.*")
        nodes_df = nodes_df.selectExpr(
            "tree", "id", "prediction", "split.featureIndex AS feature"
        )
        return nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])

    def _leaf_steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's margin contribution and the offset of each tree's first leaf."""
        leaves = self._nodes.filter(self._nodes["feature"].to_numpy() < 0)
        tree_ids = leaves["tree"].to_numpy()
        leaf_values = (
            leaves["prediction"].to_numpy() * np.array(self.model.treeWeights)[tree_ids]
        )
        return leaf_values, np.unique(tree_ids, return_index=True)[1]

    def _first_trees(self, n_trees: int) -> GBTClassificationModel:
        """Return an MLlib model of the first ``n_trees``, loaded from a truncated saved copy."""
        if n_trees == self.model.getNumTrees:
            return self.model
        spark = SparkSession.active()
        path = new_scratch_path(spark)
        for subdir in ("data", "treesMetadata"):
            df = spark.read.parquet(f"{self._saved}/{subdir}")
            df.where(df[0] < n_trees).write.parquet(f"{path}/{subdir}")
        metadata = json.loads(spark.read.text(f"{self._saved}/metadata").first().value)
        metadata_df = create_local_table(
            spark, [[json.dumps(metadata | {"numTrees": n_trees})]], "v string"
        )
        metadata_df.coalesce(1).write.text(f"{path}/metadata")
        return GBTClassificationModel.load(path)


def split_train_validation(df: DataFrame) -> list[DataFrame]:
    """Split off a validation set, then oversample only the training set to avoid leakage."""
    is_validation = in_sample(df, VALIDATION_FRACTION, "validation")
    return run_concurrently(
        df.sparkSession,
        lambda: oversample(df.where(~is_validation)).rows,
        lambda: checkpoint_table(df.where(is_validation)),
    )


def stopping_round(
    curve: Sequence[float], patience: int = EARLY_STOPPING_ROUNDS
) -> int | None:
    """Return the first round (1-based) with no improvement for ``patience`` rounds, or ``None``."""
    best_index = 0
    for index, value in enumerate(curve):
        if value > curve[best_index]:
            best_index = index
        if index - best_index >= patience:
            return index + 1
    return None
