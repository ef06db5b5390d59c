"""Standardisation of model input features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paysieve.functions.arithmetic import stable_mean, stable_stddev
from paysieve.runtime import create_local_table
from paysieve.schema import MODEL_INPUTS
from paysieve.sources.storage import load_table, write_table


@dataclass(frozen=True)
class Scaler:
    """Subtracts each feature's mean and divides by its population standard deviation.

    Constant features are only centred. MLlib's scaler differs in both respects: it uses the
    sample standard deviation, and it maps a constant feature to 0 even if it varies in a new batch.
    """

    inputs: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS) -> Self:
        """Compute the mean and standard deviation of every input column in a single scan."""
        values_sql = ", ".join(f"double({name})" for name in input_cols)
        value = col("value")
        moments = (
            df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
            .groupBy("position")
            .agg(stable_mean(value), stable_stddev(value, population=True))
            .collect()
        )
        if not moments:
            return cls(
                tuple(input_cols), (0.0,) * len(input_cols), (0.0,) * len(input_cols)
            )
        _, means, stds = zip(*sorted(moments), strict=True)
        return cls(tuple(input_cols), means, stds)

    def scaled_columns(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns, followed by each scaled feature under its original name."""
        named_exprs = zip(self._expressions(), self.inputs, strict=True)
        return df.selectExpr(
            *keep, *[f"{expr} AS {name}" for expr, name in named_exprs]
        )

    def scaled_vectors(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns, followed by a ``features`` array of the scaled values."""
        return df.selectExpr(
            *keep, f"array({', '.join(self._expressions())}) AS features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler as a Parquet table with one row per feature."""
        rows = zip(
            range(len(self.inputs)), self.inputs, self.means, self.stds, strict=True
        )
        df = create_local_table(
            spark, rows, "position int, feature string, mean double, std double"
        )
        write_table(df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved scaler, raising ``MissingOutputError`` if none exists."""
        rows = sorted(load_table(spark, path, "scaler").collect())
        _, input_cols, means, stds = zip(*rows, strict=True)
        return cls(input_cols, means, stds)

    def _expressions(self) -> list[str]:
        return [
            f"({name} - double('{mean!r}')) / double('{std or 1.0!r}')"
            for name, mean, std in zip(self.inputs, self.means, self.stds, strict=True)
        ]
