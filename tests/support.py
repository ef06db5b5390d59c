"""Helpers for building small tables and for comparing results."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.runtime import create_local_table
from paysieve.schema import LABELLED_SCHEMA, STATUS_SUCCEEDED
from paysieve.sources.tables import TABLE_SCHEMAS


def get_shared_tables_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_payment(payment_id: str, **columns) -> dict:
    """Build a synthetic payment record, overriding the defaults with ``columns``."""
    return {
        "id": payment_id,
        "sender_id": "A",
        "receiver_id": "X",
        "amount": 100.0,
        "status": STATUS_SUCCEEDED,
        "flowname": "f1",
        "bankfees": 0.0,
        "timestamp": parse_utc("2025-05-13 10:00:00"),
        "sender_age": 40,
        "receiver_age": 30,
        "fraud": 0,
        **columns,
    }


def create_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType = LABELLED_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_table_file(data_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert list(zip(actual.column_names, actual.schema.types, strict=True)) == list(
        zip(expected.column_names, expected.schema.types, strict=True)
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-10
    )


def _normalize_types(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    timestamp_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, timestamp_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pandas()


def brute_force_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs (ties count as half)."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def brute_force_average_precision(
    labels: Sequence[int], scores: Sequence[float]
) -> float:
    """Compute average precision directly from its definition."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def vectors(
    spark: SparkSession, points: np.ndarray, labels: Sequence[int] | None = None
) -> DataFrame:
    """Create a DataFrame of ``id``, ``fraud`` and ``features`` whose IDs sort in input order."""
    labels = [0] * len(points) if labels is None else labels
    rows = [
        (f"{i:05d}", int(labels[i]), point)
        for i, point in enumerate(points.astype(float))
    ]
    return create_local_table(
        spark, rows, "id string, fraud int, features array<double>"
    )


def read_csv_files(directory: str | Path) -> pd.DataFrame:
    """Read and concatenate a directory's CSV part files in filename order."""
    files = sorted(Path(directory).glob("part-*.csv"))
    return pd.concat(
        [pd.read_csv(file, dtype={"id": str}) for file in files], ignore_index=True
    )
