"""Helpers for applying vectorised Python functions to a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.llm.rows import with_struct_fields

MAX_SLICE_SIZE = 2 * 2**20

Columns = Mapping[str, pa.Array | np.ndarray | list]
ComputeFn = Callable[[pa.Array], Columns]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def with_computed_columns(
    df: DataFrame, input_col: Column, ddl: str, make_compute_fn: Callable[[], ComputeFn]
) -> DataFrame:
    """Add the columns declared in ``ddl``, computed from the string or array ``input_col``.

    Each task calls ``make_compute_fn`` once and applies the returned function to every slice.
    Only ``input_col`` is serialised to the Python workers.
    """
    schema = arrow_schema(ddl)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_fn = None
        for batch in batches:
            for row_slice in slice_by_size(value_lengths(batch), MAX_SLICE_SIZE):
                compute_fn = compute_fn or make_compute_fn()
                yield to_record_batch(
                    compute_fn(batch[row_slice]), schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return with_struct_fields(
        df, arrow_udf(compute_batches, ddl).asNondeterministic()(input_col)
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Driver only: executors can't parse DDL."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns in ``schema``, converted to the declared types."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def slice_by_size(item_sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of at most ``max_size``, excluding each one's first item."""
    slice_ids = np.cumsum(item_sizes, dtype=np.int64) // max_size
    boundaries = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(slice_ids),
    ]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting the flat ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
