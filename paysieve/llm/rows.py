"""Helpers for adding result columns to DataFrames with arbitrary columns, nulls and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, xxhash64, zeroifnull


def document_key() -> Column:
    """Build a key that identifies a document even if its id is duplicated or null.

    Duplicate rows share a key. Keys sort by ``doc_id`` with nulls last, then by text hash.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        zeroifnull("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "_results")
    df = df.withColumn(temp_name, struct_col)
    return (
        df.drop(*df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a key-value lookup table and return the result and the value column's name.

    Uses a shuffle hash join built on the narrow lookup table to avoid sorting full-text rows.
    """
    key_name = unique_column_name(df, "_key")
    value_name = unique_column_name(df, "_value")
    lookup_df = lookup_df.toDF(key_name, value_name).hint("shuffle_hash")
    return (
        df.withColumn(key_name, key).join(lookup_df, key_name, "left").drop(key_name),
        value_name,
    )
