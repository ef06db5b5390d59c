"""Versioned output storage, so that a rerun replaces a job's outputs atomically.

Each run writes to a new version directory (``<output_dir>/v000001`` and so on) and
writes a completion marker last. Readers use the latest complete version. Partial
output is never visible, a model is never paired with another run's scaler, and
no files are deleted while they are being read.
"""

import hashlib
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.runtime import resolve_hadoop_path, new_shared_path, spooled

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"

# RFC 4180 quoting, preserving whitespace and microsecond precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


class MissingOutputError(FileNotFoundError):
    """Raised when a required output of an upstream job is missing."""


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, on any file system that Spark can read."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise an error that names the missing output."""
    if not glob_paths(spark, path):
        raise MissingOutputError(
            f"No {description} is stored at {path}; run the job that fits it first."
        )
    return path


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match a glob and contain a completion marker."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{pattern}/{COMPLETE_MARKER}")
    ]


@contextmanager
def publish(spark: SparkSession, output_dir: str | None) -> Iterator[str]:
    """Yield a new version directory, which becomes the current version if the block succeeds."""
    output_dir = output_dir or new_shared_path(spark)
    version_matches = [
        re.search(r"/v(\d+)$", path) for path in glob_paths(spark, f"{output_dir}/v*")
    ]
    next_version = 1 + max(
        (int(match[1]) for match in version_matches if match), default=0
    )
    version_dir = f"{output_dir}/v{next_version:06d}"
    file_system, hadoop_path = resolve_hadoop_path(spark, version_dir)
    file_system.mkdirs(hadoop_path)
    yield version_dir
    _write_marker(spark, version_dir, COMPLETE_MARKER)
    log.info("Published %s", version_dir)


def publish_once(
    spark: SparkSession,
    output_dir: str,
    write_fn: Callable[[str], object],
    input_ids: Sequence[str] = (),
) -> str:
    """Return the current version directory, publishing one with ``write_fn`` if none exists.

    ``input_ids`` identify what ``write_fn`` reads. A version built from other inputs is replaced.
    """
    inputs_marker = (
        "_INPUTS-" + hashlib.sha256("\n".join(input_ids).encode()).hexdigest()
    )
    versions = list_published_versions(spark, output_dir)
    if versions and (
        not input_ids or glob_paths(spark, f"{versions[-1]}/{inputs_marker}")
    ):
        log.info("Keeping what an earlier run published under %s", output_dir)
    else:
        with publish(spark, output_dir) as version_dir:
            write_fn(version_dir)
            _write_marker(spark, version_dir, inputs_marker)
    return get_current_version(spark, output_dir)


def list_published_versions(spark: SparkSession, output_dir: str) -> list[str]:
    """List the complete version directories under ``output_dir``, oldest first."""
    return list_complete_folders(spark, f"{output_dir}/v[0-9]*")


def get_current_version(
    spark: SparkSession, output_dir: str, description: str = "output"
) -> str:
    """Return the latest complete version directory under ``output_dir``."""
    versions = list_published_versions(spark, output_dir)
    if not versions:
        raise MissingOutputError(
            f"No {description} has been published under {output_dir}."
        )
    return versions[-1]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, which truncates its lineage."""
    (df.coalesce(1) if df.isLocal() else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each table as Parquet to ``<output_dir>/<name>``."""
    for name, df in tables.items():
        write_table(df, f"{output_dir}/{name}")


def load_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet table written by an upstream job."""
    return spark.read.parquet(require_path(spark, path, description))


def write_csv(df: DataFrame, path: str, *, folder_per: str | None = None) -> None:
    """Write CSV with a header. Reading the part files in name order preserves any sort order."""
    writer = df.write.options(**CSV_OPTIONS)
    if folder_per:
        writer = writer.partitionBy(folder_per)
    writer.csv(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Materialize a DataFrame once, write it as CSV, and return the materialized copy for reuse."""
    df = spooled(df)
    write_csv(df, path)
    return df


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. The round trip is lossless for tables without nulls."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).na.fill("")


def _write_marker(spark: SparkSession, directory: str, name: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{directory}/{name}")
    file_system.create(hadoop_path, False).close()
