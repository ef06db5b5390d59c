"""Read, validate and parse raw CSV exports.

Exports are never quoted, and they need stricter validation than Spark's CSV
reader provides: it trims numbers, accepts ``NaN`` as a number and silently skips
blank lines. The files are therefore scanned as text, and each line is validated
and cast against the declared schema with native expressions.
"""

import math
import uuid
from fnmatch import fnmatchcase
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructField

from paysieve.operators.cleaning import fill_nulls
from paysieve.operators.lookup import broadcast_summary
from paysieve.runtime import resolve_hadoop_path, spooled
from paysieve.schema import NUMERIC_COLUMNS, RAW_SCHEMA, RAW_COLUMNS

# File families as (name, fraud label, file name glob).
FILE_FAMILIES = (
    ("nonfraud", 0, "*_nonfraud_*.csv"),
    ("fraud", 1, "*_fraud*.csv"),
)
HEADER = ",".join(RAW_COLUMNS)
KEY_COLUMNS = ("id", "sender_id", "receiver_id")
DEFECT_TYPES = ("bad_shape", "bad_key", "bad_number", "bad_timestamp")

# Regex that a raw field must match, by data type.
TYPE_PATTERNS = {
    "double": r"[+-]?(\d+(\.\d*)?|\.\d+)",
    "int": r"[+-]?\d+",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d",
}


def read_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and validate the exports in ``input_dir``, giving each data line a unique ``line_id``.

    Large files are split into blocks and read in parallel. The first line of a file's
    first block is dropped as its header, regardless of content.
    """
    family_glob = "{" + ",".join(pattern for _, _, pattern in FILE_FAMILIES) + "}"
    visible_df = spark.read.text(input_dir, lineSep="\n", pathGlobFilter=family_glob)
    lines_df = _lines(
        visible_df, "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    )
    if hidden_files := _list_hidden_files(spark, input_dir):
        lines_df = lines_df.union(
            _lines(_scan_via_aliases(spark, hidden_files), "unhex(_metadata.file_name)")
        )
    lines_df = lines_df.withColumn("line_id", monotonically_increasing_id())
    # The ids depend on the scan's partitioning, so materialize them to disk before use.
    validated_df = spooled(validate_lines(lines_df))
    first_blocks_df = validated_df.where(col("opens_file").isNotNull())
    headers_df = first_blocks_df.groupBy("opens_file").agg(
        F.min("line_id").alias("line_id")
    )
    data_lines_df = validated_df.join(
        broadcast_summary(headers_df.select("line_id")), "line_id", "left_anti"
    )
    return data_lines_df.drop("opens_file")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the raw columns and set ``defect`` to the first failed check, if any.

    ``line_text`` is retained only for invalid lines.
    """
    raw_fields = {
        name: expr(f"nullif(get(_fields, {i}), '')")
        for i, name in enumerate(RAW_COLUMNS)
    }
    parsed_df = lines_df.withColumn("_fields", split("line_text", ",")).withColumns(
        {
            field.name: _parse_field(raw_fields[field.name], field)
            for field in RAW_SCHEMA
        }
    )
    defect_checks = (
        size("_fields") != len(RAW_COLUMNS),
        reduce(or_, [isnull(name) for name in KEY_COLUMNS]),
        reduce(
            or_,
            [isnull(name) & raw_fields[name].isNotNull() for name in NUMERIC_COLUMNS],
        ),
        isnull("timestamp"),
    )
    defect = coalesce(
        *[
            when(check, name)
            for check, name in zip(defect_checks, DEFECT_TYPES, strict=True)
        ]
    )
    return (
        parsed_df.withColumn("defect", defect)
        .withColumn("line_text", when(isnotnull("defect"), col("line_text")))
        .drop("_fields")
    )


def to_labelled_payments(
    validated_df: DataFrame, *keep: str, fill: bool = True
) -> DataFrame:
    """Convert valid lines to labelled payments, with one row per matching file family."""
    valid_df = validated_df.where(isnull("defect"))
    payments_df = valid_df.select(
        *RAW_COLUMNS, explode(_labels_from_file_name()).alias("fraud"), *keep
    )
    return fill_nulls(payments_df) if fill else payments_df


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines from files that match a family, for manual review."""
    rejected_df = validated_df.where(
        isnotnull("defect") & (size(_labels_from_file_name()) > 0)
    )
    return rejected_df.select("file_name", "defect", "line_text")


def build_validation_report(lines_df: DataFrame) -> DataFrame:
    """Summarize numbered lines per file: family, header check and counts by validation result."""
    is_header = col("line_no") == 1
    validated_df = validate_lines(
        lines_df.withColumn("header_ok", is_header & (col("line_text") == HEADER))
    )
    families = [
        when(_file_name_matches(pattern), name) for name, _, pattern in FILE_FAMILIES
    ]
    return validated_df.groupBy("file_name").agg(
        coalesce(*families, lit("ignored")).alias("family"),
        bool_or("header_ok").alias("header_ok"),
        count_if(~is_header).alias("data_lines"),
        count_if(~is_header & isnull("defect")).alias("good_lines"),
        *[
            count_if(~is_header & (col("defect") == name)).alias(name)
            for name in DEFECT_TYPES
        ],
    )


def _lines(text_df: DataFrame, file_name_expr: str) -> DataFrame:
    return text_df.select(
        expr(file_name_expr).cast("string").alias("file_name"),
        expr("if(_metadata.file_block_start = 0, _metadata.file_path, NULL)").alias(
            "opens_file"
        ),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def _list_hidden_files(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Map file name to URI for exports that Spark skips because of a leading _ or dot."""
    file_system, pattern = resolve_hadoop_path(spark, f"{input_dir}/[_.]*.csv")
    paths = [
        status.getPath()
        for status in file_system.globStatus(pattern)
        if status.isFile()
    ]
    return {
        name: path.toUri().toString()
        for path in paths
        if _is_hidden(name := path.getName())
        and any(fnmatchcase(name, family_glob) for _, _, family_glob in FILE_FAMILIES)
    }


def _is_hidden(name: str) -> bool:
    """Check whether Spark skips a _ or dot file; it does list _ names that look like partitions."""
    return name.startswith(".") or "=" not in name


def _scan_via_aliases(spark: SparkSession, file_uris: dict[str, str]) -> DataFrame:
    """Read files in place through a Hadoop ViewFs mount table that hex-encodes their names."""
    mount_table = f"exports{uuid.uuid4().hex}"
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./files/{name.encode().hex()}": uri
        for name, uri in file_uris.items()
    }
    aliases = [
        f"viewfs://{mount_table}/files/{name.encode().hex()}" for name in file_uris
    ]
    return spark.read.options(**mounts).text(aliases, lineSep="\n")


def _parse_field(raw_value: Column, field: StructField) -> Column:
    """Cast a raw field to its declared type, returning null if it is empty or malformed."""
    type_name = field.dataType.simpleString()
    if type_name not in TYPE_PATTERNS:
        return raw_value
    value = raw_value.try_cast(type_name)
    is_valid = raw_value.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z")
    return when(
        is_valid & (F.abs(value) < math.inf) if type_name == "double" else is_valid,
        value,
    )


def _labels_from_file_name() -> Column:
    empty_array = array().cast("array<int>")
    return concat(
        *[
            when(_file_name_matches(pattern), lit([label])).otherwise(empty_array)
            for _, label, pattern in FILE_FAMILIES
        ]
    )


def _file_name_matches(pattern: str) -> Column:
    return col("file_name").like(pattern.replace("_", r"\_").replace("*", "%"))
