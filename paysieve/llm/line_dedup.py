"""Remove runs of lines that have already occurred somewhere in the corpus.

Every window of consecutive lines is hashed, and a partial aggregate finds the first occurrence
of each. The lines that later occurrences cover are merged into ranges and cut out. Only built-in
functions are used, and the texts are shuffled once, to meet their ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from paysieve.llm.rows import (
    document_key,
    unique_column_name,
    with_struct_fields,
    join_lookup,
)
from paysieve.operators.skew import GROUP_SIZE_COLUMN, salted_join
from paysieve.runtime import spooled

WHITESPACE_CHARS = " \t\r"
RANGES_TYPE = "array<struct<start:int, end:int>>"


def remove_repeated_lines(docs: DataFrame, *, window_lines: int = 3) -> DataFrame:
    """Replace ``text``, and add ``n_lines``, ``n_lines_removed`` and ``removed_ranges``.

    A window is ``window_lines`` consecutive lines that aren't blank, compared without the blanks
    around them. Its first occurrence is the one in the lowest ``doc_id`` (null last) and there on
    the lowest line. All lines of every later one go, also within a document. Ranges count the
    original lines from 0, end excluded.

    A text with too few lines is unchanged, null stays null, and a text whose lines all go becomes
    empty. Rows with the same id and text are one document and get the same result; a hash orders
    different texts under one id. Texts may have any length, and an empty table stays empty.
    """
    windows = spooled(_hash_line_windows(docs, window_lines))
    place = struct("document", "start")
    repeated = spooled(
        windows.groupBy("high", "low")
        .agg(F.min(place).alias("first"), count("*").alias(GROUP_SIZE_COLUMN))
        .where(col(GROUP_SIZE_COLUMN) > 1)
    )
    ranges = (
        salted_join(windows, repeated, ["high", "low"], ["document", "start"])
        .where(place > col("first"))
        .groupBy("document")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("covered"))
        .select("document", _merge_ranges(col("covered")))
    )
    docs, found = join_lookup(docs, document_key(), ranges)
    lines = unique_column_name(docs, "_lines")
    docs = docs.withColumns(
        {lines: split("text", "\n"), found: coalesce(found, array().cast(RANGES_TYPE))}
    )
    return with_struct_fields(docs, _remove_line_ranges(col(lines), col(found))).drop(
        lines, found
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Each window's range of lines and 128-bit hash; 64 bits would collide in a large corpus."""

    def hashed(line: Column, number: Column) -> Column:
        halves = [xxhash64(lit(half), line).alias(half) for half in ("high", "low")]
        return when(line != "", struct(number.alias("number"), *halves))

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    n_windows = greatest(array_size("lines") - window_lines + 1, lit(0))
    names = [f"line{offset}" for offset in range(window_lines)]
    shifted = [
        F.slice("lines", n + 1, n_windows).alias(name) for n, name in enumerate(names)
    ]
    return (
        docs.select(
            document_key().alias("document"),
            array_compact(transform(trimmed, hashed)).alias("lines"),
        )
        .select("document", inline(arrays_zip(*shifted)))
        .select(
            "document",
            col(f"{names[0]}.number").alias("start"),
            (col(f"{names[-1]}.number") + 1).alias("end"),
            xxhash64(*[f"{name}.high" for name in names]).alias("high"),
            xxhash64(*[f"{name}.low" for name in names]).alias("low"),
        )
    )


def _merge_ranges(covered: Column) -> Column:
    """Join ranges that overlap or touch. Both their starts and their ends must be rising."""
    opening = F.filter(
        covered, lambda own, n: (n == 0) | (get(covered, n - 1).end < own.start)
    )
    closing = F.filter(
        covered, lambda own, n: coalesce(own.end < get(covered, n + 1).start, lit(True))
    )
    return arrays_zip(opening["start"].alias("start"), closing["end"].alias("end"))


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    """The result columns for a text's lines and the ranges to cut out of them."""
    n_lines = array_size(lines)
    stretches = zip_with(
        array_prepend(ranges["end"], 0),
        array_append(ranges["start"], n_lines),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    shortened = array_join(flatten(stretches), "\n")
    return struct(
        when(array_size(ranges) > 0, shortened).otherwise(col("text")).alias("text"),
        when(col("text") != "", n_lines).otherwise(0).alias("n_lines"),
        aggregate(ranges, lit(0), lambda n, r: n + r.end - r.start).alias(
            "n_lines_removed"
        ),
        ranges.alias("removed_ranges"),
    )
