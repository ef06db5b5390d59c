"""Preprocessing pipeline that turns raw documents into token ids for model training.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last preserves the input schema, whatever the names and types of extra columns.

The first stage filters out null and empty texts; the other stages pass them through, and they
produce no tokens. Nulls in other columns never cause a row to be dropped. Duplicate rows are
removed in the third stage, with ties broken by the smallest ``doc_id``. Texts are never
truncated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, lit, struct, when

from paysieve.llm.batches import sanitized_text
from paysieve.llm.byte_bpe import encode_texts, read_ranks
from paysieve.llm.decontamination import LeakRule, find_leaks
from paysieve.llm.jobs import RANKS_FILE
from paysieve.llm.language_id import fit_language_model, identify_languages
from paysieve.llm.line_dedup import remove_repeated_lines
from paysieve.llm.minhash import MinHash
from paysieve.llm.near_duplicates import drop_near_duplicates
from paysieve.llm.tables import (
    repartition_if_small,
    read_corpus_table,
    resolve_tokenizer_path,
)
from paysieve.runtime import spooled

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or score below ``MIN_LANGUAGE_SCORE``.

    The language model is trained on the ``lang`` column. If no rows are labelled, language
    identification is skipped and every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_pack_extra_columns(docs), model)
    return _unpack_extra_columns(scored_df.where(col("score") >= MIN_LANGUAGE_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, update ``n_chars``, and drop texts left blank."""
    deduped_df = remove_repeated_lines(_pack_extra_columns(docs))
    is_modified = col("n_lines_removed") > 0
    filtered_df = deduped_df.where(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
        filtered_df = filtered_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(filtered_df)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping the smallest id."""
    return _unpack_extra_columns(
        drop_near_duplicates(_pack_extra_columns(docs), MinHash())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the ``benchmark`` table."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark").select(
        "item_id", "text"
    )
    return _unpack_extra_columns(
        find_leaks(_pack_extra_columns(docs), benchmark_df, LeakRule()).where(
            "NOT contaminated"
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and encode/decode round-trip check."""
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE))
    return encode_texts(
        _pack_extra_columns(docs).drop("others"), ranks, and_decode=True
    ).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == sanitized_text().cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spooled(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the rest in ``others`` to avoid column name collisions."""
    extra_columns = struct("*").withField("text", lit(""))
    return repartition_if_small(docs).select(
        "doc_id", "text", extra_columns.alias("others")
    )


def _unpack_extra_columns(docs: DataFrame) -> DataFrame:
    full_row = col("others").withField("text", col("text"))
    return docs.select(full_row.alias("whole")).select("whole.*")
