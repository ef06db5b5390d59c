"""Corpus jobs. Each applies one operator to a full table in a data directory and reports on it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
    zeroifnull,
)

from paysieve.llm.byte_bpe import encode_texts, read_ranks
from paysieve.llm.credentials import STRONG_KINDS, find_credentials
from paysieve.llm.decontamination import LeakRule, find_leaks
from paysieve.llm.language_id import fit_language_model, identify_languages
from paysieve.llm.line_dedup import remove_repeated_lines
from paysieve.llm.minhash import MinHash
from paysieve.llm.near_duplicates import find_near_duplicates
from paysieve.llm.sharding import assign_shards
from paysieve.llm.tables import (
    repartition_if_small,
    read_corpus_table,
    resolve_tokenizer_path,
)
from paysieve.llm.token_files import Vocabulary, read_token_files, write_token_files
from paysieve.llm.top_k import quantise_vector, top_k
from paysieve.llm.toxicity import fit_toxicity_model, score_toxicity
from paysieve.llm.training_sample import is_held_out
from paysieve.runtime import new_scratch_path, spooled
from paysieve.sources.storage import publish

N_SHARDS = 16
NEAR_DUPLICATE_PERCENT = 85
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
QUANTISATION_SCALE = 256
QUERY_STRIDE = 50
N_NEIGHBOURS = 5


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% ``held_out`` split is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, clustered by language, source and size.

    Shards are balanced by row count (``law`` is ``rows``), so their counts differ by at most one.
    A document's size is its length in bytes plus one for a separator.
    """
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    sharded = assign_shards(
        spooled(metadata),
        ["lang", "source", "size"],
        N_SHARDS,
        tie_breakers=["text_crc32", "doc_id"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets and linked credential parts as ``kind:start:end`` spans.

    The counts and the digest only include findings in ``STRONG_KINDS``.
    """
    findings = col("findings")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings, lambda finding: finding.kind.isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return find_credentials(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The 20% ``held_out`` split is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    model = fit_toxicity_model(docs, labels.select("doc_id", "toxic"))
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "toxic_spans"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_texts(
        _read_documents(spark, data_dir), ranks, and_decode=True
    ).select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 85% Jaccard similarity over five-word shingles."""
    clustered = find_near_duplicates(
        _read_documents(spark, data_dir), MinHash(NEAR_DUPLICATE_PERCENT)
    )
    return clustered.drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding", QUANTISATION_SCALE).alias("vector")
    )
    return top_k(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, N_NEIGHBOURS
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as rANS-coded token ids, then read them back and summarise each one."""
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    vocabulary = Vocabulary.from_file(path, END_ID, by_word=True)
    with publish(spark, output_dir or new_scratch_path(spark)) as token_dir:
        write_token_files(
            read_corpus_table(spark, data_dir, "documents"), vocabulary, token_dir
        )
    stored = read_token_files(spark, token_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_bytes").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).drop(
        "removed_ranges"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items that each one leaks."""
    items = read_corpus_table(spark, data_dir, "benchmark").select("item_id", "text")
    flagged = find_leaks(_read_documents(spark, data_dir), items, LeakRule())
    return flagged.select(
        "doc_id", "contaminated", array_size("leaks").alias("n_items"), "leaks"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
