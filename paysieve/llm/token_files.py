"""Store a corpus as one entropy-coded stream of token ids, written and read in parallel.

A token directory contains three Parquet tables, so that Spark commits each in full on any file
system:

- ``frequencies``: the frequency table shared by all blocks, built from corpus-wide token counts.
- ``frames``: partitioned by ``part``, in document order. Each row is a run of complete documents,
  with their ids and lengths, the run's offset within its part, and its frame of rANS blocks.
- ``parts``: the start offset of each part in the overall stream. This table is written last.
"""

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, asc_nulls_last, col, inline, octet_length
from tokenizers import Tokenizer

from paysieve.llm.batches import (
    arrow_schema,
    to_record_batch,
    to_list_array,
    counts_to_offsets,
    value_lengths,
    slice_by_size,
    sanitized_text,
)
from paysieve.llm.rans import RansCodec, scale_frequencies
from paysieve.llm.words import NOT_ASCII_SPACE, CachedEncoder, Utf8
from paysieve.operators.lookup import broadcast_summary, materialize_summary
from paysieve.operators.ordered import with_running_sums
from paysieve.runtime import new_scratch_path, create_local_table
from paysieve.sources.storage import load_table, write_table

PART_TEXT_BYTES = 128 * 2**20
FRAME_TEXT_BYTES = 4 * 2**20
TOKENIZER_CALL_BYTES = 2**12
JOINED_WORDS = 100

# Rows can be several megabytes, so Parquet must check page and row group sizes after every row.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_RUN_SCHEMA = "offset long, doc_ids array<long>, lengths array<int>"
_RAW_RUN_SCHEMA = f"{_RUN_SCHEMA}, ids binary, n_tokens long, seen array<int>, counts array<long>, part int"
_ENCODED_RUN_SCHEMA = f"{_RUN_SCHEMA}, frame binary, part int"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_bytes binary"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` tokenizer and its end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace and never merges a letter with a following
    punctuation mark. Each task then tokenizes every distinct word only once.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, *, by_word: bool = False
    ) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build a per-task function that maps texts to token ids, without appending ``end_id``."""
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task has a single core.
        tokenizer = Tokenizer.from_str(self.definition)
        return (
            _WordEncoder(tokenizer)
            if self.by_word
            else partial(_encode_with_tokenizer, tokenizer)
        )


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, path: str) -> None:
    """Tokenize all texts without special tokens and write the ids in ascending ``doc_id`` order.

    A null or empty text produces only the end-of-document id. Every row is written, including
    duplicates. Null ids sort last, and different texts with the same id are ordered by hash. A
    very long text produces one large frame with many blocks. Other columns are ignored, and empty
    input produces an empty stream.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession)
    tokenized = _tokenise_texts(_partition_by_doc_id(docs), vocabulary)
    tokenized.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(
        scratch_path, compression="zstd"
    )
    runs = spark.read.schema(_RAW_RUN_SCHEMA).parquet(scratch_path)

    token_counts = (
        runs.select(inline(arrays_zip("seen", "counts"))).groupBy("seen").sum("counts")
    )
    frequencies = scale_frequencies(_collect_by_token_id(token_counts))
    frequencies_df = create_local_table(
        spark, enumerate(frequencies.tolist()), "token_id int, frequency int"
    )
    write_table(frequencies_df, f"{path}/frequencies")

    frames = _encode_runs(runs, frequencies).sortWithinPartitions("part", "offset")
    writer = frames.write.options(**_WIDE_ROW_PARQUET_OPTIONS).partitionBy("part")
    writer.parquet(f"{path}/frames", compression="none")

    totals = materialize_summary(
        runs.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts = with_running_sums(totals, [], ["part"], {"end": col("n_tokens")})
    write_table(
        parts.selectExpr("part", "end - n_tokens AS start", "n_tokens"), f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and verify a token directory. A corrupt block fails the job.

    Returns one row per document with ``doc_id``, ``start`` (its offset in the overall stream),
    ``n_tokens`` and ``token_bytes`` (the ids as little-endian unsigned 32-bit integers).
    """
    parts = broadcast_summary(load_table(spark, f"{path}/parts", "token stream"))
    frequencies = _collect_by_token_id(spark.read.parquet(f"{path}/frequencies"))
    schema = arrow_schema(_DOCUMENT_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies)
        for run in (run for batch in batches for run in batch.to_struct_array()):
            ids = codec.decode(run["frame"].as_py()).astype("<u4")
            offsets = counts_to_offsets(run["lengths"].values.to_numpy())
            documents = {
                "doc_id": run["doc_ids"].values,
                "start": run["start"].as_py() + run["offset"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_bytes": [
                    ids[start:end].tobytes() for start, end in pairwise(offsets)
                ],
            }
            yield to_record_batch(documents, schema)

    frames = spark.read.schema(_ENCODED_RUN_SCHEMA).parquet(f"{path}/frames")
    return frames.join(parts, "part").mapInArrow(decode_partition, _DOCUMENT_SCHEMA)


def _partition_by_doc_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort texts by ``doc_id``, up to about ``PART_TEXT_BYTES`` per partition.

    The partition count is a multiple of the core count.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = cores * math.ceil(n_bytes / (cores * PART_TEXT_BYTES))
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    keyed = docs.selectExpr("bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS tie")
    partitioned = keyed.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return partitioned.select("doc_id", sanitized_text().alias("text"))


def _tokenise_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize texts into one row per run of consecutive documents.

    Each row holds the token ids, packed in the narrowest integer type, and the count of each id.
    """
    schema = arrow_schema(_RAW_RUN_SCHEMA)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, offset = vocabulary.encoder(), 0
        for batch in batches:
            for run_slice in slice_by_size(
                value_lengths(batch["text"]), FRAME_TEXT_BYTES
            ):
                encoded = encode(batch["text"][run_slice])
                doc_ends = np.cumsum(value_lengths(encoded))
                ids = np.insert(
                    encoded.flatten().to_numpy(), doc_ends, vocabulary.end_id
                )
                counts = np.bincount(ids)
                run = {
                    "offset": offset,
                    "doc_ids": batch["doc_id"][run_slice].to_pylist(),
                    "lengths": value_lengths(encoded) + 1,
                    "ids": ids.astype(np.min_scalar_type(len(counts))).tobytes(),
                    "n_tokens": len(ids),
                    "seen": np.flatnonzero(counts).astype(np.int32),
                    "counts": counts[counts > 0],
                    "part": TaskContext.get().partitionId(),
                }
                yield to_record_batch(
                    {name: [value] for name, value in run.items()}, schema
                )
                offset += len(ids)

    return texts.mapInArrow(tokenize_partition, _RAW_RUN_SCHEMA)


def _encode_runs(runs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    schema = arrow_schema(_ENCODED_RUN_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies)
        for batch in batches:
            buffers = (ids.as_buffer() for ids in batch["ids"])
            frames = [
                codec.encode(np.frombuffer(ids, f"u{len(ids) // n_tokens}"))
                for ids, n_tokens in zip(
                    buffers, batch["n_tokens"].to_pylist(), strict=True
                )
            ]
            columns = dict(zip(batch.column_names, batch.columns, strict=True))
            yield to_record_batch(columns | {"frame": frames}, schema)

    return runs.drop("seen", "counts").mapInArrow(encode_partition, _ENCODED_RUN_SCHEMA)


def _collect_by_token_id(df: DataFrame) -> np.ndarray:
    """Collect (token id, value) rows into an array indexed by id, bounded by vocabulary size."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    values_by_id = np.zeros(ids.max(initial=0) + 1, np.int64)
    values_by_id[ids] = values
    return values_by_id


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    strings = np.asarray(texts).tolist()
    ids = [
        encoding.ids
        for chunk in slice_by_size(value_lengths(texts), TOKENIZER_CALL_BYTES)
        for encoding in tokenizer.encode_batch_fast(
            strings[chunk], add_special_tokens=False
        )
    ]
    return pa.array(ids, pa.list_(pa.int32()))


class _WordEncoder:
    """Splits texts on whitespace and letter-to-punctuation boundaries, caching each word's ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._cache = tokenizer, CachedEncoder(self._encode_words)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab().items()
        self._word_ends = np.array(
            [token_id for token, token_id in vocab if suffix and token.endswith(suffix)]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        text = Utf8.of(texts)
        after_letter = np.roll((text.data | 0x20) - ord("a") < 26, 1)
        words = text.words(NOT_ASCII_SPACE, after_letter & text.mask(r"[!-&(-/:;?@]"))
        return self._cache(words.strings(), words.offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Alphabetic words are joined before tokenizing, which is twice as fast, and the ids are then
        split at end-of-word tokens.
        """
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        offsets = np.append(np.arange(0, is_alpha.sum(), JOINED_WORDS), is_alpha.sum())
        joined = pc.binary_join(
            to_list_array(offsets, words.filter(is_alpha).cast(pa.string())), " "
        )
        ids = _encode_with_tokenizer(self._tokenizer, joined).flatten()
        end_positions = np.flatnonzero(np.isin(ids, self._word_ends))
        if len(end_positions) != is_alpha.sum():
            return _encode_with_tokenizer(self._tokenizer, words)
        non_alpha_ids = _encode_with_tokenizer(self._tokenizer, words.filter(~is_alpha))
        encoded = pa.concat_arrays(
            [to_list_array(np.append(0, end_positions + 1), ids), non_alpha_ids]
        )
        return encoded.take(np.argsort(np.argsort(~is_alpha, stable=True)))
