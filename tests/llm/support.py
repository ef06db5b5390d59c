"""Small synthetic corpora and test helpers."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paysieve.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from paysieve.llm.jobs import RANKS_FILE
from paysieve.llm.tables import resolve_tokenizer_path
from paysieve.runtime import create_local_table

Document = tuple[int | None, str | None]

# Column names that operators use internally, plus two that need quoting.
INTERNAL_COLUMN_NAMES = (
    "_key",
    "_value",
    "_results",
    "_lines",
    "_salt",
    "_slice",
    "_placement",
    "row",
    "document",
    "node",
    "a.b",
    "two words",
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def generate_random_words(
    seed: int, n: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n)]


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Generate documents with nulls, empty and very long texts, a duplicate row and a reused id."""
    texts = [
        None,
        "",
        " \t\r\n\n ",
        "1234 ... 5678",
        "Ünïcödé 😀 日本語のテキスト é \x00   end",
        " ".join(generate_random_words(first_id, 60_000)),
        "z" * 100_000,
    ]
    duplicate_id = first_id + len(texts)
    return [
        *enumerate(texts, first_id),
        *[(duplicate_id, "The very same row, more than once.")] * 2,
        (duplicate_id, "Another text under that id."),
        (None, "A text that has no id."),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Add columns whose names collide with an operator's internal and output columns."""
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ],
    )


def collect_result_rows(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, asserting that the caller's pass-through columns are preserved."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return [tuple(row[name] for name in columns) for row in rows]


def has_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> bool:
    """Return whether both inputs contain the same rows, counting duplicates and ignoring order."""
    return Counter(repr(tuple(r)) for r in actual) == Counter(
        repr(tuple(r)) for r in expected
    )


def build_tiktoken_encoder() -> Callable[[str], list[int]]:
    """Build a reference tiktoken encoder from the BPE ranks that the jobs use."""
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
