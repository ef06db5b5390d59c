"""Input helpers for corpus jobs, which read Parquet tables and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from paysieve.runtime import resolve_hadoop_path

SMALL_TABLE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files, which would otherwise leave most cores idle."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores / 2:
        return df
    resolved_paths = [resolve_hadoop_path(spark, file) for file in files]
    total_bytes = sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)
    return df.repartition(cores) if total_bytes <= SMALL_TABLE_BYTES else df
