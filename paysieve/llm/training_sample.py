"""Size-limited samples of labelled texts for training classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, crc32, row_number

from paysieve.functions.draws import hash_uniform
from paysieve.llm.linking import find_component_roots
from paysieve.llm.minhash import MinHash
from paysieve.runtime import create_local_table

MAX_CLASSES = 1_000
HOLD_OUT_FOLDS = 5


def is_held_out() -> Column:
    """Flag the 20% of documents held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % HOLD_OUT_FOLDS).eqNullSafe(0)


def sample_per_class(
    examples: DataFrame, label_col: str, key_col: str, max_rows: int
) -> DataFrame:
    """Draw a stratified sample of at most ``max_rows`` distinct rows, with equal class quotas.

    Rows are selected by a hash of ``key_col``, added as ``ticket``, so the sample doesn't depend
    on partitioning and duplicates count once. A pre-filter limits the shuffle to about twice the
    quota. Also adds ``class_rows``, the size of the row's class before sampling.
    """
    counts = examples.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > min(MAX_CLASSES, max_rows):
        raise ValueError(
            f"{label_col} has more than {min(MAX_CLASSES, max_rows)} different values."
        )
    quota = max_rows // max(len(counts), 1)
    counts_schema = f"{label_col} {examples.schema[label_col].dataType.simpleString()}, class_rows long"
    return (
        examples.withColumn("ticket", hash_uniform(key_col, "training sample"))
        .join(
            broadcast(create_local_table(examples.sparkSession, counts, counts_schema)),
            label_col,
        )
        .where(col("ticket") * col("class_rows") < 2 * quota)
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy(label_col).orderBy("ticket"))
        )
        .where(col("place") <= quota)
        .drop("place")
    )


def deduplicate_sample(sample: pa.RecordBatch, label_col: str) -> pa.RecordBatch:
    """Remove near-duplicate texts within each class using MinHash, keeping the first of each group.

    Otherwise every rare word in a heavily duplicated text would look typical of its class.
    """
    minhash = MinHash()
    labels = np.asarray(sample[label_col])
    label_order = np.argsort(labels, stable=True)
    signatures = pa.array(
        minhash.sketch(sample["text"].take(label_order))["signature"], pa.binary()
    )
    roots = find_component_roots(labels[label_order], minhash.by_signature(signatures))
    return sample.take(np.unique(label_order[roots]))
