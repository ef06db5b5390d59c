"""Prefix filtering to separate texts that collide under MinHash because of shared boilerplate.

Each text's shingles are ranked by descending document frequency. If two texts share ``o``
shingles, the rarest of those has a rank of at least ``o`` in both. Similar texts therefore share
one of their rare shingles, and its rank bounds the size of the matching text (Xiao, Wang, Lin and
Yu, "Efficient similarity joins for near duplicate detection", 2008). Boilerplate shingles are
frequent, so they only link texts with little other content. The cost is linear in the number of
shingles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    struct,
)

from paysieve.llm.batches import with_computed_columns
from paysieve.llm.minhash import SHINGLES_SCHEMA, MinHash
from paysieve.operators.skew import GROUP_SIZE_COLUMN, salted_join
from paysieve.runtime import spooled


def rare_shingle_links(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(node, root)`` links that connect every similar pair, with few false positives.

    ``texts`` has one row per ``node``, with its text in ``payload``. Nodes that share a rare
    shingle are linked to the one with the fewest shingles, unless the size bounds rule out every
    match on that shingle.
    """
    rare_shingles = spooled(_select_rare_shingles(texts, minhash))
    shingle_stats = rare_shingles.groupBy("shingle").agg(
        F.min(struct("size", "node")).alias("smallest"),
        F.max("max_partner_size").alias("max_size"),
        count("*").alias(GROUP_SIZE_COLUMN),
    )
    return (
        salted_join(
            rare_shingles,
            spooled(shingle_stats.where(col(GROUP_SIZE_COLUMN) > 1)),
            ["shingle"],
            ["node"],
        )
        .where("smallest.size <= max_partner_size AND size <= max_size")
        .select("node", col("smallest.node").alias("root"))
    )


def _select_rare_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Select each ``shingle`` that could be the rarest a ``node`` shares with a similar text."""
    sets = with_computed_columns(
        texts, col("payload"), SHINGLES_SCHEMA, lambda: minhash.shingles
    )
    sets = spooled(
        sets.select("node", array_size("shingles").alias("size"), "shingles")
    )
    exploded = sets.select(
        "node", col("size").cast("long"), explode("shingles").alias("shingle")
    )
    counts = exploded.groupBy("shingle").agg(count("*").alias("n_holders"))
    shared = spooled(counts.where("n_holders > 1")).withColumn(
        GROUP_SIZE_COLUMN, col("n_holders")
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("n_holders"), "shingle")
    min_percent = minhash.min_percent
    return (
        salted_join(exploded, shared, ["shingle"], ["node"])
        .withColumn("rank", row_number().over(frequency_window).cast("long"))
        .where(f"100 * rank >= {min_percent} * size")
        .withColumn(
            "max_partner_size",
            expr(f"{100 + min_percent} * rank DIV {min_percent} - size"),
        )
        .select("shingle", "node", "size", "max_partner_size")
    )
