"""Near-duplicate document detection with MinHash LSH.

1. Sketch every text in one scan and collapse texts with identical shingle sets into one node.
2. Compare the signatures of nodes that share an LSH bucket. The connected components of the
   resulting links are small candidate clusters.
3. Join in the candidates' texts only, and verify links within each cluster on full shingle sets.
4. The connected components of the verified links are the near-duplicate groups.

Buckets and clusters are never expanded into all pairs; see ``linking``. Boilerplate can fill a
bucket with dissimilar texts. Such a bucket is treated as a single cluster, which
``rare_shingles`` then splits into smaller ones without losing any links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    struct,
    when,
)

from paysieve.llm.batches import sanitized_text, with_computed_columns
from paysieve.llm.components import connected_components
from paysieve.llm.linking import Similarity, required_block_count, find_spanning_links
from paysieve.llm.minhash import SKETCH_SCHEMA, MinHash
from paysieve.llm.rare_shingles import rare_shingle_links
from paysieve.llm.rows import (
    document_key,
    unique_column_name,
    with_struct_fields,
    join_lookup,
)
from paysieve.operators.skew import GROUP_SIZE_COLUMN, salted_join
from paysieve.runtime import spooled

BLOCK_SHINGLES = 400_000
SIGNATURES_AT_ONCE, TEXTS_AT_ONCE = 8_192, 16


def find_near_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` (``component_id`` equals ``doc_id``).

    ``component_id`` is the smallest ``doc_id`` among transitively similar texts. A null or blank
    text has no shingles and matches nothing. Long texts are never truncated. Duplicate rows count
    as one document, while different texts with the same id are separate documents. Null ids sort
    last, so ``component_id`` is null only if the component has no other id. Empty input produces
    empty output.
    """
    component_id = when(~col("component.unnamed"), col("component.doc_id"))
    components = _find_components(docs, minhash).select(
        "document", struct("n_shingles", component_id.alias("component_id"))
    )
    docs, result_col = join_lookup(docs, document_key(), components)
    is_kept = col(result_col)["component_id"].eqNullSafe(col("doc_id"))
    return with_struct_fields(docs, col(result_col).withField("kept", is_kept)).drop(
        result_col
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``find_near_duplicates`` component."""
    key = unique_column_name(docs, "_key")
    canonical_keys = (
        _find_components(docs, minhash)
        .where("document = component")
        .select("document")
        .toDF(key)
    )
    canonical_docs = docs.withColumn(key, document_key()).join(
        canonical_keys.hint("shuffle_hash"), key, "left_semi"
    )
    return canonical_docs.dropDuplicates([key]).drop(key)


def _find_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per ``document`` key, with ``n_shingles`` and its ``component`` key."""
    texts = docs.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    sketches = with_computed_columns(
        texts, col("text"), SKETCH_SCHEMA, lambda: minhash.sketch
    )
    sketches = spooled(sketches.drop("text"))
    nodes = spooled(
        sketches.groupBy("fingerprint").agg(
            F.min("document").alias("node"),
            count("*").alias(GROUP_SIZE_COLUMN),
            *[
                first(name).alias(name)
                for name in ("n_shingles", "buckets", "signature")
            ],
        )
    )
    clusters = connected_components(
        _find_candidate_links(nodes.where("n_shingles > 0"), minhash)
    )
    groups = connected_components(_verify_links(clusters, nodes, texts, minhash))

    labeled_nodes = spooled(
        nodes.select("fingerprint", "node", GROUP_SIZE_COLUMN).join(
            groups, "node", "left"
        )
    )
    doc_fingerprints = sketches.select("document", "n_shingles", "fingerprint")
    component_expr = (
        "if(n_shingles > 0, coalesce(component, node), document) AS component"
    )
    joined = salted_join(doc_fingerprints, labeled_nodes, ["fingerprint"], ["document"])
    return joined.selectExpr("document", "n_shingles", component_expr).dropDuplicates(
        ["document"]
    )


def _find_candidate_links(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Link candidate nodes within each LSH bucket by comparing their signatures.

    Signatures are only shuffled to buckets that contain more than one node.
    """
    entries = nodes.select(explode("buckets").alias("group"), "node")
    buckets = (
        entries.groupBy("group")
        .agg(count("*").alias("n_members"))
        .where("n_members > 1")
    )
    members = _join_group_sizes(
        entries, buckets.withColumn("n_blocks", required_block_count(col("n_members")))
    )
    with_signatures = members.join(
        nodes.selectExpr("node", "signature AS payload"), "node"
    )
    similarity = Similarity(minhash.by_signature, SIGNATURES_AT_ONCE)
    return find_spanning_links(
        with_signatures,
        similarity,
        lambda unresolved: unresolved.select("node", "first"),
    )


def _verify_links(
    clusters: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    similarity = Similarity(minhash.by_full_sets, TEXTS_AT_ONCE)

    def split_and_verify(members: DataFrame) -> DataFrame:
        unresolved = spooled(members.select("node", "payload"))
        subclusters = connected_components(rare_shingle_links(unresolved, minhash))
        return find_spanning_links(
            _join_cluster_texts(subclusters, nodes, unresolved), similarity
        )

    return find_spanning_links(
        _join_cluster_texts(clusters, nodes, texts), similarity, split_and_verify
    )


def _join_cluster_texts(
    clusters: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join texts and group sizes to the clusters, as input for ``find_spanning_links``.

    Clusters of long texts are split into more blocks, with fewer texts in each.
    """
    entries = clusters.withColumnRenamed("component", "group")
    n_blocks = greatest(
        required_block_count(count("*")), ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    grouped = entries.join(nodes, "node").groupBy("group")
    members = _join_group_sizes(
        entries, grouped.agg(count("*").alias("n_members"), n_blocks.alias("n_blocks"))
    )
    with_texts = texts.toDF("node", "payload").join(
        members.hint("shuffle_hash"), "node"
    )
    return with_texts.dropDuplicates(["node"])


def _join_group_sizes(entries: DataFrame, groups: DataFrame) -> DataFrame:
    group_sizes = spooled(groups).withColumn(GROUP_SIZE_COLUMN, col("n_members"))
    return salted_join(entries, group_sizes, ["group"], ["node"])
