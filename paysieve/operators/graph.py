"""Payment graph operations: party filters, connected components and shortest paths.

Every step is an equi-join or a partial aggregate, so the neighbours of a high-degree
party are never collected into a list. Each step is materialized before the next.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from paysieve.functions.draws import draw
from paysieve.operators.skew import lookup_join
from paysieve.runtime import checkpoint_table, spooled, run_concurrently

ROLES = ("sender", "receiver")
EXPECTED_MAX_HOPS = 8
MAX_CONTRACTION_DEGREE = 6


def distinct_parties(payments: DataFrame) -> DataFrame:
    """Return the distinct ``party_id`` of all senders and receivers."""
    return payments.selectExpr(
        "explode(array(sender_id, receiver_id)) AS party_id"
    ).distinct()


def filter_by_parties(payments: DataFrame, parties: DataFrame) -> DataFrame:
    """Keep payments whose sender or receiver is in ``parties``, adding a match flag per role."""
    flagged = _with_involvement_flags(payments, checkpoint_table(parties), ["id"])
    return flagged.where("sender_involved OR receiver_involved")


def connected_components(payments: DataFrame) -> DataFrame:
    """Label each party with the smallest party id in its connected component, as ``circle_id``.

    Uses randomized contraction: each step maps every party to whichever of itself and its
    neighbours has the lowest random priority. That shrinks the graph by a constant factor,
    so even a long chain takes a logarithmic number of steps
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    symmetric_edges = payments.selectExpr(
        "stack(2, sender_id, receiver_id, receiver_id, sender_id) AS (a, b)"
    )
    edges = spooled(symmetric_edges.where("a != b").distinct())
    root_maps = []
    while not edges.isEmpty():
        min_priority = least(
            _merge_priority("a", len(root_maps)),
            F.min(_merge_priority("b", len(root_maps))),
        )
        root_map = spooled(
            edges.groupBy("a").agg(min_priority["party"]).toDF("party_id", "root")
        )
        edges = spooled(
            _replace_with_roots(
                _replace_with_roots(edges, "a", root_map), "b", root_map
            )
            .where("a != b")
            .distinct()
        )
        root_maps.append(root_map)

    # Compose the mappings in reverse order so that most joins are between small tables.
    identity_map = distinct_parties(payments).withColumn("root", col("party_id"))
    roots = reduce(
        lambda acc, root_map: _replace_with_roots(root_map, "root", acc),
        [*root_maps[::-1], identity_map],
    )
    roots = spooled(roots)
    component_ids = roots.groupBy("root").agg(F.min("party_id").alias("circle_id"))
    return lookup_join(roots, component_ids, ["root"], ["party_id"]).select(
        "party_id", "circle_id"
    )


def shortest_path_lengths(sources: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the minimum sender-to-receiver ``hops`` from ``sources`` to each reachable party.

    Runs a multi-source breadth-first search over a frontier of tentative distances. Each step
    settles the nearest nodes and drops their edges, so the graph keeps shrinking. A search that
    runs past ``EXPECTED_MAX_HOPS`` steps is following low-degree chains. From then on, each step
    also contracts about a third of their nodes, so a chain takes a logarithmic number of steps.
    Distances to contracted nodes are resolved at the end, in reverse order of contraction.
    """
    edges = _shortest_edges(
        payments.selectExpr("sender_id", "receiver_id", "1 AS length")
    )
    frontier = _min_distances(sources.selectExpr("party_id", "0 AS hops"))
    layers, contractions = [frontier.limit(0)], []
    while (min_hops := frontier.agg(F.min("hops")).first()[0]) is not None:
        is_settled = col("hops") <= min_hops + 1
        layers.append(frontier.where(is_settled))
        edges, candidates = _relax_settled_edges(edges, layers[-1])
        frontier = _min_distances(frontier.where(~is_settled).union(candidates))
        if len(layers) > EXPECTED_MAX_HOPS:
            edges, frontier, contraction = _contract_low_degree_nodes(
                edges, frontier, step=len(layers)
            )
            contractions.append(contraction)

    distances = reduce(DataFrame.union, layers)
    for in_edges, contracted_distances in reversed(contractions):
        sender_distances = distances.withColumnRenamed("party_id", "sender_id")
        contracted_candidates = contracted_distances.union(
            _candidate_distances(in_edges.join(sender_distances, "sender_id"))
        )
        distances = distances.union(_min_distances(contracted_candidates))
    return distances


def _relax_settled_edges(
    edges: DataFrame, settled: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges between unsettled nodes, and the candidate distances via settled nodes."""
    settled_receivers = settled.toDF("receiver_id", "arrived")
    edges = lookup_join(
        edges, settled_receivers, ["receiver_id"], ["sender_id"], "left"
    )
    edges = edges.where("arrived IS NULL").drop("arrived")
    settled_senders = settled.toDF("sender_id", "hops")
    edges = spooled(
        lookup_join(edges, settled_senders, ["sender_id"], ["receiver_id"], "left")
    )
    return edges.where("hops IS NULL").drop("hops"), _candidate_distances(
        edges.where("hops IS NOT NULL")
    )


def _contract_low_degree_nodes(
    edges: DataFrame, frontier: DataFrame, step: int
) -> tuple[DataFrame, DataFrame, tuple[DataFrame, DataFrame]]:
    """Replace an independent set of low-degree nodes with sender-to-receiver shortcut edges.

    Returns the new edges, the new frontier, and a tuple of the contracted nodes' incoming
    edges and tentative distances.
    """
    endpoints = edges.selectExpr("explode(array(sender_id, receiver_id)) AS party_id")
    low_degree_nodes = spooled(
        endpoints.groupBy("party_id")
        .count()
        .where(col("count") <= MAX_CONTRACTION_DEGREE)
    )
    endpoint_columns = [f"{role}_id" for role in ROLES]
    low_degree_edges = _with_involvement_flags(
        edges, low_degree_nodes, endpoint_columns
    ).where("sender_involved AND receiver_involved")
    excluded_nodes = low_degree_edges.select(
        greatest(*[_merge_priority(column, step) for column in endpoint_columns])[
            "party"
        ]
    )
    contracted_nodes = spooled(
        low_degree_nodes.drop("count").join(
            excluded_nodes.toDF("party_id"), "party_id", "left_anti"
        )
    )

    flagged_edges = spooled(
        _with_involvement_flags(edges, contracted_nodes, endpoint_columns)
    )
    in_edges = flagged_edges.where("receiver_involved")
    out_edges = flagged_edges.where("sender_involved")
    unaffected_edges = flagged_edges.where(
        "NOT (sender_involved OR receiver_involved)"
    ).select(*edges.columns)
    shortcuts = (
        in_edges.selectExpr(
            "sender_id AS start", "receiver_id AS sender_id", "length AS so_far"
        )
        .join(out_edges, "sender_id")
        .selectExpr("start AS sender_id", "receiver_id", "so_far + length AS length")
    )
    contracted_distances = frontier.join(contracted_nodes, "party_id")
    propagated_distances = _candidate_distances(
        out_edges.join(contracted_distances.toDF("sender_id", "hops"), "sender_id")
    )
    edges, frontier = run_concurrently(
        edges.sparkSession,
        lambda: _shortest_edges(unaffected_edges.unionByName(shortcuts)),
        lambda: _min_distances(
            frontier.join(contracted_nodes, "party_id", "left_anti").union(
                propagated_distances
            )
        ),
    )
    return edges, frontier, (in_edges, contracted_distances)


def _with_involvement_flags(
    df: DataFrame, parties: DataFrame, salt_columns: list[str]
) -> DataFrame:
    """Add ``sender_involved`` and ``receiver_involved`` flags for membership in ``parties``."""
    for role in ROLES:
        flags = parties.selectExpr(f"party_id AS {role}_id", f"true AS {role}_involved")
        df = lookup_join(df, flags, [f"{role}_id"], salt_columns, "left").selectExpr(
            *df.columns, f"{role}_involved IS NOT NULL AS {role}_involved"
        )
    return df


def _candidate_distances(edges: DataFrame) -> DataFrame:
    """Compute each receiver's candidate distance as the sender's ``hops`` plus the edge length."""
    return edges.selectExpr("receiver_id AS party_id", "hops + length AS hops")


def _min_distances(candidates: DataFrame) -> DataFrame:
    return spooled(candidates.groupBy("party_id").agg(F.min("hops").alias("hops")))


def _shortest_edges(edges: DataFrame) -> DataFrame:
    by_pair = edges.where("sender_id != receiver_id").groupBy(
        "sender_id", "receiver_id"
    )
    return spooled(by_pair.agg(F.min("length").alias("length")))


def _merge_priority(party_column: str, step: int) -> Column:
    return struct(
        draw(party_column, f"merge {step}").alias("ticket"),
        col(party_column).alias("party"),
    )


def _replace_with_roots(df: DataFrame, column: str, root_map: DataFrame) -> DataFrame:
    """Replace each party id in ``column`` with its ``root`` from ``root_map``, if it has one."""
    joined = lookup_join(
        df, root_map.toDF(column, "_merged_into"), [column], df.columns, "left"
    )
    return joined.withColumn(column, coalesce("_merged_into", column)).select(
        *df.columns
    )
