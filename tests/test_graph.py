"""Tests for connected components and shortest paths on graphs that stress iterative algorithms."""

from itertools import pairwise

from paysieve.operators.graph import connected_components, shortest_path_lengths
from paysieve.runtime import create_local_table

EDGE_SCHEMA = "sender_id string, receiver_id string"


def test_connected_components_handle_long_chains_hubs_and_isolated_vertices(spark):
    chain = [f"c{n:03d}" for n in range(120)]
    spokes = [f"s{n:03d}" for n in range(100)]
    edges = [
        *pairwise(chain),
        *[(spoke, "z-hub") for spoke in spokes],
        ("loner", "loner"),
    ]
    components = dict(
        connected_components(
            create_local_table(spark, edges * 2, EDGE_SCHEMA)
        ).collect()
    )
    assert components == {
        **dict.fromkeys(chain, "c000"),
        **dict.fromkeys([*spokes, "z-hub"], "s000"),
        "loner": "loner",
    }


def test_shortest_paths_follow_edge_direction_and_minimise_hops(spark):
    edges = [
        *pairwise("abcdefg"),
        ("a", "d"),
        ("g", "a"),
        ("x", "a"),
        ("e", "e"),
        ("o", "g"),
    ]
    sources = create_local_table(spark, [("a",), ("o",)], "party_id string")
    hops = dict(
        shortest_path_lengths(
            sources, create_local_table(spark, edges, EDGE_SCHEMA)
        ).collect()
    )
    assert hops == {"a": 0, "o": 0, "b": 1, "d": 1, "g": 1, "c": 2, "e": 2, "f": 3}


def test_shortest_paths_reach_end_of_long_chain(spark):
    chain = [f"c{n}" for n in range(3_000)]
    edges = [
        *pairwise(chain),
        *pairwise(chain[::-1]),
        ("c1000", "c2000"),
        ("outsider", "c2999"),
    ]
    sources = create_local_table(spark, [("c0",)], "party_id string")
    hops = shortest_path_lengths(
        sources, create_local_table(spark, edges, EDGE_SCHEMA)
    ).collect()
    assert sorted(hops) == sorted(
        (f"c{n}", min(n, 1_001 + abs(n - 2_000))) for n in range(3_000)
    )


def test_empty_graph_has_no_components_or_paths(spark):
    edges = create_local_table(spark, [], EDGE_SCHEMA)
    assert connected_components(edges).count() == 0
    assert (
        shortest_path_lengths(
            create_local_table(spark, [], "party_id string"), edges
        ).count()
        == 0
    )
