"""Connected components by alternating large-star and small-star steps.

Both steps redirect edges towards smaller nodes until every component is a star centred on its
minimum node, which takes a logarithmic number of steps (Kiveris et al., "Connected components
in MapReduce and beyond", 2014). Each step uses a partial aggregate and a salted join, so
adjacency lists are never collected. Its result is materialised before the next step begins.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from paysieve.operators.skew import GROUP_SIZE_COLUMN, salted_join
from paysieve.runtime import spooled


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest reachable node.

    ``input_edges`` must have two columns of the same orderable type. Edge direction, duplicate
    edges and self-loops are ignored.
    """
    edges = input_edges.select(
        greatest(*input_edges.columns), least(*input_edges.columns)
    ).toDF("high", "low")
    steps = cycle([_large_star, _small_star])
    while True:
        edges = spooled(edges.where("high != low").distinct())
        nodes = spooled(
            edges.selectExpr("stack(2, high, low, low, low) AS (node, lower)")
            .groupBy("node")
            .agg(F.min("lower").alias("lowest"), count("*").alias(GROUP_SIZE_COLUMN))
        )
        if not nodes.where(f"lowest < node AND {GROUP_SIZE_COLUMN} > 1").count():
            return nodes.selectExpr("node", "lowest AS component")
        edges = next(steps)(edges, nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = salted_join(
        edges, nodes.withColumnRenamed("node", "low"), ["low"], ["high"]
    )
    return joined_df.selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = salted_join(
        edges, nodes.withColumnRenamed("node", "high"), ["high"], ["low"]
    )
    return joined_df.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
