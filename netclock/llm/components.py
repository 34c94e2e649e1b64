"""Connected components by alternating star contraction (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.operators.salting import Lookup
from netclock.session import pin, materialize_as_parquet


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in the graph with its ``root``, the smallest node in its component.

    ``edge_list`` has one column per endpoint. The edge count never grows, the number of iterations is logarithmic in
    the component size, and a node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    oriented = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = pin(oriented.filter("high > low").distinct())
    while True:
        # Large-star: replace each edge's lower endpoint with that endpoint's smallest neighbour.
        large_star = _find_min_neighbours(edges, "low").join(edges, "left")
        edges = pin(
            large_star.groupBy("high", F.coalesce("smallest", "low").alias("low")).agg(
                F.count("smallest").alias("moves")
            )
        )
        # Small-star: reconnect each node's lower neighbours to the smallest of them.
        small_star = _find_min_neighbours(edges, "high").join(edges)
        if not small_star.filter("moves > 0 or low != smallest").count():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = materialize_as_parquet(
            small_star.selectExpr(
                "if(low = smallest, high, low) as high", "smallest as low"
            )
        )


def _find_min_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    """Build a lookup, keyed on ``join_key``, of the ``smallest`` lower neighbour of each node that has one."""
    return Lookup(
        edges.groupBy(F.col("high").alias(join_key)).agg(
            F.min("low").alias("smallest")
        ),
        [join_key],
    )
