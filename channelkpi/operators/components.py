"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelkpi.operators.joins import prepare_skew_join_lookup
from channelkpi.session import materialize


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    edge_threshold: int = 0,
) -> DataFrame:
    """Label each non-isolated ``node`` with a ``component`` id, which is one of its member nodes.

    ``edges`` has its endpoints in columns ``a`` and ``b``. Each iteration maps every node to the
    lowest-hash node among itself and its neighbours, then rewrites the edges between these
    representatives. The graph shrinks by a constant factor per iteration regardless of topology, so
    even a chain takes O(log n) iterations, and no adjacency list is ever collected in one task.

    On alternate iterations a node cannot be its own representative. This contracts all leaves of a
    star at once, rather than only those with a higher hash than its centre.

    Each iteration costs several shuffles, however small the graph. If ``small_graph_solver`` is
    given, contraction stops once at most ``edge_threshold`` edges remain and it labels the rest.
    """
    mappings = []
    edges = materialize(edges.filter("a != b").select("a", "b").distinct())
    while (
        (edges.count() > edge_threshold)
        if small_graph_solver
        else (not mappings or not edges.isEmpty())
    ):
        allow_self = F.lit(len(mappings) % 2 == 1)
        mapping = prepare_skew_join_lookup(
            edges.selectExpr("explode(array(a, b)) AS node", "array(a, b) AS ends")
            .selectExpr("node", "explode(ends) AS near")
            .filter(allow_self | F.expr("near != node"))
            .groupBy("node")
            .agg(F.expr(f"min_by(near, xxhash64({len(mappings)}, near)) AS component"))
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )

    labels = small_graph_solver(edges) if small_graph_solver else mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels
