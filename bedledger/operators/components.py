"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour (itself included) ranked first in that
iteration's pseudo-random order. The graph shrinks by a constant factor on average regardless of
topology, so even a long chain takes O(log n) iterations, and completed components drop out early
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.operators.joins import salted_join
from bedledger.sources.scratch import Scratch


def connected_components(
    edges: DataFrame,
    scratch: Scratch,
    small_graph_threshold: int = 0,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its member nodes.

    `edges` has two columns of the same type; direction and duplicates are ignored. Once at most
    `small_graph_threshold` edges remain, `small_graph_solver` replaces further contraction.
    """
    edges = scratch.save(_deduplicate_edges(edges.toDF("a", "b")))
    mappings = []
    while (edge_count := edges.count()) > small_graph_threshold:
        leaders = scratch.save(_choose_leaders(edges, seed=len(mappings)))
        mappings.append(leaders)
        for endpoint in edges.columns:
            edges = relabel_by_component(edges, endpoint, leaders, degrees=leaders)
        edges = scratch.save(_deduplicate_edges(edges))
    if edge_count:
        mappings.append(scratch.save(small_graph_solver(edges)))
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for leaders in reversed(mappings):
        components = scratch.save(
            relabel_by_component(
                leaders.drop("count"), "component", components, leaders
            )
        )
    return components.select("node", "component")


def relabel_by_component(
    df: DataFrame, column: str, components: DataFrame, degrees: DataFrame | None = None
) -> DataFrame:
    """Replace each node in `column` with its component, leaving isolated nodes unchanged.

    If `degrees` (the edge `count` per `node`) is given, high-degree nodes are salted to avoid skew.
    """
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    if degrees is None:
        labelled = df.join(labels, column, "left")
    else:
        counts = degrees.select(F.col("node").alias(column), "count")
        labelled = salted_join(
            df, labels, column, F.struct(*df.columns), "left", counts
        )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    leader = F.min("offer")["node"].alias("component")
    return candidates.groupBy("node").agg(leader, F.count("*").alias("count"))
