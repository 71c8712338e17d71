"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stockalign.operators.relational import join_on, alias_columns
from stockalign.scratch import materialize, materialize_and_check_any

_EDGE_COLUMNS = ("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node connected to it.

    ``component_size`` is the number of nodes in the component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into its
    lowest-ranked neighbour, and edges between merged nodes are dropped. Each iteration shrinks the
    graph by a constant factor, so the iteration count is logarithmic in the size of the largest
    component, and only the first iteration processes every edge.
    """
    edges = edges.toDF(*_EDGE_COLUMNS)
    has_edges = True
    mappings: list[DataFrame] = []
    while has_edges:
        representatives = materialize(_find_min_neighbours(edges, step=len(mappings)))
        mappings.append(representatives)
        edges, has_edges = materialize_and_check_any(
            _contract_edges(edges, representatives)
        )

    assignments = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(assignments.toDF("leader", "final"), "leader", "left")
        assignments = joined.select("node", coalesce("final", "leader").alias("leader"))
    if len(mappings) > 1:
        assignments = materialize(assignments)
    components = assignments.groupBy("leader").agg(
        *alias_columns(component=F.min("node"), component_size=count("*"))
    )
    return join_on(assignments, components, ["leader"]).drop("leader")


def _node_priority(node_col: str, step: int) -> Column:
    """Return a node's rank for the given contraction step.

    Step 0 uses natural node order, which immediately contracts every star centred on its smallest node.
    After that each random order is used twice, so a hub merges with all of its neighbours in two steps.
    """
    return xxhash64(lit((step - 1) // 2), node_col) if step else lit(0)


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(
                alias_columns(rank=_node_priority(endpoint, step), leader=col(endpoint))
            )
            for endpoint in _EDGE_COLUMNS
        )
    )
    candidates = edges.select(
        min_endpoint.alias("lower"), explode(array(*_EDGE_COLUMNS)).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("lower")["leader"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        edges = (
            edges.join(representatives.toDF(endpoint, "leader"), endpoint)
            .withColumn(endpoint, col("leader"))
            .drop("leader")
        )
    sorted_endpoints = alias_columns(
        node=least(*_EDGE_COLUMNS), other=greatest(*_EDGE_COLUMNS)
    )
    return edges.filter(col("node") != col("other")).select(sorted_endpoints).distinct()
