"""Connected components and reachability, computed by iterating joins until convergence."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.functions.numeric import random_bits
from payweir.primitives.bucketed import BucketedSet
from payweir.primitives.joins import Multimap, lookup, semi_join
from payweir.workspace import materialize

# Double the stride only while the path count stays within this multiple of the input edge count.
MAX_STRIDE_GROWTH = 2
# Compact the visited set after this many iterations, dropping the paths of finished sources.
STEPS_PER_PRUNING = 8


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an undirected edge ``(a, b)`` with its ``component``.

    The label is an arbitrary member of the component. Each iteration merges every node into the
    neighbour with the lowest random priority, so the graph shrinks geometrically even if it is one
    long chain (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges = materialize(
        input_edges.where("a != b")
        .selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        .distinct()
    )
    mappings = []
    while not edges.isEmpty():
        candidates = edges.selectExpr("a AS node", "explode(array(a, b)) AS component")
        priority = F.struct(random_bits(len(mappings), "component"), "component")
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min_by("component", priority).alias("component")
            )
        )
        mappings.append(mapping)
        edges = materialize(_contract_edges(edges, mapping))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, labels.toDF("component", "final"), ["component"], "node"
        )
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = lookup(edges, mapping.toDF("a", "new_a"), ["a"], spread_by="b")
    relabelled = lookup(
        relabelled, mapping.toDF("b", "new_b"), ["b"], spread_by="a", census=edges
    )
    return relabelled.selectExpr("new_a AS a", "new_b AS b").where("a != b").distinct()


def find_reachable_nodes(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return shortest-path distances ``(source, node, hops)`` over directed edges ``(a, b)``.

    ``sources`` has one row per ``source``. The search is breadth-first, but doubles its stride
    while the doubled paths do not greatly outnumber the edges. Long chains then take a logarithmic
    number of iterations, and dense graphs are never squared. Each iteration expands, shuffles and
    materializes only its frontier, which is anti-joined against the bucketed visited set.
    """
    stride_edges = materialize(edges)
    max_paths = MAX_STRIDE_GROWTH * stride_edges.count()
    adjacency = Multimap(stride_edges.toDF("node", "next"), ["node"], spread_by="next")
    source_edges = semi_join(
        stride_edges.toDF("source", "node"), sources, spread_by="node"
    )
    # Paths discovered in each iteration, keyed by their maximum possible hop count.
    layers = {1: materialize(source_edges.withColumn("hops", F.lit(1)))}
    stride, depth, can_double = 1, 1, True
    with BucketedSet(layers[1].select("source", "node")) as visited:
        while not (
            deepest_paths := layers[depth].where(F.col("hops") == depth)
        ).isEmpty():
            if can_double and depth >= 2 * stride:
                can_double = _count_two_hop_paths(stride_edges) <= max_paths
                if can_double:
                    doubled_paths = adjacency.join(
                        stride_edges.toDF("a", "node"), spread_by="a"
                    )
                    stride_edges = materialize(
                        doubled_paths.selectExpr("a", "next AS b").distinct()
                    )
                    adjacency = Multimap(
                        stride_edges.toDF("node", "next"), ["node"], spread_by="next"
                    )
                    stride *= 2
            if depth > 1:
                visited.add(layers[depth])
            if visited.additions >= STEPS_PER_PRUNING:
                visited.retain(
                    deepest_paths.select("source").distinct(), spread_by="node"
                )
            recent_layers = (
                layer for max_hops, layer in layers.items() if max_hops > depth - stride
            )
            paths_to_extend = reduce(DataFrame.unionByName, recent_layers).where(
                F.col("hops") > depth - stride
            )
            frontier = materialize(
                adjacency.join(paths_to_extend, spread_by="source")
                .groupBy("source", F.col("next").alias("node"))
                .agg((F.min("hops") + stride).alias("hops"))
            )
            depth += stride
            layers[depth] = materialize(visited.lacking(frontier))
    return reduce(DataFrame.unionByName, layers.values())


def _count_two_hop_paths(edges: DataFrame) -> float:
    """Compute the row count of a self-join of the edges from node degrees alone."""
    endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, leaves)")
    paths_per_node = endpoints.groupBy("node").agg(
        F.expr("double(count_if(leaves)) * count_if(NOT leaves) AS paths")
    )
    return paths_per_node.agg(F.sum("paths")).first()[0] or 0.0
