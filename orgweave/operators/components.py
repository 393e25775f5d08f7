"""Connected components using only joins and aggregations, with the same algorithm at every scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.operators.joins import skew_join
from orgweave.sources.scratch import stage, stage_with_count


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group nodes that are connected by shared keys, directly or transitively.

    `memberships` has the columns `node` (string or numeric) and `key`; null keys create no edges. Returns each
    `node` with its `component`, identified by its smallest node, and the component's `size`. Nodes that share a key
    are linked to one hub node rather than pairwise, so the edge count never exceeds the row count.
    """
    memberships = stage(memberships.select("node", "key"))
    keyed = memberships.filter("key IS NOT NULL")
    hubs = keyed.groupBy("key").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    labels = component_labels(skew_join(keyed, hubs.filter("other != last"), "key"))

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    nodes = (
        memberships.select("node")
        .distinct()
        .join(skew_join(labels, components, "label"), "node", "left")
    )
    return nodes.selectExpr(
        "node", "coalesce(component, node) AS component", "coalesce(size, 1) AS size"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), return each non-isolated `node` with its component's representative as `label`.

    Each iteration contracts every node into its minimum neighbour, until no edges remain. Natural order collapses a
    star at once but shortens a chain by only one node. If an iteration fails to halve the edge count, the next uses
    pseudo-random order (Bögeholz, Brand and Todor, 2020), which keeps the number of iterations logarithmic.
    """
    edges, edge_count = stage_with_count(_deduplicate_edges(edges))
    label_maps, randomize = [], False
    while edge_count:
        label_maps.append(
            stage(
                _label_by_min_neighbour(
                    edges, seed=len(label_maps) if randomize else None
                )
            )
        )
        relabelled = _relabel(
            _relabel(edges, "node", label_maps[-1]), "other", label_maps[-1]
        )
        edges, remaining_count = stage_with_count(_deduplicate_edges(relabelled))
        edge_count, randomize = remaining_count, 2 * remaining_count > edge_count
    if not label_maps:
        return edges.toDF("node", "label")
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = _relabel(label_map, "label", labels)
    return stage(labels.select("node", "label")) if label_maps else labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("node != other").selectExpr(
        "least(node, other)", "greatest(node, other)"
    )
    return canonical_edges.toDF("node", "other").distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int | None) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours, ordered by hash if a seed is given."""
    endpoints = [
        F.struct(
            (F.lit(0) if seed is None else F.xxhash64(F.lit(seed), name)).alias("turn"),
            F.col(name).alias("label"),
        )
        for name in ("node", "other")
    ]
    candidates = edges.select(
        F.least(*endpoints).alias("offer"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = skew_join(
        df, labels.select("node", "label").toDF(column, "_new"), column, "left"
    )
    return labelled.withColumn(column, F.coalesce("_new", column)).drop("_new")
