"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import join_lookup
from wardlens.sizing import fits_broadcast
from wardlens.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph whose edges are the bigint columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for every node connected to another; the label is one of the
    component's nodes. Each iteration merges every node into the neighbour with the smallest hash,
    shrinking the graph by a constant factor. A chain of n nodes therefore takes about log n
    iterations, each cheaper than the last. The edges of a high-degree node are only aggregated,
    never collected in one task.
    """
    adjacency = _symmetrize_edges(edges)
    mappings: list[DataFrame] = []
    while True:
        mapping = stage(
            _choose_representatives(adjacency, seed=len(mappings)), "representatives"
        )
        mappings.append(mapping)
        remaining_edges = stage(_contract_edges(adjacency, mapping), "links")
        if remaining_edges.isEmpty():
            return _compose_labels(*mappings)
        adjacency = _symmetrize_edges(remaining_edges)


def _compose_labels(labels: DataFrame, *later_mappings: DataFrame) -> DataFrame:
    """Resolve the first iteration's labels through the mappings from later iterations.

    Large mappings are composed in reverse order, smallest first, so each is shuffled only once.
    """
    if later_mappings and not fits_broadcast(later_mappings[0]):
        later_mappings = (stage(_compose_labels(*later_mappings), "labels"),)
    for mapping in later_mappings:
        joined = join_lookup(labels, mapping.toDF("component", "onward"), ["component"])
        labels = joined.select(
            "node", F.coalesce("onward", "component").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.filter("a <> b").select(
        F.inline(F.array(F.struct("a", "b"), reverse_edge))
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("near")
    )
    representative = F.min_by("near", F.xxhash64(F.lit(seed), "near"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _contract_edges(adjacency: DataFrame, mapping: DataFrame) -> DataFrame:
    edges = adjacency.filter("a < b")
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return (
        edges.filter("new_a <> new_b")
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
