"""Near-duplicate detection using BagMinHash LSH banding and exact weighted Jaccard similarity.

Documents with identical shingle multisets (bags) are first collapsed into one *node*. Nodes that
share an LSH bucket are *candidates*, and every candidate pair must be either verified or connected
transitively. Instead of enumerating pairs, candidates are shuffled into bounded-size *comparison
groups* (the ``meeting`` column), and their bags are compared within each group:

1. Each candidate is compared with its *hub* (``home``), the most central node it shares a bucket
   with, and with one block of that hub's other candidates. This resolves a group of near duplicates
   of any size.
2. Candidates now connected to their hub form one *cluster* (``party``), and the rest of each block
   forms another. Clusters that still share a bucket are compared block by block, so that no edge
   is missed.

Before the second step, candidates are pruned from hot buckets if they have too many unique shingles
to match any other member. This removes the skew caused by frequently quoted passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    signatures,
    compute_pairwise_jaccard,
)
from wardlens.llm.frames import (
    join_skewed_groups,
    shuffle_hash_join_groups,
    hint_shuffle_hash,
    materialize,
)
from wardlens.llm.words import apply_text_udf, slice_by_bytes
from wardlens.operators.components import connected_components
from wardlens.operators.joins import join_lookup


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    32 bands of 8 values find a pair of similarity 0.8 with probability 0.997, and one of 0.85 with
    0.99996. Block size affects only memory use and speed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 8
    block_documents: int = 512
    block_shingles: int = 500_000


DEFAULT_SETTINGS = NearDuplicateSettings()


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group documents that are connected, directly or transitively, by shingle similarity.

    Similarity is weighted Jaccard: the sum of per-shingle minimum counts over the sum of maximums.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the duplicate group)
    and ``kept``, which is true for that id. Other columns are ignored.

    Texts shorter than a shingle match only if their words are equal, and all null, empty and blank
    texts form one group. Rows with the same id are treated as one document, which is verified using
    one of its texts. A row with a null id has a null ``class_id`` and is kept. Empty input returns
    no rows.
    """
    nodes = _collapse_identical_shingle_sets(
        materialize(_compute_signatures(docs, settings), "signatures")
    )
    candidates = _assign_hubs(nodes, settings)
    hubs = candidates.groupBy("home").agg(
        F.count("*").alias("size"), _required_block_count(settings)
    )
    hubs = materialize(hubs, "homes")
    candidate_bags = _attach_shingle_sets(
        docs, join_skewed_groups(candidates, hubs, ["home"]), settings
    )

    hub_edges = materialize(
        _meet(_hub_comparison_groups(candidate_bags, hubs), settings), "home-links"
    )
    members = _cluster_members(_prune_hot_buckets(candidate_bags, settings), hub_edges)
    cross_edges = materialize(
        _meet(_cross_cluster_comparison_groups(members, candidate_bags), settings),
        "party-links",
    )
    edges = hub_edges.union(cross_edges).select(
        F.col("node").alias("a"), F.col("anchor").alias("b")
    )

    components = materialize(connected_components(edges), "components")
    classes = components.groupBy("component").agg(
        F.count("*").alias("size"), F.min("node").alias("class_id")
    )
    node_classes = join_skewed_groups(
        components, materialize(classes, "classes"), ["component"]
    )
    node_classes = materialize(node_classes.select("node", "class_id"), "classed-nodes")
    class_id = F.coalesce("class_id", "node")
    return join_lookup(nodes.select("doc_id", "node"), node_classes, ["node"]).select(
        "doc_id",
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept."""
    duplicates = (
        find_near_duplicates(docs, settings).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        hint_shuffle_hash(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _compute_signatures(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> dict:
        bags = build_shingle_bags(texts, settings.shingle_words)
        minhashes = signatures(bags, settings.bands * settings.band_values)
        return {
            "digest": [xxhash.xxh3_128_digest(bag) for bag in bags],
            "shingles": [len(bag) for bag in bags],
            "buckets": list(compute_band_keys(minhashes, settings.bands)),
        }

    signature = apply_text_udf(
        compute_batch_signatures,
        "digest binary, shingles bigint, buckets array<bigint>",
    )
    doc_signatures = docs.select(
        F.col("doc_id").cast("long"), signature.alias("signature")
    )
    return doc_signatures.select("doc_id", "signature.*")


def _collapse_identical_shingle_sets(doc_signatures: DataFrame) -> DataFrame:
    """Set ``node`` to the smallest id per digest. Only the row with that id keeps its buckets."""
    digest_groups = doc_signatures.groupBy("digest").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first")
    )
    joined = join_skewed_groups(
        doc_signatures,
        materialize(digest_groups.filter("size > 1"), "copies"),
        ["digest"],
        "left",
    )
    node = F.when(F.isnotnull("doc_id"), F.coalesce("first", "doc_id"))
    buckets = F.when(node == F.col("doc_id"), F.col("buckets"))
    nodes = joined.select(
        "doc_id", node.alias("node"), "shingles", buckets.alias("buckets")
    )
    return materialize(nodes, "nodes")


def _explode_buckets(nodes: DataFrame, *columns: str | Column) -> DataFrame:
    return nodes.select("node", *columns, F.explode("buckets").alias("bucket"))


def _aggregate_by_node(entries: DataFrame, *aggregations: Column) -> DataFrame:
    return entries.groupBy("node").agg(
        F.max("shingles").alias("shingles"),
        F.collect_set("bucket").alias("buckets"),
        *aggregations,
    )


def _assign_hubs(nodes: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return each candidate with its shared buckets, the hot buckets among them, and its hub.

    Centrality is the total size of a node's shared buckets. It is highest for the original text
    that the others were copied from, which is therefore similar to the largest number of them.
    """
    entries = _explode_buckets(nodes, "shingles")
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    entries = shuffle_hash_join_groups(
        entries, materialize(shared_buckets, "shared-bands"), ["bucket"]
    )
    candidates = materialize(
        _aggregate_by_node(entries, F.sum("size").alias("centrality")), "suspects"
    )

    rank_key = F.struct((-F.col("centrality")).alias("rank"), "node").alias("standing")
    entries = _explode_buckets(candidates, "shingles", rank_key)
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("standing").alias("leader"),
        F.min("shingles").alias("fewest_shingles"),
    )
    entries = join_skewed_groups(
        entries, materialize(bucket_stats, "leaders"), ["bucket"]
    )
    is_hot_bucket = F.col("size") > settings.block_documents
    with_hubs = _aggregate_by_node(
        entries,
        F.min("leader")["node"].alias("home"),
        F.collect_set(F.when(is_hot_bucket, F.col("bucket"))).alias("crowded"),
        F.min(F.when(is_hot_bucket, F.col("fewest_shingles"))).alias("fewest_shingles"),
    )
    return materialize(with_hubs, "homed-suspects")


def _required_block_count(settings: NearDuplicateSettings) -> Column:
    by_count = F.count("*") / settings.block_documents
    by_size = F.least(F.sum("shingles") / settings.block_shingles, F.count("*"))
    return F.ceil(F.greatest(by_count, by_size)).alias("blocks")


def _attach_shingle_sets(
    docs: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def serialize_bags(texts: pa.Array) -> dict:
        return {
            "bag": [
                bag.tobytes()
                for bag in build_shingle_bags(texts, settings.shingle_words)
            ]
        }

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    with_texts = texts.join(hint_shuffle_hash(candidates), "node")
    deduplicated = with_texts.groupBy(candidates.columns).agg(
        F.min("text").alias("text")
    )
    candidate_bags = deduplicated.select(
        *candidates.columns,
        F.pmod(F.xxhash64("node"), "blocks").alias("block"),
        apply_text_udf(serialize_bags, "bag binary")["bag"].alias("bag"),
    )
    return materialize(candidate_bags, "bags")


def _hub_comparison_groups(candidate_bags: DataFrame, hubs: DataFrame) -> DataFrame:
    non_hubs = candidate_bags.filter("node <> home").select(
        "home", "block", "node", "bag"
    )
    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    replicated_hubs = hubs.join(
        candidate_bags.select("node", "bag"), F.col("home") == F.col("node")
    ).select("home", block_ids.alias("block"), "node", "bag")
    return non_hubs.union(replicated_hubs).select(
        F.array("home", "block").alias("meeting"),
        (F.col("node") == F.col("home")).alias("hosts"),
        "node",
        "bag",
    )


def _prune_hot_buckets(
    candidate_bags: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Remove a candidate from its hot buckets if its similarity upper bound is below the threshold.

    The bound assumes a match that contains every shingle the candidate shares with any hot-bucket
    member, and whose size is the greater of that overlap and the smallest bag in those buckets.
    """
    hot_candidates = candidate_bags.filter(F.size("crowded") > 0).select("node", "bag")
    unshared_counts = (
        hot_candidates.mapInArrow(
            _shingle_postings, "shingle bigint, node bigint, last bigint, times bigint"
        )
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.max("last").alias("last"),
            F.sum("times").alias("times"),
        )
        .filter("node = last")
        .groupBy("node")
        .agg(F.sum("times").alias("private"))
    )
    shared_count = F.col("shingles") - F.col("private")
    max_similarity = shared_count / (
        F.col("private") + F.greatest("fewest_shingles", shared_count)
    )
    pruned_buckets = F.when(
        max_similarity < settings.threshold, F.array_except("buckets", "crowded")
    )
    with_counts = candidate_bags.drop("bag").join(unshared_counts, "node", "left")
    return with_counts.withColumn("buckets", F.coalesce(pruned_buckets, "buckets"))


def _shingle_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["bag"], 1 << 23):
            bags = [
                np.frombuffer(bag, np.int64) for bag in batch["bag"][chunk].to_pylist()
            ]
            nodes = np.repeat(
                batch["node"][chunk].to_numpy(), [len(bag) for bag in bags]
            )
            postings = pa.table({"shingle": np.concatenate(bags), "node": nodes})
            shingle_stats = postings.group_by("shingle", use_threads=False).aggregate(
                [("node", "min"), ("node", "max"), ("node", "count")]
            )
            yield from shingle_stats.rename_columns(
                ["shingle", "node", "last", "times"]
            ).to_batches()


def _cluster_members(candidates: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Assign cluster keys: ``[hub, -1]`` if connected to the hub, otherwise ``[hub, block]``."""
    connected = hub_edges.select(
        "node", F.col("anchor").alias("home"), F.lit(True).alias("is_joined")
    )
    is_disconnected = F.isnull("is_joined") & (F.col("node") != F.col("home"))
    cluster_key = F.array("home", F.when(is_disconnected, F.col("block")).otherwise(-1))
    members = candidates.join(connected, ["node", "home"], "left")
    return materialize(
        _explode_buckets(members, "block", cluster_key.alias("party")), "party-members"
    )


def _cross_cluster_comparison_groups(
    members: DataFrame, candidate_bags: DataFrame
) -> DataFrame:
    """Replicate each candidate once per block of another cluster that it shares a bucket with.

    Clusters are joined before their blocks, so that members of a large cluster are never joined
    against that cluster's own blocks.
    """
    others = members.select(
        "bucket", F.col("party").alias("other"), F.col("block").alias("seat")
    )
    block_sizes = materialize(
        others.groupBy(others.columns).agg(F.count("*").alias("size")), "party-blocks"
    )
    cluster_sizes = block_sizes.groupBy("bucket", "other").agg(
        F.sum("size").alias("size")
    )
    cross_cluster_pairs = (
        join_skewed_groups(members, cluster_sizes, ["bucket"])
        .filter("party <> other")
        .drop("size")
    )

    already_compared = (F.col("party")[0] == F.col("other")[0]) & (
        F.col("block") == F.col("seat")
    )
    block_pair = F.array(
        F.array_append("party", F.col("block")), F.array_append("other", F.col("seat"))
    )
    assignments = (
        join_skewed_groups(cross_cluster_pairs, block_sizes, ["bucket", "other"])
        .filter(~already_compared)
        .groupBy("node")
        .agg(F.collect_set(F.flatten(F.sort_array(block_pair))).alias("meetings"))
    )
    return candidate_bags.join(hint_shuffle_hash(assignments), "node").select(
        F.explode("meetings").alias("meeting"),
        F.lit(False).alias("hosts"),
        "node",
        "bag",
    )


def _meet(attendance: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compare the bags in each comparison group and return ``(node, anchor)`` edges.

    The anchor is the hub if it is in the node's connected component, otherwise the smallest node
    in that component.
    """

    def verify_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("hosts", "descending"), ("node", "ascending")])
        bags = [np.frombuffer(bag, np.uint64) for bag in group["bag"].to_pylist()]
        anchor_indices = _component_labels(
            compute_pairwise_jaccard(bags) >= settings.threshold
        )
        return pa.table(
            {"node": group["node"], "anchor": group["node"].take(anchor_indices)}
        )

    edges = attendance.groupBy("meeting").applyInArrow(
        verify_group, "node bigint, anchor bigint"
    )
    return edges.filter("node <> anchor")


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
