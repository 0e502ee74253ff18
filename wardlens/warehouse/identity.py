"""Entity resolution for trusts that have multiple dimension rows after name or code changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.components import connected_components
from wardlens.operators.joins import join_lookup
from wardlens.sources.scratch import stage


def find_identity_groups(dim_org: DataFrame) -> DataFrame:
    """Group rows into connected components, linked transitively by a shared trust code or name.

    ``group_key`` is the group's minimum key. Each row is linked only to the minimum key sharing its
    code and the minimum key sharing its name, so the edge count is linear rather than quadratic.
    """
    trusts = dim_org.select("org_key", "trust_code", "trust_name")
    identifiers = trusts.unpivot(
        "org_key", ["trust_code", "trust_name"], "kind", "label"
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "label")
        .agg(F.min("org_key").alias("b"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    matches = join_lookup(identifiers, shared_identifiers, ["kind", "label"], "inner")
    edges = stage(matches.select(F.col("org_key").alias("a"), "b"), "links")
    components = connected_components(edges)

    members = trusts.join(components.toDF("org_key", "component"), "org_key", "left")
    members = stage(
        members.withColumn("component", F.coalesce("component", "org_key")), "members"
    )
    group_stats = members.groupBy("component").agg(
        F.min("org_key").alias("group_key"),
        F.count("*").alias("group_size"),
        F.count_distinct("trust_code").alias("code_count"),
        F.count_distinct("trust_name").alias("name_count"),
    )
    return join_lookup(members, group_stats, ["component"], "inner").drop("component")
