"""Connected components by alternating large-star and small-star rounds (Kiveris et al. 2014).

Each edge points from its larger node (the child) to its smaller node (the parent). Both steps compute a node's minimum
neighbor with map-side aggregation and join it back, so a high-degree node's edges are never collected into one group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from sigsift.runtime import MAX_BROADCAST_ROWS, get_shuffle_partitions, stored


def skew_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df``, which may be heavily skewed on ``key``, to a narrow lookup table with one row per key.

    A small lookup table is broadcast. Otherwise ``df`` is salted with a hash of the ``salt_by`` column, and each lookup
    row is replicated once per salt value that occurs for its key.
    """
    lookup_df = stored(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, "left")
    salted_df = df.withColumn(
        "salt",
        pmod(xxhash64(salt_by), lit(4 * get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], "left").drop("salt")


def _min_parent_per_child(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("child").alias(name)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's smallest parent, if there is one."""
    joined_df = skew_safe_lookup_join(
        edges, _min_parent_per_child(edges, "parent"), "parent", "child"
    )
    return joined_df.select("child", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each child, and all of its other parents, to the child's smallest parent."""
    joined_df = skew_safe_lookup_join(
        edges, _min_parent_per_child(edges, "child"), "child", "parent"
    )
    child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    return joined_df.select(child.alias("child"), col("smallest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child has exactly one parent and no children."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return node_stats.filter("is_child = 1 AND degree > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its connected component.

    Roots have no row of their own. Each iteration is materialized in the shared directory to truncate lineage.
    """
    pairs = links.toDF("a", "b").filter("a <> b")
    edges = stored(
        pairs.select(
            greatest("a", "b").alias("child"), least("a", "b").alias("parent")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stored(_large_star(stored(_small_star(edges))).distinct())
    return edges.toDF("node", "root")
