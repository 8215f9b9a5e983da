"""Connected components of large graphs, and of users linked by shared client addresses.

Components come from alternating *large-star* and *small-star* steps: each node
hands its neighbours over to the smallest node it knows. The number of links
never grows, every component shrinks to one star around its smallest node, and
even long chains need few rounds, because distances shrink by a factor per round.
A step is an aggregate and a join; neighbour lists are never gathered,
so a node with very many links costs rows, not memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of the undirected links ``a``-``b``; component is the smallest node reachable.

    Links with a null end are ignored; a link from a node to itself makes the
    node a component of its own. Runs until nothing changes.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    nodes = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, before = nodes.where("a != b"), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        links = cut_lineage(
            large.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.a", "l.b")
            .where("a != b")
            .distinct()
        )
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """``node, component, size`` where component is the smallest node reachable through shared ``link`` values."""
    edges = edges.select(node, link).distinct()
    first = edges.groupBy(link).agg(F.min(node).alias("_first"))
    labels = cut_lineage(linked_components(edges.join(first, link), node, "_first"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "size")


def shared_address_components(records: DataFrame) -> DataFrame:
    """Users grouped into clusters linked, directly or through others, by a common non-empty ``ip``."""
    edges = records.where(F.col("ip") != "").select("user_name", "ip")
    return connected_components(edges, "user_name", "ip")
