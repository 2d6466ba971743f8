"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` holds two BIGINT columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, and links with a null end are ignored.  Returns
    (``node``, ``component``) for every node but the components' smallest ones,
    which label themselves.  An empty input gives an empty result.

    Each pass links every node to the smallest neighbour of its neighbours, first
    for larger and then for smaller neighbours, until only stars are left.  The
    smallest neighbour is a partially combined minimum and the joins can be split,
    so a node with very many links does not burden one task.  No link reaches the
    driver, only a count and a checksum per pass.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct()
    edges, before = staged(edges, "links"), None
    while True:
        after = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(big, small))")).first()
        if after[0] == 0 or after == before:
            return edges.select(F.col("big").alias("node"), F.col("small").alias("component"))
        before = after
        edges = staged(_contract(edges), "links")


def _contract(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("big").alias("x"), F.col("small").alias("y")).union(edges.select("small", "big"))
    least = both.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("m"))
    large = both.where("y > x").join(least, "x").select(F.col("y").alias("big"), F.col("m").alias("small")).distinct()
    least = large.groupBy("big").agg(F.min("small").alias("m"))
    rest = large.join(least, "big").where("small <> m").select(F.col("small").alias("big"), F.col("m").alias("small"))
    return least.select("big", F.col("m").alias("small")).union(rest).distinct()
