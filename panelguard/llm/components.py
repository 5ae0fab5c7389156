"""Connected components of a link table, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelguard.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of links (a, b) with the least node it can reach.

    Alternates two contractions until the links stop changing: each node's
    larger neighbours move to its least neighbour, then its smaller ones do.
    Both keep the components and turn them into stars round their least node,
    in a number of steps that grows with the logarithm of the longest chain.
    Neighbour minima are partial aggregates, so a node with very many links
    does not gather in one task.

    Returns (node, root); nodes are of any sortable type. Null ends and links
    of a node to itself are ignored; no links give no rows.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = written(links, "links"), None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = written(smaller.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
