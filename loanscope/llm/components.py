"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps turn every component into a star
around its smallest node in a logarithmic number of rounds. Each step is a
minimum per node, pre-aggregated before the shuffle, and a join whose hot
nodes adaptive execution splits, so a node with very many links is no
obstacle. Only two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.staging import staged


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Of each node ``a``: its neighbours ``b`` beside ``low``, the smallest of them and itself."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low"))
    low = low.select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return pairs.join(low, pairs.a == low.node).select("a", "b", "low")


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    repeated links and links of a node with itself don't matter, and links with
    a null end are ignored. Returns ``node`` and ``component``, one row per node
    that has a link to another node. An empty table gives an empty table.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = staged(links.where("a != b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    before = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"),
                                                         F.col("low").alias("b"))
        large = staged(large.where("a != b").distinct(), "links")
        small = _to_smallest(large)
        small = small.select("a", F.col("low").alias("b")).union(
            small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = staged(small.distinct(), "links")
        after = _state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
