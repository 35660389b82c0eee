"""Connected components of links between ids, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbtrail.llm.tables import staged


def connected(links: DataFrame) -> DataFrame:
    """One row per linked id: node and component, the smallest id it reaches.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Links are rewritten to point to ever smaller
    ids, first of the larger and then of the smaller neighbours of each id,
    until every id points to its component.  The number of rounds grows with
    the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = staged(links, "links"), None
    while before != (before := _mark(links)):
        links = staged(_hook_smaller(_hook_larger(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _mark(links: DataFrame) -> tuple:
    """A value that changes when the links do."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest of the id and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link an id and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
    return moved.union(least).distinct()
