"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.tables import settle


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: columns ``node``, ``root``.

    ``links`` has columns ``a`` and ``b`` of one integer type. Two steps alternate until
    nothing changes: each node ties its larger neighbours to its smallest one, then each
    node ties itself and its smaller neighbours to the smallest of them. Paths shrink by
    about half each time, no node's neighbours are gathered in one task, and each round is
    kept in the checkpoint folder.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())
    seen = None
    while (now := _checksum(links)) != seen:
        seen = now
        links = settle(_tie_smaller(_tie_larger(links)))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _tie_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    tied = links.join(least, "a").where("b > low").select(F.col("b").alias("a"),
                                                         F.col("low").alias("b"))
    return tied.union(least.select("a", F.col("low").alias("b"))).distinct()


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
