"""Groups of linked items, found without bringing the links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(item, root) for every item of the links (a, b); root is the smallest item it can reach.

    Alternates two steps until nothing changes: every item's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour instead.  The
    links never grow in number, and each round is stored, so a lost executor
    costs one round at most.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before, now = None, edges.select(mark).first()[0]
    while before != now:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(smaller.union(lowest).distinct())
        before, now = now, edges.select(mark).first()[0]
    roots = edges.select(F.col("b").alias("item"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("item"), F.col("b").alias("root")).union(roots)
