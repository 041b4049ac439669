"""Balanced shards: groups that stay together are dealt out largest first.

Longest-processing-time scheduling: the largest group goes to the shard that
holds least so far, found through a heap.  The heap runs over a bounded number
of units whatever the corpus size.  A group larger than 1/8192 of all bytes is
a unit of its own (there are at most 8192 such groups); the smaller groups are
bundled by hash into 8192 units.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.session import cut_lineage

UNITS = 8192
CHUNKS = 1024


def least_loaded(units: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each unit of ``(unit, size)``: by falling size, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(units, key=lambda u: (-u[1], u[0])):
        load, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def balanced_shards(rows: DataFrame, size: str, group: str, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Rows with the same ``group`` (a long, never null) share a shard; the sums of
    ``size`` per shard come out nearly equal unless one group alone exceeds a
    shard's part.  ``order`` names the columns that order the slots; rows equal
    in all of them are interchangeable.  An empty table gives an empty result.
    ``rows`` is read several times, so pass a stored or cheap table.
    """
    spark = rows.sparkSession
    total = rows.agg(F.sum(size)).first()[0] or 0
    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(size).alias("_size"))
    own = F.col("_size") > total // UNITS
    bundle = F.pmod(F.col("_group"), F.lit(UNITS))
    units = (groups.groupBy(own.alias("own"), F.when(own, F.col("_group")).otherwise(bundle).alias("unit"))
             .agg(F.sum("_size").alias("size")).collect())  # at most 2 * UNITS rows
    placed = least_loaded([((u.own, u.unit), u.size) for u in units], shards)
    large = spark.createDataFrame([(u, s) for (o, u), s in placed.items() if o], "_large long, _large_shard int")
    small = spark.createDataFrame([(u, s) for (o, u), s in placed.items() if not o], "_small long, _small_shard int")
    dealt = (rows.join(F.broadcast(large), F.col(group) == F.col("_large"), "left")
             .join(F.broadcast(small), F.pmod(F.col(group), F.lit(UNITS)) == F.col("_small"), "left")
             .withColumn("shard", F.coalesce("_large_shard", "_small_shard"))
             .drop("_large", "_large_shard", "_small", "_small_shard")
             .withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(CHUNKS))))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_chunk").count()  # at most shards * CHUNKS rows
              .select("shard", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_chunk").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(within))
            .join(F.broadcast(starts), ["shard", "_chunk"])
            .withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long"))
            .drop("_chunk", "_start", "_place"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows of each shard into a folder ``shard=N`` below ``path``."""
    sharded.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Deal every document into shards of nearly equal bytes; equal texts stay together.

    A document's size is the UTF-8 bytes of its text plus one.  A null text
    counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = cut_lineage(spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text")))
    dealt = balanced_shards(sized, "size", "same_text", shards, ["doc_id", "text_crc32", "size"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
