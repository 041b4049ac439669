"""Streaming readers with declared schemas and bounded intake."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.schemas import ODDS_LOG, POINT_FEED

PARTITIONS = "spark.sql.shuffle.partitions"


def feed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The point feed as a stream: declared schema, at most ``files_per_batch`` new files a batch."""
    return (spark.readStream.schema(POINT_FEED).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def odds_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(ODDS_LOG).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_to_end(spark: SparkSession, writer, checkpoint: str, files_per_batch: int = 1) -> list[dict]:
    """Process all that is there in micro-batches; returns the progress reports.

    Every micro-batch opens and commits the state of every partition, however few
    rows it brings.  So a new stream keeps its state in one partition for each core,
    or for each file of a batch where these are more, and never in more than the
    session's number of shuffle partitions.  A checkpoint keeps the number it began with.
    """
    given = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(given), max(spark.sparkContext.defaultParallelism, files_per_batch)))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(PARTITIONS, given)
    query.awaitTermination()
    return [json.loads(p.json) for p in query.recentProgress]


def end_feed(spark: SparkSession, folder: str, lateness: str = "30 minutes") -> None:
    """Land an end marker after the last event, so that the next run of a stream closes what it still holds.

    A watermark only moves with new events.  The marker belongs to no match (an
    empty match_id and point_index -1) and is dated twice the lateness and ten
    minutes after the last arrival.  Events that arrive later than the marker's
    watermark are dropped, so land it only when the feed is over.
    """
    empty = {"string": F.lit(""), "boolean": F.lit(False), "timestamp": F.col("end")}
    last = spark.read.schema(POINT_FEED).parquet(folder).agg(F.max("arrived_at").alias("last")).where("last is not null")
    marker = last.select((F.col("last") + F.expr(f"2 * interval '{lateness}' + interval '10 minutes'")).alias("end"))
    (marker.select(*[(F.lit(-1) if f.name == "point_index" else empty.get(f.dataType.typeName(), F.lit(0)))
                     .cast(f.dataType).alias(f.name) for f in POINT_FEED.fields])
     .coalesce(1).write.mode("append").parquet(folder))
