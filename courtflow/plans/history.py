"""Points, players, odds updates and latency of any period, from one small stored summary per day.

A day's summary holds counts and two sketches: HyperLogLog for distinct players and
KLL for latency quantiles.  Both can be merged, so a month or a year is answered from
its days without reading the logs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.session import new_work_dir
from courtflow.sources import tables

SUMMARY = "points long, updates long, timed long, players binary, latency binary, day date"
PLAYER_BITS = 14  # standard error of 0.8 % in the number of players
LATENCY_K = 1000  # ranks are off by about 0.3 % of the updates


def utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def store_days(feed: DataFrame, odds: DataFrame, folder: str) -> None:
    """Summarise each UTC day of the given rows into ``folder``.

    Days that are stored already and have no row here stay untouched, so a new day is
    added by passing its rows alone.  A day that is passed again is replaced.
    """
    names = feed.select(utc_day("arrived_at").alias("day"), F.posexplode(F.array("player_1", "player_2")).alias("at", "player"))
    rows = (names.select("day", "player", (F.col("at") == 0).cast("long").alias("point"))
            .unionByName(odds.select(utc_day("published_at").alias("day"), F.lit(1).cast("long").alias("update"),
                                     F.col("latency_ms").cast("double").alias("latency_ms")), allowMissingColumns=True))
    days = rows.groupBy("day").agg(
        F.coalesce(F.sum("point"), F.lit(0)).alias("points"), F.coalesce(F.sum("update"), F.lit(0)).alias("updates"),
        F.count("latency_ms").alias("timed"), F.hll_sketch_agg("player", PLAYER_BITS).alias("players"),
        F.call_function("kll_sketch_agg_double", F.col("latency_ms"), F.lit(LATENCY_K)).alias("latency"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def period_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each day and month with rows and one for the whole time, merged from the stored days."""
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.cast("date").alias("start"))
                        for name, start in (("day", F.col("day")), ("month", F.trunc("day", "month")), ("all", F.lit(None)))])
    merged = (spark.read.schema(SUMMARY).parquet(folder).select("*", F.explode(periods).alias("p"))
              .groupBy("p.period", "p.start")
              .agg(F.min("day").alias("first"), *[F.sum(c).alias(c) for c in ("points", "updates", "timed")],
                   F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"),
                   F.call_function("kll_merge_agg_double", F.col("latency")).alias("latency")))

    def quantile(rank: float) -> Column:
        return F.when(F.col("timed") > 0, F.call_function("kll_sketch_get_quantile_double", F.col("latency"), F.lit(rank)))

    return merged.select("period", F.coalesce("start", "first").alias("period_start"), "points", "updates", "timed", "players",
                         quantile(0.5).alias("q50"), quantile(0.9).alias("q90"), quantile(0.99).alias("q99"))


def service_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of every day of both logs, stored, and the periods that follow from them."""
    folder = new_work_dir(spark, "service_days")
    store_days(tables.point_feed(spark, tables_dir), tables.odds_log(spark, tables_dir), folder)
    return period_report(spark, folder)
