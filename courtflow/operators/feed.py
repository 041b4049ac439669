"""Cleaning the point feed: duplicates, first arrivals, late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.operators.sequence import running_extreme

FEED_KEY = ["match_id", "point_index"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies count once."""
    return df.dropDuplicates()


def first_arrivals(feed: DataFrame, *within: str) -> DataFrame:
    """One row per (match_id, point_index): the earliest arrival wins.

    Ties on arrival go to the smaller ``server_wins`` and then to the smaller
    value of every other column, so the choice never depends on file order or
    on how the feed was split into batches.  Implemented as one grouped
    ``min`` over a struct, which aggregates partially before the shuffle.

    ``within`` names columns that follow from the key.  A feed that is already
    partitioned by match_id and these is not shuffled again.
    """
    key = [*FEED_KEY, *within]
    order = ["arrived_at", "server_wins"] + [c for c in feed.columns if c not in [*key, "arrived_at", "server_wins"]]
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    return (feed.groupBy(*key).agg(best)
            .select(*key, *[F.col(f"_best.{c}").alias(c) for c in order])
            .select(*feed.columns))


def late_events(feed: DataFrame, chunk_size: int = 4096) -> DataFrame:
    """Events that arrived after some later point of their match, with the delay.

    The earliest arrival among later points is a reverse running minimum over
    point_index, computed per bounded chunk so a very long match never lands
    in one task.
    """
    ev = distinct_rows(feed.select("match_id", "point_index", "arrived_at"))
    # Earliest arrival per point first, then a strict suffix minimum over points.
    per_point = ev.groupBy("match_id", "point_index").agg(F.min("arrived_at").alias("_first"))
    later = running_extreme(per_point, "match_id", "point_index", F.col("_first"),
                            "min", "_later_min", inclusive=False, reverse=True,
                            chunk_size=chunk_size)
    return (ev.join(later.select("match_id", "point_index", "_later_min"), FEED_KEY)
            .where(F.col("_later_min") < F.col("arrived_at"))
            .select("match_id", "point_index", "arrived_at",
                    (F.unix_micros("arrived_at") - F.unix_micros("_later_min")).cast("double")
                    .__truediv__(F.lit(1e6)).alias("delay_s")))
