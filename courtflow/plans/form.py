"""Each player's recent record as it stood before every match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.operators import points as point_ops
from courtflow.plans import preprocess as pp
from courtflow.session import cut_lineage
from courtflow.sources import tables

COUNTS = ["matches", "wins", "served", "serve_won", "returned", "return_won"]


def match_sides(raw: DataFrame) -> DataFrame:
    """Two rows per dated match, one for each player, with the points played and won on serve and on return.

    Of rows that share a match_id, the one with the smallest source_row counts.
    Matches without a valid date and those with one name on both sides are left out.
    """
    columns = ["source_row", "date", "player_1", "player_2", "match_winner", "pbp_sequence"]
    matches = (pp.keyed_matches(raw).groupBy("match_id").agg(F.min(F.struct(*columns)).alias("row")).select("match_id", "row.*")
               .withColumn("match_date", F.try_to_timestamp("date", F.lit("dd MMM yy")).cast("date"))
               .where("match_date is not null and player_1 <> player_2"))
    folded = pp.spread_for_fold(matches, raw.rdd.getNumPartitions()).transform(point_ops.with_score_fold)

    def side(player: int) -> Column:
        def count(server: int, *shots: str) -> Column:
            return F.size(F.filter("_pts", lambda p: (p["srv"] == server) & p["ch"].isin(*shots))).cast("long")

        return F.struct(F.lit(player).alias("side"), F.col(f"player_{player}").alias("player"), F.lit(1).cast("long").alias("matches"),
                        (F.col("match_winner") == player).cast("long").alias("wins"),
                        count(player, "S", "A", "R", "D").alias("served"), count(player, "S", "A").alias("serve_won"),
                        count(3 - player, "S", "A", "R", "D").alias("returned"), count(3 - player, "R", "D").alias("return_won"))

    return folded.select("match_id", "match_date", F.explode(F.array(side(1), side(2))).alias("s")).select("match_id", "match_date", "s.*")


def records_before(sides: DataFrame, days: int = 365) -> DataFrame:
    """Add to every side of a match the player's record over the ``days`` days before it, and the days of rest.

    Matches of the same day don't count.  They are summed by player and day first, so
    the window of a player with very many matches has no more rows than there are days.
    """
    daily = sides.groupBy("player", "match_date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    by_day = Window.partitionBy("player").orderBy(F.unix_date("match_date"))
    recent = by_day.rangeBetween(-days, -1)
    record = daily.select("player", "match_date", *[F.coalesce(F.sum(c).over(recent), F.lit(0)).alias(c) for c in COUNTS],
                          F.date_diff("match_date", F.lag("match_date").over(by_day)).alias("rest_days"))
    return (sides.drop(*COUNTS).join(record, ["player", "match_date"])
            .select("match_id", "side", "player", "match_date", "matches", "wins", F.try_divide("serve_won", "served").alias("serve_rate"),
                    F.try_divide("return_won", "returned").alias("return_rate"), "rest_days"))


def player_form(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Model features of both players that were known before the match: later matches never change a row."""
    return records_before(cut_lineage(match_sides(tables.match_rows(spark, tables_dir))), days)
