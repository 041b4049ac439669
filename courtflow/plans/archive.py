"""Archive statistics over the point table: serve records, break points, tournaments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators import matches as match_ops
from courtflow.operators import points as point_ops
from courtflow.operators.encoding import build_dictionary
from courtflow.operators.strengths import fit_strengths
from courtflow.plans import preprocess as pp
from courtflow.session import cut_lineage
from courtflow.sources import tables


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point table of all occurrences (failed validations included), with the match's tour."""
    folded = pp.folded_matches(tables.match_rows(spark, tables_dir))
    return pp.point_rows(folded, extra=["tour"])


def _with_roles(points: DataFrame) -> DataFrame:
    one = F.col("serving_player") == 1
    return points.withColumns({
        "server_name": F.when(one, F.col("player_1")).otherwise(F.col("player_2")),
        "returner_name": F.when(one, F.col("player_2")).otherwise(F.col("player_1")),
    })


def player_serve_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points served and won, aces, double faults and serve win rate per player."""
    pts = _points(spark, tables_dir)
    return _with_roles(pts).groupBy(F.col("server_name").alias("player")).agg(
        F.count("*").cast("long").alias("served"), F.sum("server_wins").cast("long").alias("won"),
        F.sum("is_ace").cast("long").alias("aces"),
        F.sum("is_double_fault").cast("long").alias("double_faults"),
    ).withColumn("win_rate", F.col("won") / F.col("served"))


def break_point_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break points faced/saved on serve and earned/converted on return, per player."""
    pts = _points(spark, tables_dir)
    bp = _with_roles(pts).where(F.col("is_break_point") == 1)
    # Each break point counts once for its server and once for its returner.
    sides = bp.select(F.explode(F.array(
        F.struct(F.col("server_name").alias("player"), F.lit(1).alias("faced"),
                 F.col("server_wins").alias("saved"), F.lit(0).alias("earned"), F.lit(0).alias("converted")),
        F.struct(F.col("returner_name").alias("player"), F.lit(0).alias("faced"), F.lit(0).alias("saved"),
                 F.lit(1).alias("earned"), (F.lit(1) - F.col("server_wins")).alias("converted")),
    )).alias("s")).select("s.*")
    agg = sides.groupBy("player").agg(*[F.sum(c).cast("long").alias(c)
                                        for c in ("faced", "saved", "earned", "converted")])
    return agg.select("player", "faced", "saved", "earned", "converted",
                      F.try_divide(F.col("saved").cast("double"), F.col("faced")).alias("save_rate"),
                      F.try_divide(F.col("converted").cast("double"), F.col("earned")).alias("convert_rate"))


def tournament_serve_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir)
    return pts.groupBy("tournament", "tour").agg(
        F.count_distinct("match_id", "occurrence").cast("long").alias("matches"),
        F.count("*").cast("long").alias("points"),
        F.avg(F.col("server_wins").cast("double")).alias("server_win_rate"),
        F.avg(F.col("is_ace").cast("double")).alias("ace_rate"),
        F.avg(F.col("is_double_fault").cast("double")).alias("df_rate"),
        F.avg(F.col("in_tiebreak").cast("double")).alias("tiebreak_share"))


def validation_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation outcomes per (source_file, tour, status), with their share."""
    folded = pp.folded_matches(tables.match_rows(spark, tables_dir)).where(F.col("n_points") > 0)
    counts = folded.groupBy("source_file", "tour", "status").agg(F.count("*").cast("long").alias("n"))
    totals = folded.groupBy("source_file", "tour").agg(F.count("*").alias("_t"))
    return counts.join(totals, ["source_file", "tour"], "left").select(
        "source_file", "tour", "status", "n", (F.col("n") / F.col("_t")).alias("share"))


def approx_distinct_players(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per tour and over all rows (HyperLogLog++, rollup)."""
    raw = tables.match_rows(spark, tables_dir)
    clean = match_ops.clean_matches(raw)
    names = clean.select("tour", F.explode(F.array(
        F.struct(F.col("player_1").alias("name"), F.lit(True).alias("first")),
        F.struct(F.col("player_2").alias("name"), F.lit(False).alias("first")))).alias("x"))
    return names.rollup("tour").agg(
        F.approx_count_distinct("x.name", rsd).cast("long").alias("players"),
        F.count_if(F.col("x.first")).cast("long").alias("matches")).select("tour", "players", "matches")


def player_hold_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service games held and broken per player over the whole archive.

    A game's outcome is the winner of its last recorded point; tiebreak
    games (service alternates inside them) are left out.  Points collapse to
    one row per game first -- bounded groups of a few dozen points -- and
    games then aggregate per server, partially before the shuffle.
    """
    pts = _with_roles(_points(spark, tables_dir)).where(F.col("in_tiebreak") == 0)
    last = F.max_by(F.struct("server_name", "serving_player", "point_winner"), "point_no")
    games = pts.groupBy("match_id", "occurrence", "set_num", "game_num").agg(last.alias("g"))
    held = (F.col("g.point_winner") == F.col("g.serving_player")).cast("int")
    return (games.groupBy(F.col("g.server_name").alias("player"))
            .agg(F.count("*").cast("long").alias("service_games"),
                 F.sum(held).cast("long").alias("held"))
            .select("player", "service_games", "held",
                    (F.col("service_games") - F.col("held")).alias("broken"),
                    (F.col("held") / F.col("service_games")).alias("hold_rate")))


def tiebreak_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiebreaks played and won per player, and points played and won on serve in them.

    A tiebreak is all points of a set at 6-6 in games; whoever wins its last
    point wins it.  Points collapse to one row per tiebreak before players are
    counted.  A name on both sides of a match counts once for each side.
    """
    pts = _points(spark, tables_dir).where("games_p1 = 6 and games_p2 = 6")

    def side(player: int) -> Column:
        serving = F.col("serving_player") == player
        return F.struct(F.min(f"player_{player}").alias("player"),
                        (F.max_by("point_winner", "point_no") == player).cast("int").alias("won"),
                        F.count_if(serving).alias("serve_points"),
                        F.count_if(serving & (F.col("server_wins") == 1)).alias("serve_points_won"))

    sides = (pts.groupBy("match_id", "occurrence", "set_num").agg(F.array(side(1), side(2)).alias("sides"))
             .select(F.explode("sides").alias("s")).select("s.*"))
    return (sides.groupBy("player")
            .agg(F.count("*").alias("tiebreaks"),
                 *[F.sum(c).alias(c) for c in ("won", "serve_points", "serve_points_won")])
            .select("player", "tiebreaks", "won", (F.col("won") / F.col("tiebreaks")).alias("win_rate"),
                    "serve_points", "serve_points_won",
                    F.try_divide("serve_points_won", "serve_points").alias("serve_win_rate")))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings, wins and points won of every pair of players against each other.

    ``player_a`` is the name that sorts first.  Rows that share a match_id are
    one meeting, told by the row with the smallest source_row, so only that
    row's points are rebuilt.  A row with one name on both sides is left out.
    """
    keyed = pp.keyed_matches(tables.match_rows(spark, tables_dir)).where("player_1 <> player_2")
    pair = [F.least("player_1", "player_2").alias("player_a"), F.greatest("player_1", "player_2").alias("player_b")]
    meetings = (keyed.groupBy(*pair, "match_id")
                .agg(F.min(F.struct("source_row", "player_1", "match_winner", "pbp_sequence")).alias("row"))
                .select("player_a", "player_b", "row.*"))
    folded = pp.spread_for_fold(meetings, 1).transform(point_ops.with_score_fold)
    a_side = F.when(F.col("player_1") == F.col("player_a"), 1).otherwise(2)

    def won_by_a(point: Column) -> Column:
        return (point["srv"] == a_side) == point["ch"].isin("S", "A")

    return (folded.select("player_a", "player_b", (F.col("match_winner") == a_side).alias("a_won"),
                          F.size("_pts").alias("points"), F.size(F.filter("_pts", won_by_a)).alias("points_a"))
            .groupBy("player_a", "player_b")
            .agg(F.count("*").alias("meetings"), F.count_if("a_won").alias("wins_a"),
                 F.count_if(~F.col("a_won")).alias("wins_b"), F.sum("points_a").alias("points_a"),
                 F.sum(F.col("points") - F.col("points_a")).alias("points_b")))


def serve_records(raw: DataFrame) -> DataFrame:
    """Points won and lost by each server against each returner (player_1 serves to player_2)."""
    folded = pp.spread_for_fold(pp.keyed_matches(raw), raw.rdd.getNumPartitions()).transform(point_ops.with_score_fold)

    def side(player: int) -> Column:
        served = F.filter("_pts", lambda p: p["srv"] == player)
        won = F.size(F.filter(served, lambda p: p["ch"].isin("S", "A")))
        return F.struct(F.col(f"player_{player}").alias("player_1"), F.col(f"player_{3 - player}").alias("player_2"),
                        won.alias("won"), (F.size(served) - won).alias("lost"))

    return (folded.select(F.explode(F.array(side(1), side(2))).alias("s")).select("s.*").where("won + lost > 0")
            .groupBy("player_1", "player_2").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost")))


def player_strengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve and return strength of every player who played a point, corrected for the opponents faced.

    ``serve_rate`` is the chance to win a point on serve against a returner of
    strength 0, a better start for pricing than one rate for everybody.  A player who
    never served or never returned has strength 0 there.
    """
    records = cut_lineage(serve_records(tables.match_rows(spark, tables_dir)))
    players = cut_lineage(build_dictionary(records))
    one, two = (players.select(F.col("player").alias(f"player_{i}"), F.col("code").alias(c)) for i, c in ((1, "server"), (2, "returner")))
    pairs = cut_lineage(records.join(one, "player_1").join(two, "player_2"))
    size = players.count()
    values = fit_strengths(pairs.select("server", "returner", "won", "lost"), size)
    fitted = spark.createDataFrame(
        list(zip(range(size), values[1:size + 1].tolist(), values[size + 1:].tolist())), "code long, serve_strength double, return_strength double")
    sides = F.explode(F.array(F.struct(F.col("server").alias("code"), (F.col("won") + F.col("lost")).alias("served"), F.lit(0).alias("returned")),
                              F.struct(F.col("returner").alias("code"), F.lit(0).alias("served"), (F.col("won") + F.col("lost")).alias("returned"))))
    played = pairs.select(sides.alias("s")).groupBy("s.code").agg(F.sum("s.served").alias("served"), F.sum("s.returned").alias("returned"))
    rate = 1 / (1 + F.exp(-(F.lit(float(values[0])) + F.col("serve_strength"))))
    return players.join(played, "code").join(fitted, "code").select(
        "player", "served", "returned", "serve_strength", "return_strength", rate.alias("serve_rate"))


def game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per game that has points: who served and won it, the set's games with it, breaks and set ends.

    A last game that the sequence breaks off counts as won by the winner of its last
    point.  Games without a point have no row, but the score after them counts them.
    """
    games = (_points(spark, tables_dir).groupBy("match_id", "occurrence", "set_num", "game_num")
             .agg(F.min("point_no").alias("first_point"), F.count("*").alias("points"),
                  F.min_by("serving_player", "point_no").alias("server"), F.max_by("point_winner", "point_no").alias("winner"),
                  F.min("games_p1").alias("before_p1"), F.min("games_p2").alias("before_p2"),
                  (F.max("in_tiebreak") == 1).alias("is_tiebreak")))
    one, two = (F.col(f"before_p{i}") + (F.col("winner") == i).cast("int") for i in (1, 2))
    scored = games.withColumns({"games_p1": one, "games_p2": two})
    most, lead = F.greatest("games_p1", "games_p2"), F.abs(F.col("games_p1") - F.col("games_p2"))
    return scored.select(
        "match_id", "occurrence", "set_num", "game_num", "first_point", "points", "server", "winner", "games_p1", "games_p2",
        "is_tiebreak", (~F.col("is_tiebreak") & (F.col("winner") != F.col("server"))).alias("is_break"),
        (((most >= 6) & (lead >= 2)) | (F.col("games_p1") == 7) | (F.col("games_p2") == 7)).alias("ends_set"))
