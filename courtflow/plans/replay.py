"""Odds replay over the point feed: serve rates, model probability and prices.

These jobs price every point of every match in one pass (a backtest over the
archive).  The model probability comes from the hash-based stand-in scorer
unless a scored table is supplied, so results are reproducible without a
fitted model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.functions.pricing import game_score, game_win, point_index_of
from courtflow.operators import feed as feed_ops
from courtflow.operators import odds as odds_ops
from courtflow.operators import sequence
from courtflow.operators.serve import CHUNK, with_chunk, with_serve_rates
from courtflow.schemas import ODDS, POINT_FEED
from courtflow.session import cut_lineage, new_work_dir
from courtflow.sources import snapshots, tables

ODDS_COLUMNS = [f.name for f in ODDS.fields]
EVENT_COLUMNS = ["match_id", "point_index", "player_1", "player_2", "server", "server_wins",
                 "sets_p1", "sets_p2", "games_p1", "games_p2", "points_p1", "points_p2"]


def point_events(feed: DataFrame) -> DataFrame:
    """One event per (match_id, point_index): exact copies once, first arrival on conflicts.

    Columns are cast to the feed's declared types (a no-op on the table
    itself), so events built elsewhere with wider integers price the same.
    """
    types = {f.name: f.dataType for f in POINT_FEED.fields}
    return feed_ops.first_arrivals(feed).select(*[F.col(c).cast(types[c]).alias(c) for c in EVENT_COLUMNS])


def replay_events(feed: DataFrame) -> DataFrame:
    """The point events of ``point_events``, with the points of a match chunk kept together.

    One shuffle serves all later steps: removing repeated deliveries, the running
    serve rates and the join of the rates that enter a chunk.  Repeats are rare, so
    nothing is gained by looking for them before it.
    """
    types = {f.name: f.dataType for f in POINT_FEED.fields}
    dealt = with_chunk(feed).repartition("match_id", CHUNK)
    return feed_ops.first_arrivals(dealt, CHUNK).select(CHUNK, *[F.col(c).cast(types[c]).alias(c) for c in EVENT_COLUMNS])


def price_events(events: DataFrame, lagged: bool = False) -> DataFrame:
    """Serve rates, model probability, point/game/set odds for every event.

    ``p_server_wins`` is taken from the events where they have it (see
    ``training.score_events``), and otherwise comes from the stand-in scorer.
    """
    scored = events if "p_server_wins" in events.columns else odds_ops.with_fixed_scores(events)
    rated = with_serve_rates(scored, lagged=lagged)
    return (rated.transform(odds_ops.with_point_odds)
            .transform(odds_ops.with_game_odds)
            .transform(odds_ops.with_set_odds))


def backtest(spark: SparkSession, feed: DataFrame, lagged: bool = False) -> DataFrame:
    return price_events(replay_events(feed), lagged=lagged).select(*ODDS_COLUMNS)


def write_history(odds: DataFrame, purpose: str) -> DataFrame:
    """Store an odds history as one table, sorted by match and point inside each file, and read it back."""
    path = new_work_dir(odds.sparkSession, purpose)
    return snapshots.write_and_read(odds.sparkSession, odds.select(*ODDS_COLUMNS), path, sort_by=["match_id", "point_index"])


def odds_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship replay: the odds history of every point, written as one table keyed by match."""
    return write_history(backtest(spark, tables.point_feed(spark, tables_dir)), "odds_history")


def odds_backtest_lagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Honest backtest: prices use serve rates from before each point."""
    return backtest(spark, tables.point_feed(spark, tables_dir), lagged=True)


def after_point(df: DataFrame) -> DataFrame:
    """``game_after``: the server's chance to win the current game once the point is played.

    Its winner moves one step on.  A step beyond 40 wins the game, except from 40-40,
    where it is the other player who drops to 30.
    """
    won, own, other = F.col("server_wins") == 1, F.col("_own"), F.col("_other")
    ahead, behind = F.when(won, own).otherwise(other), F.when(won, other).otherwise(own)
    level = (own == 3) & (other == 3)
    over = (ahead == 3) & ~level
    first, last = F.when(level, 3).otherwise(ahead + 1), F.when(level, 2).otherwise(behind)
    one, two = (point_index_of(F.col(c)) for c in ("points_p1", "points_p2"))
    first_serves = F.col("server") == 1
    rows = df.withColumns({"_own": F.when(first_serves, one).otherwise(two), "_other": F.when(first_serves, two).otherwise(one)})
    rows = rows.withColumns({"_over": over, "_score": game_score(F.when(won, first).otherwise(last), F.when(won, last).otherwise(first))})
    return rows.withColumn("game_after", F.when(F.col("_over"), won.cast("double")).otherwise(
        game_win(F.col("p_server_wins"), F.col("_score")))).drop("_own", "_other", "_over", "_score")


def odds_swing_points(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Points of each match ranked by how far their outcome moved player 1's chance to win the set.

    ``before`` is the price that knows nothing of the point, ``after`` the same price
    with the game taken on by it.  The largest swing has rank 1; swings are compared
    to nine decimals, and equal ones go by point_index.  With ``k``, only the ranks up
    to k are kept.  Points without a set price are left out.
    """
    priced = price_events(replay_events(tables.point_feed(spark, tables_dir)), lagged=True)
    # Stored before the price is used again: the planner would repeat its whole expression in the filter and the next price.
    before = cut_lineage(priced.withColumnRenamed("p1_set_win", "before").drop("p2_set_win")).where("before is not null")
    after = odds_ops.with_set_odds(after_point(before).withColumn("game_server", F.col("game_after")))
    swings = cut_lineage(after.select("match_id", "point_index", "before", F.col("p1_set_win").alias("after"),
                                      (F.col("p1_set_win") - F.col("before")).alias("swing"))
                         .withColumn("_size", -F.round(F.abs("swing"), 9)))
    ranked = sequence.ranks_within(swings, "match_id", ["_size", "point_index"], "rank")
    return (ranked if k is None else ranked.where(F.col("rank") <= k)).select(
        "match_id", "point_index", F.col("rank").cast("int").alias("rank"), "before", "after", "swing")


def default_replay_match(feed: DataFrame) -> str:
    """The match with most distinct points (ties: smallest match_id)."""
    counts = (feed.select("match_id", "point_index").distinct()
              .groupBy("match_id").agg(F.count("*").alias("n")))
    row = counts.orderBy(F.desc("n"), F.asc("match_id")).select("match_id").first()
    if row is None:
        raise ValueError("the point feed is empty")
    return row["match_id"]


def select_match(feed: DataFrame, match_id: str) -> DataFrame:
    """The feed rows of one match (exact comparison); an unknown key is an error."""
    rows = feed.where(F.col("match_id") == F.lit(match_id))
    if rows.isEmpty():
        raise ValueError(f"unknown match_id: {match_id!r}")
    return rows


def match_replay(spark: SparkSession, tables_dir: str, match_id: str | None = None) -> DataFrame:
    """Odds of one match, computed from that match's points alone."""
    feed = tables.point_feed(spark, tables_dir)
    chosen = match_id if match_id is not None else default_replay_match(feed)
    return backtest(spark, select_match(feed, chosen))


def serve_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = replay_events(tables.point_feed(spark, tables_dir))
    return with_serve_rates(ev).select("match_id", "point_index", "p1_serve_rate", "p2_serve_rate")


def serve_ema_lagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = replay_events(tables.point_feed(spark, tables_dir))
    return (with_serve_rates(ev, lagged=True)
            .select("match_id", "point_index", "p1_serve_rate", "p2_serve_rate"))


def point_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = point_events(tables.point_feed(spark, tables_dir))
    return (ev.transform(odds_ops.with_fixed_scores).transform(odds_ops.with_point_odds)
            .select("match_id", "point_index", "p_server_wins", "p1_win_prob", "p2_win_prob"))


def game_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = replay_events(tables.point_feed(spark, tables_dir))
    return (price_events(ev).select("match_id", "point_index", "game_server", "h1", "h2"))


def set_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = replay_events(tables.point_feed(spark, tables_dir))
    return price_events(ev).select("match_id", "point_index", "p1_set_win", "p2_set_win")


def match_odds(spark: SparkSession, tables_dir: str, target: int = 2) -> DataFrame:
    ev = replay_events(tables.point_feed(spark, tables_dir))
    return (price_events(ev).transform(lambda d: odds_ops.with_match_odds(d, target))
            .select("match_id", "point_index", "p1_match_win"))


def match_odds_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point, set and match chances of both players per point, for charting."""
    ev = replay_events(tables.point_feed(spark, tables_dir))
    priced = price_events(ev).transform(lambda d: odds_ops.with_match_odds(d, 2))
    return priced.select("match_id", "point_index", "p1_win_prob", "p2_win_prob",
                         "p1_set_win", "p2_set_win", "p1_match_win",
                         (F.lit(1.0) - F.col("p1_match_win")).alias("p2_match_win"))


def numbered_sets(events: DataFrame) -> DataFrame:
    """Add ``set_no``, which rises with every new set along a match's points.

    A set begins where the sets change, or where fewer games are on the board
    than a point earlier (a further match under the same match_id).  The score
    before each point comes from the same chunk of points or from the end of the
    chunk before it, so a long match does not end up in one task.
    """
    score = F.struct("sets_p1", "sets_p2", (F.col("games_p1") + F.col("games_p2")).alias("games"))
    rows = events.withColumns({"_score": score, "_part": sequence.chunk_of("point_index", 4096)})
    ends = rows.groupBy("match_id", "_part").agg(F.max_by("_score", "point_index").alias("_end"))
    ends = ends.select("match_id", "_part", F.lag("_end").over(
        Window.partitionBy("match_id").orderBy("_part")).alias("_end"))
    inside = F.lag("_score").over(Window.partitionBy("match_id", "_part").orderBy("point_index"))
    rows = rows.withColumn("_before", inside).join(ends, ["match_id", "_part"])
    before = F.coalesce("_before", "_end")
    same = (before["sets_p1"].eqNullSafe(F.col("sets_p1")) & before["sets_p2"].eqNullSafe(F.col("sets_p2"))
            & F.coalesce(before["games"] <= F.col("_score.games"), F.lit(True)))
    rows = rows.withColumn("_new", (~same).cast("int")).select(*events.columns, "_new")
    return sequence.running_sums(rows, "match_id", "point_index", {"set_no": F.col("_new")}).drop("_new")


def set_outcomes(events: DataFrame) -> DataFrame:
    """Who won the set each point belongs to, where the feed shows it.

    The next set's score tells who won (1.0 for player 1, 0.0 for player 2).
    After a match's last set there is none, so its last point decides, if it
    ended the game and with it the set.  Otherwise the feed stops within the
    set, and the outcome is unknown (null).

    A point ends a game if its winner was at 40 and the other player below.
    Advantages and tiebreak points do not show in the score; there the points
    of the game are counted, if none of them is missing.
    """
    numbered = numbered_sets(events)
    first_won = (F.col("server") == 1) == (F.col("server_wins") == 1)
    games = numbered.groupBy("match_id", "set_no", "sets_p1", "sets_p2", "games_p1", "games_p2").agg(
        F.count_if(first_won).alias("won_p1"), F.count_if(~first_won).alias("won_p2"),
        F.min(F.struct("point_index", "points_p1", "points_p2")).alias("first"),
        F.max(F.struct("point_index", "points_p1", "points_p2", first_won.alias("to_p1"))).alias("last"))
    sets = games.groupBy("match_id", "set_no", "sets_p1", "sets_p2").agg(
        F.max_by(F.struct("games_p1", "games_p2", "won_p1", "won_p2", "first", "last"), "last.point_index").alias("game"))
    following = F.lead(F.struct("sets_p1", "sets_p2")).over(Window.partitionBy("match_id").orderBy("set_no"))
    sets = sets.select("match_id", "set_no", "sets_p1", "sets_p2", following.alias("next"), "game.*")

    to_p1, tiebreak = F.col("last.to_p1"), (F.col("games_p1") == 6) & (F.col("games_p2") == 6)

    def winner_first(name: str) -> tuple[Column, Column]:
        one, two = F.col(f"{name}_p1"), F.col(f"{name}_p2")
        return F.when(to_p1, one).otherwise(two), F.when(to_p1, two).otherwise(one)

    (won, lost), (ahead, behind), (own, other) = map(winner_first, ("won", "last.points", "games"))
    whole = ((F.col("first.points_p1") == 0) & (F.col("first.points_p2") == 0)
             & (F.col("last.point_index") - F.col("first.point_index") + 1 == F.col("won_p1") + F.col("won_p2")))
    game_over = (~tiebreak & (ahead == 40) & (behind < 40)) | (
        whole & (won >= F.when(tiebreak, 7).otherwise(4)) & (won - lost >= 2))
    set_over = game_over & (((own >= 5) & (own - other >= 1)) | (own == 6))
    step_p1, step_p2 = F.col("next.sets_p1") - F.col("sets_p1"), F.col("next.sets_p2") - F.col("sets_p2")
    outcome = (F.when((step_p1 == 1) & (step_p2 == 0), 1.0).when((step_p1 == 0) & (step_p2 == 1), 0.0)
               .when(set_over, to_p1.cast("double")))
    return (numbered.select("match_id", "point_index", "set_no")
            .join(sets.select("match_id", "set_no", outcome.alias("set_won_p1")), ["match_id", "set_no"]))


def odds_quality(priced: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Scores of the set prices against the set winners, per match and overall (null match_id)."""
    known, price = F.col("set_won_p1").isNotNull(), F.col("p1_set_win")
    scored = known & price.isNotNull()
    y = F.when(scored, F.col("set_won_p1"))
    q = F.least(F.greatest(price, F.lit(1e-15)), F.lit(1 - 1e-15))
    return priced.join(outcomes, ["match_id", "point_index"]).rollup("match_id").agg(
        F.count_if(scored).alias("points"),
        F.count_distinct("match_id", F.when(scored, F.col("set_no"))).alias("sets"),
        F.avg((price - y) * (price - y)).alias("brier"),
        F.avg(-(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))).alias("log_loss"),
        F.avg(((price > 0.5).cast("double") == y).cast("double")).alias("favourite_won"),
        F.count_if(~known).alias("unknown_points"),
        F.count_if(known & price.isNull()).alias("unpriced_points"),
    )


def archive_odds_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well set prices anticipated set winners, per match and overall.

    Every point whose set has a known winner (see ``set_outcomes``) is scored:
    Brier score and log loss of p1_set_win against the set result, and the
    share of points where the favourite (p1_set_win > 0.5) won.  The others are
    counted: ``unknown_points`` where the feed does not show who won the set,
    ``unpriced_points`` where the score has no set price.  One row per match
    plus an overall row with a null match_id (a rollup).  The prices and the
    outcomes are checkpointed first so the rollup plans on a short lineage.
    """
    ev = cut_lineage(replay_events(tables.point_feed(spark, tables_dir)))
    priced = cut_lineage(price_events(ev).select("match_id", "point_index", "p1_set_win"))
    return odds_quality(priced, cut_lineage(set_outcomes(ev)))
