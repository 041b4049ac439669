"""Point sequences -> the point table, by a fold over each match's games.

A sequence is a string over ``S R A D ; . /``: ``S``/``A`` the server wins a
point (``A`` an ace), ``R``/``D`` the returner wins (``D`` a double fault),
``;`` and ``.`` end a game, ``/`` swaps the server and marks a tiebreak; any
other character (lower case included) is ignored.

The state is sequential -- who serves depends on earlier tiebreaks -- so
running sums are not enough.  Everything happens inside one match row with
higher-order functions, so expanding the archive needs no shuffle:

1. split the sequence into game segments (delimiters included as boundaries);
2. summarise each segment (points, ``/`` count, who won its last point);
3. fold over the segments (``aggregate``) to get each game's starting state
   and the completed sets;
4. fold over each segment's characters to get the state before every point;
5. ``posexplode`` the flattened points.

Game end, in order: the game goes to whoever won the latest point of the
row (if any); points reset and the game number rises; the server changes
unless a tiebreak is on; the set ends if a player has at least 6 games and
leads by 2, or else if either has 7 (only this case clears the tiebreak);
on a set end the leader gains a set and games reset; at 6-6 the tiebreak
starts.  The end of the string closes a game that holds points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_CHARS = "SRAD"


def _other(server: Column) -> Column:
    return F.lit(3) - server


def _flip_if_odd(server: Column, count: Column) -> Column:
    return F.when(count % 2 == 1, _other(server)).otherwise(server)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _segments(seq: Column) -> Column:
    """Array of structs, one per game segment, with its counts.

    Characters without a meaning go first, so that lengths count points and slashes.
    """
    segs = F.split(F.regexp_replace(seq, f"[^{POINT_CHARS};./]", ""), "[;.]", -1)
    n = F.size(segs)

    def summary(seg: Column, idx: Column) -> Column:
        points = F.translate(seg, "/", "")
        return F.struct(
            seg.alias("text"),
            F.length(points).alias("npts"),
            (F.length(seg) - F.length(points)).alias("nsl"),
            F.right(points, F.lit(1)).alias("lastc"),
            (F.length(F.rtrim(seg, F.lit("/"))) - F.length(points)).alias("sl_last"),
            (F.length(seg) - F.length(F.ltrim(seg, F.lit("/")))).alias("sl_first"),
            (idx == n - 1).alias("is_last"),
        )

    return F.transform(segs, summary)


def _start_state() -> Column:
    start_t = "struct<sn:int,gn:int,s1:int,s2:int,g1:int,g2:int,srv:int,tb:boolean>"
    sets_t = "struct<g1:int,g2:int>"
    return F.struct(
        F.lit(1).alias("sn"), F.lit(1).alias("gn"), F.lit(0).alias("s1"), F.lit(0).alias("s2"),
        F.lit(0).alias("g1"), F.lit(0).alias("g2"), F.lit(1).alias("srv"), F.lit(False).alias("tb"),
        F.lit(0).alias("lpw"),
        F.array().cast(f"array<{start_t}>").alias("starts"),
        F.array().cast(f"array<{sets_t}>").alias("sets"),
    )


def _game_step(true_rule: bool):
    def step(acc: Column, seg: Column) -> Column:
        srv, tb = acc["srv"], acc["tb"]
        start = F.struct(*[acc[f].alias(f) for f in ("sn", "gn", "s1", "s2", "g1", "g2", "srv", "tb")])
        starts = F.concat(acc["starts"], F.array(start)).alias("starts")
        srv_last = _flip_if_odd(srv, seg["sl_last"])
        lpw = F.when(seg["npts"] > 0,
                     F.when(seg["lastc"].isin("S", "A"), srv_last).otherwise(_other(srv_last))
                     ).otherwise(acc["lpw"])
        srv_mid = _flip_if_odd(srv, seg["nsl"])
        tb_mid = tb | (seg["nsl"] > 0)
        closes = (~seg["is_last"]) | (seg["npts"] > 0)

        def count_game(last_winner: Column) -> Column:
            return F.struct(last_winner.alias("lpw"),
                            (acc["g1"] + F.when(last_winner == 1, 1).otherwise(0)).alias("g1"),
                            (acc["g2"] + F.when(last_winner == 2, 1).otherwise(0)).alias("g2"))

        def judge_set(game: Column) -> Column:
            g1, g2 = game["g1"], game["g2"]
            by_margin = ((g1 >= 6) & (g1 - g2 >= 2)) | ((g2 >= 6) & (g2 - g1 >= 2))
            return F.struct(game["lpw"].alias("lpw"), g1.alias("g1"), g2.alias("g2"), by_margin.alias("by_margin"),
                            ((~by_margin) & ((g1 == 7) | (g2 == 7))).alias("by_seven"))

        def close(game: Column) -> Column:
            g1, g2, by_seven = game["g1"], game["g2"], game["by_seven"]
            set_won = game["by_margin"] | by_seven
            next_srv = F.when(tb_mid, srv_mid).otherwise(_other(srv_mid))
            if true_rule:
                # After a set decided by its tiebreak, the player who received the
                # tiebreak's first point serves first in the next set.
                first_server = _flip_if_odd(srv, seg["sl_first"])
                next_srv = F.when(by_seven & tb_mid, _other(first_server)).otherwise(next_srv)
            tb_after = F.when(by_seven, F.lit(False)).otherwise(tb_mid)
            return F.struct(
                F.when(set_won, acc["sn"] + 1).otherwise(acc["sn"]).alias("sn"),
                F.when(set_won, 1).otherwise(acc["gn"] + 1).alias("gn"),
                (acc["s1"] + F.when(set_won & (g1 > g2), 1).otherwise(0)).alias("s1"),
                (acc["s2"] + F.when(set_won & (g1 <= g2), 1).otherwise(0)).alias("s2"),
                F.when(set_won, 0).otherwise(g1).alias("g1"), F.when(set_won, 0).otherwise(g2).alias("g2"),
                next_srv.alias("srv"),
                (tb_after | (~set_won & (g1 == 6) & (g2 == 6))).alias("tb"),
                game["lpw"].alias("lpw"),
                starts,
                F.when(set_won, F.concat(acc["sets"], F.array(F.struct(g1.alias("g1"), g2.alias("g2")))))
                .otherwise(acc["sets"]).alias("sets"),
            )

        closed = _once(lpw, lambda winner: _once(_once(count_game(winner), judge_set), close))
        still_open = F.struct(
            *[acc[f].alias(f) for f in ("sn", "gn", "s1", "s2", "g1", "g2")],
            srv_mid.alias("srv"), tb_mid.alias("tb"), lpw.alias("lpw"), starts, acc["sets"].alias("sets"))
        return F.when(closes, closed).otherwise(still_open)

    return step


def _points_of_segment(seg: Column, start: Column) -> Column:
    """State before every point of one game segment, from the game's start state."""
    point_t = ("struct<sn:int,gn:int,s1:int,s2:int,g1:int,g2:int,r1:int,r2:int,"
               "srv:int,tb:boolean,ch:string>")
    init = F.struct(start["srv"].alias("srv"), start["tb"].alias("tb"), F.lit(0).alias("r1"),
                    F.lit(0).alias("r2"), F.array().cast(f"array<{point_t}>").alias("pts"))

    def step(acc: Column, ch: Column) -> Column:
        srv = acc["srv"]
        is_point = ch.isin("S", "R", "A", "D")
        winner = F.when(ch.isin("S", "A"), srv).otherwise(_other(srv))
        point = F.struct(start["sn"].alias("sn"), start["gn"].alias("gn"), start["s1"].alias("s1"),
                         start["s2"].alias("s2"), start["g1"].alias("g1"), start["g2"].alias("g2"),
                         acc["r1"].alias("r1"), acc["r2"].alias("r2"), srv.alias("srv"),
                         acc["tb"].alias("tb"), ch.alias("ch"))
        after_point = F.struct(
            srv.alias("srv"), acc["tb"].alias("tb"),
            (acc["r1"] + F.when(winner == 1, 1).otherwise(0)).alias("r1"),
            (acc["r2"] + F.when(winner == 2, 1).otherwise(0)).alias("r2"),
            F.concat(acc["pts"], F.array(point)).alias("pts"))
        after_slash = F.struct(_other(srv).alias("srv"), F.lit(True).alias("tb"),
                               acc["r1"].alias("r1"), acc["r2"].alias("r2"), acc["pts"].alias("pts"))
        return F.when(is_point, after_point).when(ch == "/", after_slash).otherwise(acc)

    return F.aggregate(F.split(seg, ""), init, step)["pts"]


def with_score_fold(matches: DataFrame, seq_col: str = "pbp_sequence",
                    true_rule: bool = False) -> DataFrame:
    """Add ``_pts`` (state before every point) and ``_sets`` (completed sets) arrays.

    With ``true_rule`` the first server of a set that follows a tiebreak is
    the player who received the tiebreak's first point, whatever the number of
    ``/`` seen.
    """
    segs = _segments(F.col(seq_col))
    folded = matches.withColumn("_segs", segs).withColumn(
        "_fold", F.aggregate(F.col("_segs"), _start_state(), _game_step(true_rule)))
    pts = F.flatten(F.transform(F.arrays_zip(F.col("_segs").alias("seg"),
                                             F.col("_fold.starts").alias("start")),
                                lambda z: _points_of_segment(z["seg"]["text"], z["start"])))
    return (folded.withColumn("_pts", pts).withColumn("_sets", F.col("_fold.sets"))
            .drop("_segs", "_fold"))


def point_count(seq: Column) -> Column:
    """Number of points in a sequence, without rebuilding its score."""
    return F.length(F.regexp_replace(seq, f"[^{POINT_CHARS}]", ""))


def tennis_points(raw: Column) -> Column:
    """Raw point counts 0, 1, 2 -> 0, 15, 30; 3 or more -> 40."""
    return F.when(raw == 0, 0).when(raw == 1, 15).when(raw == 2, 30).otherwise(40)


def explode_points(folded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per point with the raw state before it (``_pts`` from ``with_score_fold``).

    For an inner explode the planner would filter on the array's size first, below
    earlier shuffles, and so rebuild every score again.  The outer one has no such filter.
    """
    rows = folded.select(*keep, F.posexplode_outer("_pts").alias("point_no", "p")).where("point_no is not null")
    p = lambda f: F.col(f"p.{f}")
    srv = p("srv")
    wins = p("ch").isin("S", "A")
    return rows.select(
        *keep, F.col("point_no").cast("int").alias("point_no"),
        p("sn").alias("set_num"), p("gn").alias("game_num"),
        p("s1").alias("sets_p1"), p("s2").alias("sets_p2"),
        p("g1").alias("games_p1"), p("g2").alias("games_p2"),
        p("r1").alias("raw_points_p1"), p("r2").alias("raw_points_p2"),
        srv.alias("serving_player"), p("tb").cast("int").alias("in_tiebreak"),
        F.when(wins, srv).otherwise(F.lit(3) - srv).alias("point_winner"),
        wins.cast("int").alias("server_wins"),
        (p("ch") == "A").cast("int").alias("is_ace"),
        (p("ch") == "D").cast("int").alias("is_double_fault"),
    )


def with_point_features(points: DataFrame) -> DataFrame:
    """0/15/30/40 scores plus deuce and break-point flags from the raw counts."""
    r1, r2 = F.col("raw_points_p1"), F.col("raw_points_p2")
    srv = F.col("serving_player")
    return points.withColumns({
        "points_p1": tennis_points(r1),
        "points_p2": tennis_points(r2),
        "is_deuce": ((r1 >= 3) & (r2 >= 3) & (r1 == r2)).cast("int"),
        "is_break_point": F.when(srv == 1, (r2 >= 3) & (r2 > r1))
        .otherwise((r1 >= 3) & (r1 > r2)).cast("int"),
    })


def completed_sets(folded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per completed set: set_no (1-based), games of each player."""
    return folded.select(*keep, F.posexplode_outer("_sets").alias("_i", "s")).where("_i is not null").select(
        *keep, (F.col("_i") + 1).cast("int").alias("set_no"),
        F.col("s.g1").alias("games_p1"), F.col("s.g2").alias("games_p2"))
