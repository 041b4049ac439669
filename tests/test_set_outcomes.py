"""Set winners read from the feed, also of the last set of a match."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtflow.plans import replay

COLUMNS = ("match_id string, point_index int, server int, server_wins int, sets_p1 int, sets_p2 int, "
           "games_p1 int, games_p2 int, points_p1 int, points_p2 int")


def game(match_id: str, start: int, sets: tuple, games: tuple, winners: str) -> list[tuple]:
    """The points of a game that player 1 serves; ``winners`` names who wins each."""
    shown = [0, 15, 30, 40]
    return [(match_id, start + i, 1, int(w == "1"), *sets, *games,
             *[shown[min(3, winners[:i].count(p))] for p in "12"]) for i, w in enumerate(winners)]


@pytest.mark.parametrize("games, winners, won", [
    ((5, 3), "1111", 1.0),
    ((5, 6), "112222", 0.0),
    ((5, 4), "11122211", 1.0),      # won from advantage: 40-40 before the last point
    ((5, 4), "1112221", None),      # the feed stops at advantage
    ((5, 5), "1111", None),         # ends the game, not the set
    ((4, 5), "1111", None),
    ((6, 6), "2222222", 0.0),
    ((6, 6), "1111", None),         # the feed stops within the tiebreak
])
def test_last_point_decides_the_last_set(spark, games, winners, won):
    rows = game("m", 0, (0, 0), (5, 0), "1111") + game("m", 4, (1, 0), games, winners)
    got = replay.set_outcomes(spark.createDataFrame(rows, COLUMNS)).orderBy("point_index").collect()
    assert [r.set_won_p1 for r in got] == [1.0] * 4 + [won] * len(winners)


def test_matches_under_one_id_keep_their_own_winners_and_all_points_count(spark):
    rows = (game("m", 0, (0, 0), (5, 0), "1111") + game("m", 4, (1, 0), (0, 0), "11")
            + game("m", 5000, (0, 0), (0, 5), "2222") + game("m", 5004, (0, 1), (0, 0), "1"))
    events = spark.createDataFrame(rows, COLUMNS)
    outcomes = replay.set_outcomes(events)
    got = outcomes.orderBy("point_index").collect()
    assert [r.set_won_p1 for r in got] == [1.0] * 4 + [None] * 2 + [0.0] * 4 + [None]
    priced = events.select("match_id", "point_index", F.when(F.col("point_index") > 0, 0.75).alias("p1_set_win"))
    for row in replay.odds_quality(priced, outcomes).collect():
        assert (row.points, row.sets, row.unknown_points, row.unpriced_points) == (7, 2, 3, 1)
        assert row.brier == pytest.approx((3 * 0.25 ** 2 + 4 * 0.75 ** 2) / 7)
        assert row.favourite_won == pytest.approx(3 / 7)
