"""The batch odds replay against a sequential, recursive re-computation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from courtflow.plans import replay
from courtflow.sources import tables

KEY = ["match_id", "point_index"]
VALUES = ["p_server_wins", "p1_win_prob", "p2_win_prob", "p1_serve_rate", "p2_serve_rate",
          "p1_set_win", "p2_set_win"]


def _compare(got: pd.DataFrame, want: pd.DataFrame) -> None:
    got = got.sort_values(KEY).reset_index(drop=True)
    want = want.sort_values(KEY).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got[KEY].values == want[KEY].values).all()
    for col in VALUES:
        np.testing.assert_allclose(got[col].astype(float), want[col].astype(float), atol=1e-9,
                                   err_msg=col)


def _event(match_id, i, server, server_wins, arrived, games=(0, 0), points=(0, 0)):
    return dict(match_id=match_id, point_index=i, player_1="A", player_2="B", server=server,
                point_winner=server if server_wins else 3 - server, server_wins=server_wins,
                sets_p1=0, sets_p2=0, games_p1=games[0], games_p2=games[1], points_p1=points[0],
                points_p2=points[1], in_tiebreak=False, is_deuce=False, is_break_point=False,
                timestamp_ms=20000.0 * i, arrived_at=arrived)


def test_probabilities_are_complementary_and_bounded(spark, data_root):
    feed = tables.point_feed(spark, f"{data_root}/sf0.001")
    got = replay.backtest(spark, feed).toPandas()
    for a, b in [("p1_win_prob", "p2_win_prob"), ("p1_set_win", "p2_set_win")]:
        np.testing.assert_allclose(got[a] + got[b], 1.0, atol=1e-12)
        assert got[a].between(0, 1).all()
