"""Game log, player form and service history, against plain counts over the same rows."""

from __future__ import annotations

import pandas as pd
import pytest
from courtflow.plans import form, history
from courtflow.sources import tables


def check_periods(rows: list, feed: pd.DataFrame, odds: pd.DataFrame) -> None:
    feed, odds = feed.assign(day=feed.arrived_at.dt.normalize()), odds.assign(day=odds.published_at.dt.normalize())
    days = sorted({*feed.day, *odds.day})
    want = {("day", d) for d in days} | {("month", d.replace(day=1)) for d in days} | {("all", days[0])}
    assert {(r.period, pd.Timestamp(r.period_start)) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        start = pd.Timestamp(r.period_start)
        end = {"day": start + pd.Timedelta(days=1), "month": start + pd.offsets.MonthBegin(1), "all": pd.Timestamp.max}[r.period]
        points, updates = (t[(t.day >= start) & (t.day < end)] for t in (feed, odds))
        times = updates.latency_ms.dropna().sort_values().to_numpy()
        assert (r.points, r.updates, r.timed) == (len(points), len(updates), len(times))
        players = len({*points.player_1.dropna(), *points.player_2.dropna()})
        assert abs(r.players - players) <= max(1, 0.05 * players)
        for rank, value in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            if not len(times):
                assert value is None
                continue
            low, high = times.searchsorted(value, "left"), times.searchsorted(value, "right")
            slack = 0.01 * len(times) + 1
            assert low - slack <= rank * (len(times) - 1) <= high + slack


def test_service_history_merges_days_and_adds_new_ones(spark, tables_dir, tmp_path):
    feed, odds = tables.point_feed(spark, tables_dir), tables.odds_log(spark, tables_dir)
    every_feed, every_odds = feed.toPandas(), odds.toPandas()
    check_periods(history.service_history(spark, tables_dir).collect(), every_feed, every_odds)

    # The last day of the feed comes later, and leaves the other days' files alone.
    folder, last = str(tmp_path / "days"), every_feed.arrived_at.max().normalize()
    old, new = ((feed.where(f"arrived_at {sign} timestamp '{last}'"), odds.where(f"published_at {sign} timestamp '{last}'"))
                for sign in ("<", ">="))
    history.store_days(*old, folder)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet")}
    history.store_days(*new, folder)
    assert before.items() <= {p: p.stat().st_mtime_ns for p in (tmp_path / "days").rglob("*.parquet")}.items()
    check_periods(history.period_report(spark, folder).collect(), every_feed, every_odds)
