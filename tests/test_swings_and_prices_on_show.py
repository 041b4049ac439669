"""Point swings and prices on show, against plain searches match by match."""

from __future__ import annotations

import pandas as pd
import pytest
from courtflow.operators import sequence
from courtflow.plans import reports
from courtflow.sources import tables

STEPS = [0, 15, 30, 40]


def test_ranks_of_a_hot_key_span_tasks(spark):
    rows = [("hot", i * 7919 % 5000, i) for i in range(5000)] + [(f"k{i}", i, i) for i in range(50)]
    table = spark.createDataFrame(rows, "k string, v long, i long")
    found = sequence.ranks_within(table, "k", ["v", "i"], "rank").collect()
    assert {(r.k, r.i): r["rank"] for r in found} == {(k, i): 1 + (v if k == "hot" else 0) for k, v, i in rows}


def test_price_on_show_is_the_latest_before_the_point(spark, tables_dir):
    updates = tables.odds_log(spark, tables_dir).toPandas()
    by_match = {m: rows.sort_values(["published_at", "point_index", "p1_set_win"]) for m, rows in updates.groupby("match_id")}
    events = reports.feed_dedupe(spark, tables_dir).toPandas()
    found = reports.price_at_point(spark, tables_dir).toPandas().set_index(["match_id", "point_index"])
    assert len(found) == len(events) and found.published_at.notna().any()
    for event in events.itertuples():
        row, rows = found.loc[(event.match_id, event.point_index)], by_match.get(event.match_id)
        earlier = 0 if rows is None else int(rows.published_at.searchsorted(event.arrived_at))
        if not earlier:
            assert pd.isna(row.published_at) and pd.isna(row.priced_index) and pd.isna(row.age_s)
            continue
        want = rows.iloc[earlier - 1]
        assert (row.priced_index, row.published_at, row.p1_set_win) == (want.point_index, want.published_at, want.p1_set_win)
        assert row.age_s == pytest.approx((event.arrived_at - want.published_at).total_seconds())
