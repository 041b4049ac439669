"""Cleaning, keys, the score rebuild and validation against a character-by-character parse."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from courtflow.plans import preprocess
from courtflow.schemas import POINT_TABLE
from courtflow.session import new_work_dir
from courtflow.sources import tables

STATE = ["set_num", "game_num", "sets_p1", "sets_p2", "games_p1", "games_p2", "raw_points_p1",
         "raw_points_p2", "serving_player", "in_tiebreak", "point_winner"]


def test_ingest_report_counts_add_up(spark, tables_dir):
    r = preprocess.ingest_report(spark, tables_dir).first().asDict()
    assert r["total"] + r["dropped"] == tables.match_rows(spark, tables_dir).count()
    assert r["parsed"] + r["empty"] == r["total"]
    assert r["passed"] + r["failed"] == r["parsed"]
    assert r["server_points"] + r["returner_points"] == r["points"]
    if r["parsed"]:
        assert r["pass_rate"] == pytest.approx(r["passed"] / r["parsed"])
    else:
        assert r["pass_rate"] is None


def test_clean_drops_rows_without_sequence_player_or_winner(spark):
    cols = ["source_row", "source_file", "pbp_id", "date", "tny_name", "tour", "draw", "server1",
            "server2", "winner", "pbp", "score", "adf_flag", "wh_minutes"]
    rows = [
        (1, "f.csv", "10", "01 Jan 20", " Open ", "ATP", "Main", " Ann ", "Bea", " 1 ", "SSSS;", "6-0", "1", "60"),
        (2, "f.csv", "11", "01 Jan 20", "Open", "ATP", "Main", "Ann", "   ", "1", "SSSS;", "6-0", "1", "60"),
        (3, "f.csv", "12", "01 Jan 20", "Open", "ATP", "Main", "Ann", "Bea", "0", "SSSS;", "6-0", "1", "60"),
        (4, "f.csv", "13", "01 Jan 20", "Open", "ATP", "Main", "Ann", "Bea", "2", "  ", "6-0", "1", "60"),
        (5, "f.csv", None, "02 Jan 20", "Cup", "WTA", "Qual", "Cé", "Dó-Ré", "2", "RRRR;", "6-0", "", None),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'source_row' else 'string'}"
                                                  for c in cols))
    got = preprocess.keyed_matches(raw).toPandas().sort_values("source_row")
    assert got.source_row.tolist() == [1, 5]
    assert got.player_1.tolist() == ["Ann", "Cé"]
    assert got.match_id.tolist()[0] == "10_Ann_Bea"
    assert got.match_id.tolist()[1].endswith("_Cé_Dó-Ré")


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_point_events_rebuild_each_score_once_and_join_no_points(spark, tables_dir):
    plan = plan_of(preprocess.point_events(spark, tables_dir))
    explode = next(i for i, line in enumerate(plan) if "posexplode" in line)
    assert not any("Join" in line or "Exchange" in line for line in plan[:explode])
    assert not any("Filter" in line and "aggregate(" in line for line in plan)
    assert sum("aggregate(" in line for line in plan) <= 2  # the games, then the points within them


def test_verified_points_rebuild_no_match_for_its_status_again(spark, tables_dir, tmp_path):
    points = preprocess.verify_matches(tables.match_rows(spark, tables_dir), str(tmp_path / "quarantine"))
    assert not any("count_mismatch" in line for line in plan_of(points))


def test_stored_points_are_not_broadcast(spark, capsys):
    folder = new_work_dir(spark, "points")
    rows = [("a", occurrence, no) for occurrence in (1, 2) for no in range(3)]
    rest = [c for c in preprocess.POINT_COLUMNS if c not in ("match_id", "occurrence", "point_no")]
    types = {f.name: f.dataType for f in POINT_TABLE.fields}
    (spark.createDataFrame(rows, "match_id string, occurrence int, point_no int")
     .select("*", *[F.lit("1").cast(types[c]).alias(c) for c in rest]).write.parquet(f"{folder}/points"))
    spark.createDataFrame([("a", 1, 3), ("a", 2, 3)], "match_id string, occurrence int, n_points int").write.parquet(f"{folder}/matches")
    events = preprocess.event_rows(spark.read.parquet(f"{folder}/points"), spark.read.parquet(f"{folder}/matches"))
    assert sorted(r.point_index for r in events.collect()) == [0, 1, 2, 3, 4, 5]
    capsys.readouterr()
    events.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert "SortMergeJoin" in joins[0]  # the last step, where the points come in
