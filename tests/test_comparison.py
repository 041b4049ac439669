"""Run differences against a comparison of every key."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtflow.plans import comparison

SCHEMA = "match_id string, occurrence int, point_no int, server int, tournament string, extra int"


def test_added_removed_and_changed_points(spark):
    rows = [(f"m{i % 40}", 0, i // 40, i % 2 + 1, None if i % 5 == 0 else "Cup", i) for i in range(2000)]
    older = spark.createDataFrame(rows, SCHEMA)
    newer = [r for r in rows if r[0] != "m3" or r[2] < 40] + [("new", 0, 0, 1, "Cup", 1), ("m4", 1, 0, 2, None, 2)]
    newer = [(*r[:3], 3 - r[3], "", 0) if r[:3] == ("m5", 0, 7) else r for r in newer]
    newer = spark.createDataFrame(newer, SCHEMA).drop("extra").withColumn("serve_rule", F.lit("reference"))
    found = {tuple(r[:3]): (r.change, r.changed_columns) for r in comparison.diff_points(older, newer).collect()}
    want = {("m3", 0, n): ("removed", None) for n in range(40, 50)}
    want |= {("new", 0, 0): ("added", None), ("m4", 1, 0): ("added", None), ("m5", 0, 7): ("changed", "server,tournament")}
    assert found == want
    back = {tuple(r[:3]): r.change for r in comparison.diff_points(newer, older).collect()}
    assert back == {k: {"added": "removed", "removed": "added"}.get(v[0], v[0]) for k, v in want.items()}
    assert comparison.diff_points(older, older).isEmpty() and comparison.diff_points(older, older.limit(0)).count() == 2000


def test_default_runs_add_up(spark, tables_dir):
    found = comparison.run_diff(spark, tables_dir)
    counts = {r.change: r["count"] for r in found.groupBy("change").count().collect()}
    assert counts and found.select(*comparison.KEY).distinct().count() == sum(counts.values())
