"""Archive statistics, player codes and match splits, against plain-Python counts and laws."""

from __future__ import annotations

import math

import pytest
from courtflow.plans import reports
from courtflow.sources import tables


def test_player_dictionary_codes_sorted_names_from_zero(spark, tables_dir):
    feed = tables.point_feed(spark, tables_dir).toPandas()
    names = sorted(set(feed.player_1) | set(feed.player_2), key=lambda s: s.encode("utf-8"))
    got = reports.player_dictionary(spark, tables_dir).orderBy("code").collect()
    assert [r["player"] for r in got] == names
    assert [r["code"] for r in got] == list(range(len(names)))


def test_group_split_keeps_matches_whole_and_cuts_exactly(spark, tables_dir):
    got = reports.group_split(spark, tables_dir).toPandas()
    per_match = got.groupby("match_id").split.nunique()
    assert (per_match == 1).all()
    n = per_match.size
    train = got.drop_duplicates("match_id").split.eq("train").sum()
    assert train == math.floor(0.8 * n)
    again = reports.group_split(spark, tables_dir).toPandas()
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, again.values.tolist()))


def test_group_subsample_nests_tuning_inside_training(spark, tables_dir):
    got = reports.group_subsample(spark, tables_dir, train_fraction=0.5, tune_fraction=0.2).toPandas()
    m = len(got)
    in_train = int(got.in_train_sample.sum())
    assert in_train == math.floor(0.5 * m)
    assert int(got.in_tune_sample.sum()) == max(1, math.floor(0.2 * in_train))
    assert not (got.in_tune_sample & ~got.in_train_sample).any()
