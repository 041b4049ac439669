"""The tree of shared beginnings against a recount of every prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from courtflow.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def recount(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        inner = {other[:-1] for other in below if other}
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(node))
        out.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                 sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
                 sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("most", [3, 40, 4096])
def test_tree_matches_a_recount(spark, most):
    # Turns made up for the test: few different ones, so that beginnings are shared; one conversation is long.
    draw = random.Random(9)
    convs = {c: [(draw.choice("ua"), draw.choice(["x", "yé", "", "zzz"])) for _ in range(draw.randint(1, 6))] for c in range(150)}
    convs |= {c: convs[3] for c in range(200, 260)} | {300: [("u", str(i % 7)) for i in range(90)], 301: []}
    rows = [(c, i, role or None, text or None) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 0, "u", "x")], SCHEMA)
    tree = prefixes.prefix_tree(table, spark.createDataFrame([(301,), (5,)], "conv_id long"), most)
    found = [tuple(r) for r in tree.collect()]
    assert len(found) == len(set(found))
    assert set(found) == recount(convs)


def test_empty_table_and_turns_without_number(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, None, "u", "first"), (1, 0, "a", "then"), (2, 0, "u", "first")], SCHEMA)
    found = {(r.conv_id, r.depth): r.n_convs for r in prefixes.prefix_tree(rows).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1}
