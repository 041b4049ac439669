"""Vector search, sharding, mixing and chat formatting on small made-up tables."""

from __future__ import annotations

import random

import numpy as np

from courtflow.llm import chat, mixing, shards, vectors


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    draw = np.random.default_rng(5)
    values = draw.normal(size=(300, 8)).round(2)
    values[50:90] = values[50]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    bad = [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = vectors.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == set(range(0, 300, 20))
    hits = 0
    for query in range(0, 300, 20):
        scores = (values * values[query]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:20]
        got = [r for r in found if r.query_id == query]
        assert [r.rank for r in got] == list(range(1, 21))
        assert np.allclose([r.score for r in got], scores[[r.vec_id for r in got]], atol=1e-12)
        hits += len(set(want) & {r.vec_id for r in got})
    assert hits / 300 >= 0.9
    assert vectors.nearest(table.limit(0), table.limit(0)).count() == 0


def test_shards_are_even_and_keep_groups_together(spark):
    draw = random.Random(4)
    rows = [(i, draw.randint(1, 500), draw.choice([1, i, i])) for i in range(2000)]
    table = spark.createDataFrame(rows, "id long, size long, same long")
    found = shards.balanced_shards(table, "size", "same", 4, ["id"]).collect()
    assert len(found) == 2000
    assert len({r.shard for r in found if r.same == 1}) == 1
    for shard in range(4):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    loads = [sum(r["size"] for r in found if r.shard == s and r.same != 1) for s in range(4)]
    rest = sorted(loads)[1:]  # one shard holds the large group
    assert max(rest) - min(rest) <= 500
    assert shards.balanced_shards(table.limit(0), "size", "same", 4, ["id"]).count() == 0


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "b", "b", "b", "c", None]), draw.choice([0, 5, 80, 80, 900])) for i in range(3000)]
    rows += [(5000, "single", 70)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert {r.copies for r in found} <= {0, 1, 2, 3}
    targets = {r.source: r.target for r in found}
    assert abs(sum(targets.values()) - sum(r[2] for r in rows)) < 1e-3
    for source, target in targets.items():
        taken = sum(r.copies * r["size"] for r in found if r.source == source)
        assert abs(taken - target) <= 900
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


def test_chats_read_back_exactly(spark):
    # Turns made up for the test from the template's own control strings.
    draw = random.Random(7)
    parts = ["### ", "#", "##", " ", "\\", "</turn>", "<", "/turn>", "<\\/turn>", "\n", "user:\n", "text", "☃"]
    rows = [(i // 4, i % 4, draw.choice(["user", "assistant", "a b:\n+%", None]), "".join(draw.choices(parts, k=draw.randint(0, 9))))
            for i in range(800)] + [(900, None, None, None)]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert formatted.where("not round_trip").count() == 0
    assert formatted.count() == 201
    digests = chat.chat_digests(formatted).where("conv_id = 3").first()
    assert digests.loss_chars == sum(len(r[3]) for r in rows if r[0] == 3 and r[2] == "assistant")
