"""Conversation repair against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re

from courtflow.llm import repair

LEGAL = re.compile(r"(s?(ua)+)?")
PREFIX = re.compile(r"s?(ua)*u?")


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and turns of the best repair, by trying edits in order of cost and audit."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in out)
        if (at, initials, ) in done:
            continue
        done.add((at, initials))
        if at == len(turns) and LEGAL.fullmatch(initials):
            return cost, audit, list(out)
        if not PREFIX.fullmatch(initials):
            continue
        if len(out) < len(turns) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 5, audit + "I", at, (*out, (role, ""))))
        if at == len(turns):
            continue
        role, text = turns[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, out))
        if not text.strip() or turns[at] in turns[:at]:
            continue
        kept = cost + 5 * (text.strip()[-1] not in ".!?")
        heapq.heappush(queue, (kept, audit + "K", at + 1, (*out, (role, text))))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (kept + 1, audit + "R", at + 1, (*out, (new, text))))
    raise AssertionError("no repair")


def test_repairs_are_the_cheapest_ones(spark):
    # Turns made up for the test.
    draw = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["One.", "Two!", "cut off", " \n", "", "Three? ", None, "é."]
    rows = [(conv, turn, draw.choices(roles, [8, 8, 3, 1, 1, 1])[0], draw.choice(texts) if draw.random() < 0.5 else f"Text {turn}.")
            for conv in range(250) for turn in range(draw.randint(1, 7))]
    rows += [(900, None, "user", "Hello."), (900, 4, "assistant", "Hi."), (900, 9, "user", "Bye."), (None, 1, "user", "Odd.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    extra = spark.createDataFrame([(5,), (1000,)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_conversations(table, extra).collect()}
    assert set(found) == {r[0] for r in rows} | {1000}
    for conv, result in found.items():
        own = sorted((r[1] is not None, r[1] or 0, r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows if r[0] == conv)
        cost, audit, turns = cheapest([r[2:] for r in own])
        assert (result.cost, result.audit) == (cost, audit), own
        assert [(t.role, t.text) for t in result.repaired] == turns
    assert found[900].gaps == 4
    assert found[1000].audit == "" and found[1000].repaired == []


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(5001)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digest = repair.repair_digests(repair.repair_conversations(table)).first()
    assert (digest.cost, digest.audit.count("D"), digest.illegal) == (2, 1, 0)
    assert repair.repair_conversations(table.limit(0)).count() == 0
