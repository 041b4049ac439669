r"""Repair conversations at the least cost, with an audit of the edits.

Every turn becomes one sign for its role and its fault, so a conversation becomes a
signature, and equal signatures need equal repairs.  From any turn on, the best
repair depends only on the signs that follow and on the role that is due next.
Signatures with a common ending therefore share the nodes of an automaton that is
built from the end: signatures sorted from their last sign backwards stand next to
those they share an ending with, so each node is met in one run and its costs are
computed once, for all conversations and for every role that may be due.

A repaired conversation has an optional system turn and then pairs of a user and
an assistant turn, or is empty.  Edits: keep a turn (K, free), give it the due role
of user or assistant (R, 1), delete it (D, 2), insert an empty turn of the due role
(I, 5).  Blank and duplicate turns must go.  A truncated turn that stays costs 5.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.session import cut_lineage

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
INSERT, DELETE, RENAME, TRUNCATED = 5, 2, 1, 5
GONE = "-"
# What may come next: the start, a user turn after a system turn, an assistant turn, a further user turn.
START, FIRST, REPLY, MORE = range(4)
AFTER = {START: REPLY, FIRST: REPLY, REPLY: MORE, MORE: REPLY}
ENDINGS = {START, MORE}
NEVER = 1 << 60


def sign(role: str, text: str, seen: set[bytes]) -> tuple[str, str]:
    """The sign of a turn and the name of its first fault ('' for none).

    The sign is the role's initial (x for one that fits nowhere), a capital if
    the text is truncated, or a dash if the turn must go.
    """
    key = hashlib.md5(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
    repeated = key in seen
    seen.add(key)
    last = VISIBLE.search(text[::-1])
    if last is None:
        return GONE, "blank"
    if repeated:
        return GONE, "duplicate"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return (initial, "") if last.group() in ".!?" else (initial.upper(), "truncated")


def describe(turns: list[tuple[int | None, str, str]]) -> tuple:
    """(signature, gaps, blank, duplicate, truncated, illegal) of the turns in order."""
    seen: set[bytes] = set()
    signs, faults = zip(*(sign(role, text, seen) for _, role, text in turns))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [role[:1] for _, role, _ in turns]
    return ("".join(signs), max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))


Node = tuple[list[int], list[str]]


def with_inserts(costs: list[int], edits: list[str]) -> Node:
    """Let up to two inserted turns come before the node's own edit; equal costs go to the earlier letter."""
    for _ in range(2):
        before = costs[:]
        for due, following in AFTER.items():
            if (before[following] + INSERT, "I") < (costs[due], edits[due]):
                costs[due], edits[due] = before[following] + INSERT, "I"
    return costs, edits


LAST: Node = with_inserts([0 if due in ENDINGS else NEVER for due in range(4)], [""] * 4)


def node_before(mark: str, rest: Node) -> Node:
    """The node of an ending with one more sign in front: its cost and first edit for each role that may be due."""
    costs, edits = [], []
    kept, initial = TRUNCATED * mark.isupper(), mark.lower()
    for due in range(4):
        choices = [(rest[0][due] + DELETE, "D")]
        if mark != GONE:
            fits = initial == ("a" if due == REPLY else "u")
            choices.append((rest[0][AFTER[due]] + kept + RENAME * (not fits), "K" if fits else "R"))
            if due == START and initial == "s":
                choices.append((rest[0][FIRST] + kept, "K"))
        cost, edit = min(choices)
        costs.append(cost)
        edits.append(edit)
    return with_inserts(costs, edits)


def read_audit(signature: str, nodes: list[Node]) -> str:
    """The edits in order, followed from the first sign on; ``nodes`` go from the empty ending to the whole signature."""
    at, due, edits = len(signature), START, []
    while edit := nodes[at][1][due]:
        edits.append(edit)
        system = edit == "K" and due == START and signature[-at].lower() == "s"
        due = due if edit == "D" else FIRST if system else AFTER[due]
        at -= edit != "I"
    return "".join(edits)


def solve(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit) for each distinct signature."""
    def walk(batches):
        signs, nodes = "", [LAST]
        for batch in batches:
            found = []
            for signature in batch["signature"]:
                backwards = signature[::-1]
                shared = next((i for i, (a, b) in enumerate(zip(signs, backwards)) if a != b), min(len(signs), len(backwards)))
                del nodes[shared + 1:]
                for mark in backwards[shared:]:
                    nodes.append(node_before(mark, nodes[-1]))
                signs = backwards
                found.append((signature, nodes[-1][0][START], read_audit(signature, nodes)))
            yield pd.DataFrame(found, columns=["signature", "cost", "audit"])

    ends = F.reverse("signature")
    return (signatures.select("signature").distinct().repartitionByRange(ends).sortWithinPartitions(ends)
            .mapInPandas(walk, "signature string, cost long, audit string"))


def rewrite(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    left, out, due = iter(turns), [], START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if due == REPLY else "user"
        out.append((role, text))
        due = FIRST if due == START and role[:1] == "s" else AFTER[due]
    return out


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conv_id of ``rows`` (conv_id, turn, role, text), with its faults, cost, audit and turns.

    Turns go by number, those without one first, then by role and text.  A null role
    or text counts as one space.  ``gaps`` counts turn numbers that are missing
    between the first and the last.  A turn has one fault at most: ``blank`` without
    a visible character, ``duplicate`` if an earlier turn has its role and text,
    ``truncated`` if it does not end in a full stop, an exclamation or a question
    mark.  ``illegal`` counts neighbours whose roles may not follow each other.
    ``repaired`` holds the (role, text) turns after the edits of ``audit``.

    Conversations named in ``conversations`` (conv_id) without any row are empty and
    need no repair.  A conversation is held by one task, as its repair is one text.
    """
    space = F.lit(" ")
    turn = F.struct("turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    present = rows.select("conv_id", F.array(turn).alias("turns"))
    if conversations is not None:
        present = present.unionByName(conversations.select("conv_id", F.array().cast(present.schema["turns"].dataType).alias("turns")))

    @F.pandas_udf("signature string, gaps long, blank long, duplicate long, truncated long, illegal long")
    def described(turns: pd.Series) -> pd.DataFrame:
        found = [describe([(t["turn"], t["role"], t["text"]) for t in row]) if len(row) else ("", 0, 0, 0, 0, 0) for row in turns]
        return pd.DataFrame(found, columns=["signature", "gaps", "blank", "duplicate", "truncated", "illegal"])

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def repaired(turns: pd.Series, audit: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": t} for r, t in rewrite([(t["role"], t["text"]) for t in row], edits)]
                          for row, edits in zip(turns, audit)], dtype=object)

    whole = present.groupBy("conv_id").agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))
    known = cut_lineage(whole.withColumn("found", described("turns")).select("conv_id", "turns", "found.*"))
    return known.join(solve(known), "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", repaired("turns", "audit").alias("repaired"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The result without its texts: ``repaired_sha256`` is the digest of role:text, one line for each turn."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
