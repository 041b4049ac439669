r"""Shared beginnings of conversations, as a tree with totals for every subtree.

A node of the tree stands for a distinct sequence of first turns.  What a node
saves, if its turns are stored or computed once for all conversations that begin
with them, adds up over its subtree.

Subtree totals come from a centroid decomposition.  A piece of the tree is split at
its centroid, the lowest node that holds at least half of it.  What hangs on the
centroid is added up and counts for every node on the path from there to the top of
the piece.  The parts are then split in the same way.  Each split halves a piece, so
the work stays balanced however deep the tree is.

Subtrees with few turns are dealt to tasks as they are.  The nodes above them form a
far smaller tree, in which each subtree is one more amount at its parent, and the
same step is applied to that tree until all of it fits into tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.session import cut_lineage

ROOT = ""
PIECE = 4096
NOTHING = hashlib.sha256(b"").hexdigest()


def paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, length, depth, node, parent, chars): every node that a conversation passes, the root included."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    kept = turns.where("conv_id is not null").select("conv_id", F.array(
        F.struct("turn", content.alias("content"), F.length(text).alias("chars"))).alias("turns"))
    if conversations is not None:
        kept = kept.unionByName(conversations.where("conv_id is not null").select(
            "conv_id", F.array().cast(kept.schema["turns"].dataType).alias("turns")))

    @F.pandas_udf("array<string>")
    def nodes(contents: pd.Series) -> pd.Series:
        def follow(row) -> Iterator[str]:
            node = ROOT
            for content in row:
                node = hashlib.md5(f"{node}{content}".encode()).hexdigest()
                yield node
        return pd.Series([list(follow(row)) for row in contents], dtype=object)

    whole = kept.groupBy("conv_id").agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))
    root = F.array(F.struct(F.lit(ROOT).alias("node"), F.lit(0).alias("chars")))
    steps = F.concat(root, F.arrays_zip(nodes("turns.content").alias("node"), F.col("turns.chars").alias("chars")))
    named = whole.select("conv_id", F.size("turns").alias("length"), steps.alias("steps"))
    parent = F.when(F.col("depth") > 0, F.get("steps.node", F.col("depth") - 1))
    return named.select("*", F.posexplode("steps").alias("depth", "step")).select(
        "conv_id", "length", "depth", "step.node", parent.alias("parent"), "step.chars")


def subtree_totals(parents: list[int], amounts: list[tuple[int, ...]]) -> list[list[int]]:
    """Totals over each node's subtree; parents stand before their children, and tops have parent -1."""
    totals, size = [[0] * len(a) for a in amounts], [0] * len(parents)
    tops: dict[int, list[int]] = {}
    home = list(range(len(parents)))
    for node, parent in enumerate(parents):
        home[node] = node if parent < 0 else home[parent]
        tops.setdefault(home[node], []).append(node)
    pieces = list(tops.values())
    while pieces:
        piece = pieces.pop()
        for node in piece:
            size[node] = 1
        for node in reversed(piece[1:]):
            size[parents[node]] += size[node]
        centroid = min((node for node in piece if 2 * size[node] >= len(piece)), key=size.__getitem__)
        above, below, part = [], {}, {}
        for node in piece:
            top = node if parents[node] == centroid else part.get(parents[node])
            if top is not None:
                part[node] = top
                below.setdefault(top, []).append(node)
            elif node != centroid:
                above.append(node)
        hanging = [sum(column) for column in zip(amounts[centroid], *(amounts[node] for node in part))]
        node = centroid
        while True:
            totals[node] = [a + b for a, b in zip(totals[node], hanging)]
            if node == piece[0]:
                break
            node = parents[node]
        pieces.extend(below.values())
        if above:
            pieces.append(above)
    return totals


def roll_up(steps: DataFrame, nodes: DataFrame, amounts: list[str], most: int = PIECE) -> DataFrame:
    """(node, *amounts): each amount of ``nodes`` (node, parent, depth) added up over the node's subtree.

    ``steps`` (conv_id, length, depth, node) holds the paths from the root that
    cover the tree.  A node's weight is the number of steps at it and below it.
    Subtrees up to a weight of ``most`` are each solved within one task.  In the
    tree of the nodes above, ``most`` is four times as large, so that even one
    endless conversation takes few rounds.
    """
    def solve(forest: pd.DataFrame) -> pd.DataFrame:
        forest = forest.sort_values("depth", kind="stable")
        place = {node: i for i, node in enumerate(forest["node"])}
        parents = [place.get(parent, -1) for parent in forest["parent"]]
        totals = subtree_totals(parents, list(zip(*(forest[a].tolist() for a in amounts))))
        return pd.DataFrame(totals, columns=amounts).assign(node=forest["node"].array, parent=forest["parent"].array, top=[p < 0 for p in parents])

    added, done = ", ".join(f"{a} long" for a in amounts), []
    while True:
        weight = F.sum(F.col("length") - F.col("depth") + 1)
        known = cut_lineage(nodes.select("node", "parent", *amounts).join(
            steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), weight.alias("weight")), "node"))
        heavy, light = known.where(F.col("weight") > most), known.where(F.col("weight") <= most)
        tops = (steps.join(heavy.select("node", F.lit(True).alias("heavy")), "node", "left").where("heavy is null")
                .groupBy("conv_id").agg(F.min_by("node", "depth").alias("top")))
        tasks = max(1, -(-known.count() // most))
        solved = cut_lineage(light.join(tops, "conv_id").withColumn("task", F.pmod(F.xxhash64("top"), F.lit(tasks)))
                             .select("task", "node", "parent", "depth", *amounts)
                             .groupBy("task").applyInPandas(solve, f"{added}, node string, parent string, top boolean"))
        done.append(solved.select("node", *amounts))
        if heavy.isEmpty():
            return reduce(DataFrame.unionByName, done)
        hanging = solved.where("top").groupBy(F.col("parent").alias("node")).agg(*[F.sum(a).alias(f"_{a}") for a in amounts])
        nodes = heavy.join(hanging, "node", "left").select(
            "node", "parent", *[(F.col(a) + F.coalesce(f"_{a}", F.lit(0))).alias(a) for a in amounts])
        ends = heavy.join(heavy.select(F.col("parent").alias("node")), "node", "left_anti").select("conv_id", F.col("depth").alias("end"))
        steps = cut_lineage(steps.join(ends, "conv_id").where("depth <= end").select("conv_id", F.col("end").alias("length"), "depth", "node"))
        most *= 4


def end_digests(steps: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids of the conversations that end at the node, in order, with commas between.

    The ids stream through the digest, so a node where very many end needs no more memory.
    """
    def digest(batches):
        current, state = None, None
        for batch in batches:
            found = []
            for node, conv_id in zip(batch["node"], batch["conv_id"]):
                if node == current:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    found.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(b"%d" % conv_id)
            yield pd.DataFrame(found, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["node", "ends_sha256"])

    return (steps.where("depth = length").select("node", "conv_id").repartition("node")
            .sortWithinPartitions("node", "conv_id").mapInPandas(digest, "node string, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most: int = PIECE) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns`` (conv_id, turn, role, text).

    A node is named by its depth and the smallest conv_id that passes it, as is its
    parent.  ``n_convs`` conversations begin with it.  ``n_leaves`` counts the nodes
    of its subtree without children.  ``saved_tokens`` adds up over the subtree what
    each node's last text would take again for every conversation but one, in
    characters.  ``ends_sha256`` is a digest of the conversations that end there.

    Turns go by number, those without one first; turns that share a number are put in
    one fixed order.  A null role or text is empty.  Rows without a conv_id belong to
    no conversation.  Conversations named in ``conversations`` (conv_id) without any
    row end at the root.  An empty table gives no row.
    """
    steps = cut_lineage(paths(turns, conversations))
    childless = (F.max("length") == F.col("depth")).cast("long")
    nodes = cut_lineage(steps.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), childless.alias("n_leaves"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")))
    totals = roll_up(steps, nodes, ["n_leaves", "saved_tokens"], most)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.select("node", "parent", "conv_id", "depth", "n_convs").join(parents, "parent", "left")
            .join(totals, "node").join(children, "node", "left").join(end_digests(steps), "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
