"""Nearest vectors by inner product through low-dimensional stable projections.

Every vector gets one more component that makes all norms equal; the largest
inner product is then the smallest distance.  Random normal projections onto a
few dimensions keep distances in a known way: projected over true squared
distance follows a chi-square law.  A kd-tree holds the projected vectors.  A
search takes projected neighbours from near to far and verifies each by its
exact inner product.  It stops when the next one lies so far out that, by a
chi-square test, a vector nearer than the worst one kept would have shown up
earlier with probability ``confidence``.

The top of the tree cuts the vectors into blocks.  A query visits the blocks
that its test can't rule out, and each block keeps its own best, so the work of
one task is bounded.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.session import cut_lineage

DIMENSIONS = 10
SAMPLE = 8192
BLOCK_ROWS = 8192
LEAF_ROWS = 128
MOST_CELLS = 256


def chi_square(probability: float, freedom: int) -> float:
    """Quantile of the chi-square law (Wilson-Hilferty approximation)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part + NormalDist().inv_cdf(probability) * part ** 0.5) ** 3


def matrix(vectors, dim: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), dim))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def split_cells(points: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """kd-tree leaves: halve at the median of the widest dimension; equal points stay together."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        own = points[rows]
        wide = np.argmax(np.ptp(own, axis=0)) if len(rows) > leaf_rows else 0
        right = own[:, wide] > np.median(own[:, wide]) if len(rows) > leaf_rows else np.zeros(len(rows), bool)
        if right.any():
            todo += [rows[right], rows[~right]]
        else:
            leaves.append(rows)
    return leaves


def box_distance(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance of a point to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


@dataclass
class Projection:
    """Shared by all tasks: projection, norm, sample and the tree's top; its size is bounded."""

    dim: int
    norm2: float
    keep: int
    limit: float
    sample: np.ndarray
    cells: int

    def __post_init__(self) -> None:
        self.axes = np.random.default_rng(7).normal(size=(self.dim + 1, DIMENSIONS))
        points, todo, self.cuts, self.boxes = self.project(self.sample), [], {}, {}
        todo.append((1, np.arange(len(points)), np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf)))
        while todo:
            node, rows, low, high = todo.pop()
            if node >= self.cells or not len(rows):
                self.boxes[node] = (low, high)
                continue
            wide = int(np.argmax(np.ptp(points[rows], axis=0)))
            cut = float(np.median(points[rows, wide]))
            self.cuts[node] = (wide, cut)
            right, inner_low, inner_high = points[rows, wide] > cut, low.copy(), high.copy()
            inner_high[wide] = inner_low[wide] = cut
            todo += [(2 * node, rows[~right], low, inner_high), (2 * node + 1, rows[right], inner_low, high)]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm2 - (vectors ** 2).sum(axis=1), 0))
        return vectors @ self.axes[:-1] + rest[:, None] * self.axes[-1]

    def cell(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for parent in sorted(self.cuts):
            here = node == parent
            wide, cut = self.cuts[parent]
            node[here] = 2 * parent + (points[here, wide] > cut)
        return node

    def distance2(self, query: np.ndarray, score: float) -> float:
        """Squared distance, all norms made equal, for an inner product with the query."""
        return max(0.0, float(query @ query) + self.norm2 - 2 * score)


def best(ids: np.ndarray, vectors: np.ndarray, scores: np.ndarray, query: np.ndarray, keep: int):
    """The ``keep`` largest exact inner products, ties to smaller ids."""
    if len(scores) > keep:
        worst = np.partition(scores, -keep)[-keep]
        near = np.flatnonzero(scores >= worst - 1e-9 * (1 + abs(worst)))
    else:
        near = np.arange(len(scores))
    exact = (vectors[near] * query).sum(axis=1)  # the same order of additions for every vector
    first = np.lexsort((ids[near], -exact))[:keep]
    return ids[near][first], exact[first]


class Block:
    """One block of vectors with the lower part of the kd-tree over it."""

    def __init__(self, shared: Projection, ids: np.ndarray, vectors: np.ndarray) -> None:
        points = shared.project(vectors)
        leaves = split_cells(points, LEAF_ROWS)
        order = np.concatenate(leaves)
        self.shared, self.ids, self.vectors = shared, ids[order], vectors[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        self.starts = self.ends - [len(x) for x in leaves]
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])

    def search(self, query: np.ndarray, point: np.ndarray, reach: float):
        """Best of this block; ``reach`` is a squared distance that holds enough vectors already."""
        away = box_distance(self.low, self.high, point)
        scores, done = np.full(len(self.ids), -np.inf), 0
        order = np.argsort(away)
        while done < len(order) and away[order[done]] <= self.shared.limit * reach * (1 + 1e-9) + 1e-12:
            step = order[done:done + max(4, done // 2)]
            for leaf in step:
                rows = slice(self.starts[leaf], self.ends[leaf])
                scores[rows] = self.vectors[rows] @ query
            done += len(step)
            if len(scores) >= self.shared.keep:
                worst = np.partition(scores, -self.shared.keep)[-self.shared.keep]
                reach = min(reach, self.shared.distance2(query, worst)) if np.isfinite(worst) else reach
        seen = np.flatnonzero(np.isfinite(scores))
        return best(self.ids[seen], self.vectors[seen], scores[seen], query, self.shared.keep)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is neither zero nor holds null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id is not null and embedding is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, confidence: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` vectors with the largest inner product found.

    Both tables have vec_id and embedding.  A query never finds its own vec_id.
    Ties go to the smaller vec_id.  Unusable vectors (see ``usable``) take no
    part.  Rows that repeat both id and vector count once.  Equal vectors are
    searched once: of each, only the ``count`` + 1 smallest ids can be in any
    answer.
    """
    keep = count + 1
    same = Window.partitionBy("embedding").orderBy("vec_id")
    data = cut_lineage(usable(vectors).distinct().withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= keep).drop("_n"))
    asked = cut_lineage(usable(queries).distinct().withColumn("query", F.min("vec_id").over(Window.partitionBy("embedding"))))
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    rows, dim, norm2 = data.agg(F.count("*"), F.max(F.size("embedding")), F.max(norm)).first()
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    dim = max(dim or 1, asked.agg(F.max(F.size("embedding"))).first()[0] or 1)
    cells = min(MOST_CELLS, 1 << max(0, rows // BLOCK_ROWS).bit_length())
    salts = -(-rows // (cells * BLOCK_ROWS)) or 1
    limit = chi_square(confidence, DIMENSIONS)
    shared = Projection(dim, norm2 or 0.0, keep, limit, matrix(sample, dim), cells)
    fields = "block long, asks boolean, id long, embedding array<double>, reach double"

    def file_vectors(batches):
        for batch in batches:
            cell = shared.cell(shared.project(matrix(batch["embedding"], dim)))
            yield pd.DataFrame({"block": cell * salts + batch["vec_id"] % salts, "asks": False, "id": batch["vec_id"],
                                "embedding": batch["embedding"], "reach": 0.0})

    def send_queries(batches):
        nodes = np.array(list(shared.boxes))
        low, high = (np.array([box[i] for box in shared.boxes.values()]) for i in (0, 1))
        for batch in batches:
            values = matrix(batch["embedding"], dim)
            # A query's vector has no added component: its norm stays as it is.
            points = values @ shared.axes[:-1]
            for part in range(0, len(batch), 1024):
                out = []
                scores = values[part:part + 1024] @ shared.sample.T
                for i, row in enumerate(scores, part):
                    reach = shared.distance2(values[i], np.partition(row, -keep)[-keep]) if len(row) >= keep else np.inf
                    for node in nodes[box_distance(low, high, points[i]) <= limit * reach * (1 + 1e-9) + 1e-12]:
                        out += [(node * salts + s, True, batch["query"].iat[i], batch["embedding"].iat[i], reach) for s in range(salts)]
                yield pd.DataFrame(out, columns=["block", "asks", "id", "embedding", "reach"])

    def search(batches):
        at, ids, parts, block = None, [], [], None
        for batch in batches:
            found = []
            for (key, asks), rows_ in batch.groupby(["block", "asks"], sort=True):
                if key != at:
                    at, ids, parts, block = key, [], [], None
                values = matrix(rows_["embedding"], dim)
                if not asks:
                    ids.append(rows_["id"].to_numpy())
                    parts.append(values)
                    continue
                if block is None and ids:
                    block = Block(shared, np.concatenate(ids), np.concatenate(parts))
                if block is not None:
                    for query, value, point, reach in zip(rows_["id"], values, values @ shared.axes[:-1], rows_["reach"]):
                        near, scores = block.search(value, point, reach)
                        found.append(pd.DataFrame({"query": query, "near": near, "score": scores}))
            if found:
                yield pd.concat(found)

    both = data.mapInPandas(file_vectors, fields).union(
        asked.where("vec_id = query").select("query", "embedding").mapInPandas(send_queries, fields))
    found = both.repartition("block").sortWithinPartitions("block", "asks").mapInPandas(search, "query long, near long, score double")
    order = [F.col("score").desc(), F.col("near")]
    top = found.withColumn("_n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("_n") <= keep)
    answers = asked.select(F.col("vec_id").alias("query_id"), "query").join(top, "query").where("near <> query_id")
    return (answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= count).select("query_id", "rank", F.col("near").alias("vec_id"), "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
