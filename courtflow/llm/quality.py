"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one over the bins of each feature, and one
over the bins of each chosen pair of features.  Cyclic boosting fits them: again
and again, each feature in turn gets a shallow tree on what the other tables
leave unexplained, and the tree is added to the feature's table.  Pairs follow
on the rest.  Scoring looks up one number for each table and adds them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIT_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, STEP, SMOOTH = 150, 60, 0.15, 2.0
THRESHOLD = 0.3
FEATURES = ("words", "word_length", "distinct_words", "distinct_pairs", "upper", "digits", "marks", "stops",
            "common_mark", "line_words", "distinct_lines", "short_words", "non_ascii")


def describe(text: str) -> list[float]:
    """Features of a whole text, in the order of ``FEATURES``; all 0 for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    data = text.encode()
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits = count[65:91].sum(), count[97:123].sum(), count[48:58].sum()
    marks = np.concatenate((count[33:48], count[58:65], count[91:97], count[123:127]))
    lines = text.split("\n")
    n = len(words)
    return [np.log1p(n), len(text) / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
            upper / (1 + upper + lower), digits / len(data), marks.sum() / n, count[46] / n, marks.max() / n,
            np.log1p(n / len(lines)), len(set(lines)) / len(lines), sum(len(w) < 4 for w in words) / n,
            count[128:].sum() / len(data)]


def _leaves(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of a tree with up to four leaves over ordered bins."""
    out = np.zeros(len(gradient))

    def grow(low: int, high: int, depth: int) -> None:
        g, h = gradient[low:high].cumsum(), weight[low:high].cumsum()
        if depth and high - low > 1:
            left = g[:-1] ** 2 / (h[:-1] + SMOOTH)
            right = (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + SMOOTH)
            cut = low + 1 + int(np.argmax(left + right))
            grow(low, cut, depth - 1)
            grow(cut, high, depth - 1)
        else:
            out[low:high] = g[-1] / (h[-1] + SMOOTH)

    grow(0, len(gradient), 2)
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts a table once in each direction."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    inner = slice(1, -1)

    def parts(x: np.ndarray) -> list[np.ndarray]:
        a, top, left = x[inner, inner], x[inner, -1:], x[-1:, inner]
        return [a, top - a, left - a, x[-1, -1] - top - left + a]

    gs, hs = parts(g), parts(h)
    gain = sum(a ** 2 / (b + SMOOTH) for a, b in zip(gs, hs))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    out = np.zeros(gradient.shape)
    for k, (rows, columns) in enumerate(((slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)),
                                         (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None)))):
        out[rows, columns] = gs[k][i, j] / (hs[k][i, j] + SMOOTH)
    return float(gain[i, j]), out


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``score`` gives the chance of label 1."""

    base: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray | None = None
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit on rows of features and 0/1 labels.  Without both labels, every score is their share."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(base=float(np.log(share / (1 - share))))
        if len(np.unique(labels)) < 2:
            return model
        model.cuts = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in values.T]
        model.tables = np.zeros((values.shape[1], BINS))
        bins = model.bins(values)
        total = np.full(len(labels), model.base)

        def rest() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return labels - chance, chance * (1 - chance)

        for _ in range(ROUNDS):
            for k, own in enumerate(bins.T):
                gradient, weight = rest()
                tree = STEP * _leaves(np.bincount(own, gradient, BINS), np.bincount(own, weight, BINS))
                model.tables[k] += tree
                total += tree[own]
        shape, coarse = (PAIR_BINS, PAIR_BINS), bins * PAIR_BINS // BINS

        def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
            gradient, weight = rest()
            at = coarse[:, i] * PAIR_BINS + coarse[:, j]
            return _quadrants(*(np.bincount(at, x, PAIR_BINS ** 2).reshape(shape) for x in (gradient, weight)))

        ranked = sorted(combinations(range(values.shape[1]), 2), key=lambda p: -pair_tree(*p)[0])
        model.pairs = {pair: np.zeros(shape) for pair in ranked[:PAIRS]}
        for _ in range(PAIR_ROUNDS):
            for (i, j), table in model.pairs.items():
                tree = STEP * pair_tree(i, j)[1]
                table += tree
                total += tree[coarse[:, i], coarse[:, j]]
        return model

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, "right") for c, v in zip(self.cuts, values.T)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.base)
        if self.tables is not None:
            bins = self.bins(values)
            total += self.tables[np.arange(len(self.cuts)), bins].sum(axis=1)
            coarse = bins * PAIR_BINS // BINS
            for (i, j), table in self.pairs.items():
                total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def held_out(doc_id: str) -> Column:
    """One fifth of the documents, by a checksum of the id, whose labels are never learned."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit on labelled documents that are not held out.

    ``fit_rows`` bounds the sample: the labels with the smallest hashes of
    doc_id.  Rows with a null doc_id or label take no part.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").where(~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))

    def features(batches):
        for batch in batches:
            yield pd.DataFrame({"features": [describe(t) for t in batch["text"].fillna("")], "quality": batch["quality"]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(features, "features array<double>, quality int").toPandas())
    values = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(values.T)  # the same sums in every run
    return AdditiveModel.fit(values[order], rows["quality"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up) to every document.  Null texts count as empty."""
    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        values = np.array([describe(t) for t in text.fillna("")], float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(values))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
