"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each the majority among the hashes of the text's
word shingles.  Documents whose fingerprints differ in few bits are linked.
Equal fingerprints are one item, so a group of copies counts once, whatever its
size.

To find close fingerprints, each is filed under its bits without two of its
eight bytes, in all 28 ways; two fingerprints at most 2 bits apart meet in at
least one.  Such a file holds 65,536 fingerprints at most.  Inside it, a table
holds every fingerprint's Hamming distances to reference fingerprints (pivots).
By the triangle inequality, two fingerprints can't be closer than their
distances to any pivot differ, which discards nearly all pairs.  The survivors
are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.links import components
from courtflow.session import cut_lineage

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 24, dtype=np.uint64)
BLOCK = 1024
HASHES = 1 << 16


def simhash(text: str, width: int) -> int:
    """64-bit fingerprint over all ``width``-word shingles of the text, A-Z lower-cased.

    Fewer words make one shingle.  A text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(width, len(words)) - 1
    spans = list(zip(starts[:len(words) - last].tolist(), ends[last:].tolist()))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(spans), HASHES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[i:i + HASHES]], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document; a null text counts as empty."""
    @F.pandas_udf("long")
    def of_text(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, width) for t in text.fillna("")], np.uint64).view(np.int64))

    return docs.select("doc_id", of_text("text").alias("fingerprint"))


def close_pairs(prints: np.ndarray, most: int) -> np.ndarray:
    """Links (pairs of positions) that join all fingerprints of ``prints`` within ``most`` bits.

    Of several ways to connect the same fingerprints one is kept, so there are
    fewer links than fingerprints.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    group, kept = np.arange(len(prints)), []
    for i in range(0, len(prints), BLOCK):
        rows = slice(i, i + BLOCK)
        # In the order of the first pivot, later partners end where it is too far off.
        end = np.searchsorted(table[:, 0], table[rows, 0].max() + most, "right")
        for j in range(i, end, BLOCK):
            columns = slice(j, min(j + BLOCK, end))
            near = np.ones((len(table[rows]), len(table[columns])), bool)
            for pivot in range(table.shape[1]):
                near &= np.abs(table[rows, None, pivot] - table[None, columns, pivot]) <= most
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            real = (a < b) & (np.bitwise_count(prints[a] ^ prints[b]) <= most)
            a, b = a[real], b[real]
            while len(a := a[open_ := group[a] != group[b]]):
                b = b[open_]
                kept.append((order[a[0]], order[b[0]]))
                group[group == group[b[0]]] = group[a[0]]
    return np.array(kept, np.int64).reshape(-1, 2)


def near_links(prints: DataFrame, most: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``most`` (0 to 2) bits apart."""
    if not 0 <= most <= 2:
        raise ValueError("links reach over 2 bits at most")
    masks = [(2**64 - 1) ^ (255 << 8 * i) ^ (255 << 8 * j) for i, j in combinations(range(8), 2)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    files = F.explode(F.array(*[F.struct(F.lit(k).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                                for k, m in enumerate(signed)]))
    filed = (prints.select("fingerprint").distinct().select("fingerprint", files.alias("file"))
             .groupBy("file.way", "file.bits").agg(F.collect_list("fingerprint").alias("prints"))
             .where(F.size("prints") > 1).select("prints"))

    def verify(batches):
        for batch in batches:
            found = [p[close_pairs(p.view(np.uint64), most)] for p in map(np.ascontiguousarray, batch["prints"])]
            yield pd.DataFrame(np.concatenate([*found, np.empty((0, 2), np.int64)]), columns=["a", "b"])

    return filed.mapInPandas(verify, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, most: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    component_id is the smallest doc_id reachable over links of at most ``most``
    differing bits, the document's own included.  Rows without a doc_id get a
    component too, but never name one.  An empty table gives an empty result.
    """
    prints = cut_lineage(fingerprints(docs, width))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = cut_lineage(components(near_links(prints, most)))
    grouped = firsts.join(linked, F.col("fingerprint") == F.col("item"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    known = grouped.select("fingerprint", "root").join(lowest, "root").drop("root")
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document: 3-word shingles, 2 bits."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
