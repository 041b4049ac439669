"""Text fingerprints that stay alike when a text is edited.

A quartile bucket digest: all byte triplets of the text are hashed into 512
buckets and counted.  The digest holds a code for the length and, for each
bucket, the quartile of the counts that it falls into (two bits).  Two digests
are compared bucket by bucket, without the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 512
# Mean cost of a bucket for two digests whose quartiles have nothing to do with each other.
CHANCE = 1.625


def digest(text: str) -> str:
    """Length code (2 hex digits), then four buckets in each byte."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    code = int(min(255, round(10 * np.log2(1 + len(data)))))
    mixed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77)
             + data[2:] * np.uint32(0xC2B2AE3D)) if len(data) > 2 else data[:0]
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    counts = np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = (counts[:, None] > cuts).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    return f"{code:02x}" + (quartile << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1).astype(np.uint8).tobytes().hex()


def _parts(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    quartiles = (raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return raw[:, 0].astype(int), quartiles.reshape(len(digests), -1).astype(np.int8)


def alike(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness of digests pair by pair: 1 for equal ones, about 0 for unrelated ones, never outside.

    A bucket costs the difference of its quartiles, and 6 from the lowest to the
    highest.  Lengths cost up to a quarter of the scale.
    """
    (long_a, a), (long_b, b) = _parts(left), _parts(right)
    apart = np.abs(a - b)
    cost = np.where(apart == 3, 6, apart).mean(axis=1) / CHANCE
    return np.clip(1 - cost - np.minimum(np.abs(long_a - long_b) / 80, 0.25), 0, 1)


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Digest of each whole text; null counts as empty.  Equal texts have equal digests."""
    return text.fillna("").map(digest)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """``alike`` for two columns of digests; null where either is null."""
    known = left.notna() & right.notna()
    out = pd.Series(np.nan, index=left.index)
    if known.any():
        out[known] = alike(left[known].tolist(), right[known].tolist())
    return out.astype(object).where(known, None)
