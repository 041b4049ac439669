"""Deterministic hashes used for scoring stand-ins and seeded sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(*parts: Column) -> Column:
    """Integer value of the first 8 hex digits of md5 of the parts joined by ':'."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def fixed_scorer(match_id: Column, point_index: Column) -> Column:
    """A model stand-in: P(server wins) in [0.4005, 0.7995] from a hash of the point key.

    Used wherever a reproducible probability is needed without a fitted model.
    It has ties and never lands on a tenth of the probability range.
    """
    h = md5_prefix_int(match_id, point_index)
    return (F.lit(400.0) + (h % 400).cast("double") + F.lit(0.5)) / F.lit(1000.0)


def seeded_key_hash(key: Column, seed: int) -> Column:
    """A stable 64-bit hash of ``key`` under ``seed``, for seeded group sampling."""
    return F.xxhash64(F.lit(int(seed)), key)
