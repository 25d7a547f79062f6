"""Portable seeded hashes for splits and folds.

A row's side of a split, or its place in a fold shuffle, comes from the md5
digest of a seeded text key, so it is the same on any engine, partitioning and
row order: the first 8 hex digits read as an unsigned 32-bit number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_prefix32(text: Column) -> Column:
    """First 8 hex digits of md5(text) as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash(seed: int | str, *keys: Column) -> Column:
    """md5 prefix of ``seed:key[:key...]`` scaled into [0, 1)."""
    parts = [F.lit(str(seed))] + [k.cast("string") for k in keys]
    return md5_prefix32(F.concat_ws(":", *parts)) / F.lit(TWO_POW_32)
