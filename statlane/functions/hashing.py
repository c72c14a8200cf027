"""Seeded, partition-independent pseudo-random numbers from row keys.

A draw is a hash of (seed, key[, stream]) rather than ``rand()``, so the
same seed gives the same value for a row however the data is split across
tasks or re-read after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(1 << 52)


def hash_bits(seed: int | str, *keys: Column, stream: str | None = None) -> Column:
    """52 uniform bits of md5(seed:key[:stream]) as a non-negative long."""
    parts = [F.lit(str(seed))] + [k.cast("string") for k in keys]
    if stream is not None:
        parts.append(F.lit(stream))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def uniform(seed: int | str, *keys: Column, stream: str | None = None) -> Column:
    """A draw strictly inside (0, 1)."""
    return (hash_bits(seed, *keys, stream=stream).cast("double") + 0.5) / _SCALE
