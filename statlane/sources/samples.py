"""Seeded random samples as distributed tables.

Draws are hashes of (seed, row_id, stream) turned into uniforms, then
transformed: exponential by inversion, normal by Box-Muller, uniform by
scaling.  The same seed gives the same value for a row however the range
is split into tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.functions.hashing import uniform


def draw(spark: SparkSession, distribution: str, n: int, loc: float = 0.0, scale: float = 1.0,
         seed: int = 0, partitions: int | None = None) -> DataFrame:
    """(row_id, value) for row_id 0..n-1 drawn from ``distribution``."""
    parts = partitions or max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // 100_000 + 1))
    ids = spark.range(0, n, numPartitions=parts).withColumnRenamed("id", "row_id")
    rid = F.col("row_id")
    u1 = uniform(seed, rid, stream=f"{distribution}:1")
    if distribution == "exponential":
        value = F.lit(loc) - F.lit(scale) * F.log(u1)
    elif distribution == "normal":
        u2 = uniform(seed, rid, stream=f"{distribution}:2")
        value = F.lit(loc) + F.lit(scale) * F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)
    elif distribution == "uniform":
        value = F.lit(loc) + F.lit(scale) * u1
    else:
        raise ValueError(f"unknown distribution {distribution!r}")
    return ids.select(rid.cast("long").alias("row_id"), value.cast("double").alias("value"))
