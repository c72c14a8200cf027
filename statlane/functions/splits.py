"""Seeded train/test splits and stratified folds that do not depend on partitioning.

Each row gets a hash draw from its key; rows are then ordered by
(draw, key), and the first ``ceil(share * m)`` rows in that order are the
test rows, so the test size is exact.  The order is a distributed global
rank (:func:`statlane.functions.ranks.running_totals`), never a single-task
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlane.functions.hashing import hash_bits
from statlane.functions.ranks import running_totals


def hash_order(df: DataFrame, key: str, seed: int | str, stream: str = "split") -> DataFrame:
    """Add ``order_pos``: each row's 0-based position in (hash draw, key) order."""
    keyed = df.withColumn(
        "_okey", F.struct(hash_bits(seed, F.col(key), stream=stream).alias("h"), F.col(key).alias("k"))
    ).withColumn("_og", F.lit(0)).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, "_og", "_okey", ["_one"])
    return ranked.withColumnRenamed("_one_before", "order_pos").drop("_okey", "_og", "_one")


def train_test_split(
    df: DataFrame, key: str, seed: int | str = 1, test_share: float = 0.3,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'); exactly ceil(test_share * rows) rows are test."""
    total = df.agg(F.count(F.lit(1)).alias("_m"))
    ordered = hash_order(df, key, seed)
    # One-row table of the row count.
    return (
        ordered.join(F.broadcast(total), how="inner")
        .withColumn(
            "split",
            F.when(F.col("order_pos") < F.ceil(F.col("_m") * F.lit(test_share)), F.lit("test")).otherwise(F.lit("train")),
        )
        .drop("_m", "order_pos")
    )


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int | str = 1) -> DataFrame:
    """Add ``fold`` (0..k-1): unshuffled stratified folds over the rows' hash order.

    Classes are laid end to end in ascending label order.  A class holding
    positions o..o+n-1 gives fold i the number of those positions p with
    p mod k = i, and its rows, in hash order, fill folds 0..k-1 in
    contiguous runs.  Each class's rank comes from the distributed running
    totals; the per-class quota table has one row per class.
    """
    keyed = df.withColumn(
        "_okey", F.struct(hash_bits(seed, F.col(key), stream="folds").alias("h"), F.col(key).alias("k"))
    ).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, label, "_okey", ["_one"]).withColumnRenamed("_one_before", "_rank")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    # Classes in ascending order, each with the number of rows of earlier classes.
    earlier = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_o", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))

    def in_fold(i):
        # positions p in [o, o+n) with p mod k == i
        hi = F.floor((F.col("_o") + F.col("_n") - 1 - i) / k)
        lo = F.floor((F.col("_o") - 1 - i) / k)
        return (hi - lo).cast("long")

    quotas = sizes.select(label, *[in_fold(i).alias(f"_q{i}") for i in range(k)])
    bounds = [F.col("_q0")]
    for i in range(1, k):
        bounds.append(bounds[-1] + F.col(f"_q{i}"))
    fold = F.lit(k - 1)
    for i in reversed(range(k - 1)):
        fold = F.when(F.col("_rank") < bounds[i], F.lit(i)).otherwise(fold)
    return (
        ranked.join(F.broadcast(quotas), label)
        .withColumn("fold", fold.cast("int"))
        .drop("_okey", "_one", "_rank", *[f"_q{i}" for i in range(k)])
    )
