"""Global ranks and running totals over sorted values, without one task per group.

``running_totals`` takes a table with one row per (group, distinct value)
and some count columns, and adds for each count column ``<name>_before``:
the total over rows of the same group with a smaller value.  It can also
carry the previous row's columns (the next smaller value of the group).
Mid-ranks, exact quantiles, ROC and PR curves and running frequencies all
follow from it.

How it scales: the rows are range-partitioned on (group, value) - Spark
samples the boundaries, so a group holding a third of all rows still
spreads over many tasks - and materialised in the checkpoint folder so the
partition numbers stay fixed.  A small table of per-(partition, group)
totals gives each partition its offsets; the running sum inside each
partition and the offsets are then added.  The small tables hold at most
partitions x groups rows, which is what is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlane.session import checkpointed


def running_totals(
    counts: DataFrame,
    group: str,
    value: str,
    sums: list[str],
    previous: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<s>_before`` for every ``s`` in ``sums`` and ``prev_<c>`` for ``previous``."""
    previous = previous or []
    spark = counts.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = checkpointed(
        counts.repartitionByRange(n_parts, group, value).withColumn("_pid", F.spark_partition_id())
    )
    part_aggs = [F.sum(s).alias(f"_p_{s}") for s in sums]
    if previous:
        last = F.max_by(F.struct(*[F.col(c) for c in previous]), F.col(value))
        part_aggs.append(last.alias("_p_last"))
    totals = ordered.groupBy("_pid", group).agg(*part_aggs)
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum(f"_p_{s}").over(before), F.lit(0)).alias(f"_o_{s}") for s in sums]
    if previous:
        offset_cols.append(F.lag("_p_last").over(Window.partitionBy(group).orderBy("_pid")).alias("_o_last"))
    offsets = totals.select("_pid", group, *offset_cols)

    local = Window.partitionBy("_pid", group).orderBy(value)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ordered.join(F.broadcast(offsets), ["_pid", group])
    for s in sums:
        out = out.withColumn(f"{s}_before", F.col(f"_o_{s}") + F.sum(s).over(upto) - F.col(s))
    for c in previous:
        out = out.withColumn(
            f"prev_{c}", F.coalesce(F.lag(c).over(local), F.col(f"_o_last.{c}"))
        )
    drop = ["_pid"] + [f"_o_{s}" for s in sums] + (["_o_last"] if previous else [])
    return out.drop(*drop)


def rank_value_counts(
    counts: DataFrame, group: str, value: str, count: str = "rows", partitions: int | None = None,
) -> DataFrame:
    """Add ``rows_before`` (rows of the group with a smaller value)."""
    return running_totals(counts, group, value, [count], partitions=partitions).withColumnRenamed(
        f"{count}_before", "rows_before"
    )


def exact_quantiles(
    values: DataFrame, group: str, value: str, probs: list[float], partitions: int | None = None,
) -> DataFrame:
    """Linear-interpolation quantiles at position p*(n-1) of each group's sorted values.

    ``values`` is long form (group, value) with missing values removed.
    Returns (group, p, quantile).
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("rows"))
    return quantiles_of_counts(counts, group, value, probs, partitions)


def quantiles_of_counts(
    counts: DataFrame, group: str, value: str, probs: list[float], partitions: int | None = None,
) -> DataFrame:
    """:func:`exact_quantiles` from ``rows`` counted for each distinct (group, value)."""
    ranked = rank_value_counts(counts, group, value, "rows", partitions)
    sizes = counts.groupBy(group).agg(F.sum("rows").alias("_n"))
    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    # One row per (group, p, side): bounded by groups x probabilities x 2.
    targets = (
        sizes.select(group, "_n", prob_rows)
        .withColumn("_pos", F.col("p") * (F.col("_n") - 1))
        .select(
            F.col(group).alias("_tgroup"), "p", (F.col("_pos") - F.floor("_pos")).alias("_frac"),
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("side"), F.floor("_pos").cast("long").alias("rank")),
                    F.struct(F.lit(1).alias("side"), F.ceil("_pos").cast("long").alias("rank")),
                )
            ).alias("_t"),
        )
        .select("_tgroup", "p", "_frac", "_t.side", "_t.rank")
    )
    hits = ranked.join(
        F.broadcast(targets),
        (F.col(group) == F.col("_tgroup"))
        & (F.col("rank") >= F.col("rows_before"))
        & (F.col("rank") < F.col("rows_before") + F.col("rows")),
    ).select(F.col("_tgroup").alias(group), "p", "_frac", "side", F.col(value).alias("_v"))
    lo = F.max(F.when(F.col("side") == 0, F.col("_v")))
    hi = F.max(F.when(F.col("side") == 1, F.col("_v")))
    return hits.groupBy(group, "p").agg((lo + F.max("_frac") * (hi - lo)).alias("quantile"))
