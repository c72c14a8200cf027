"""Table profile: per-column counts, moments, extremes and exact quartiles.

NaN is treated as missing before aggregating because Spark's aggregates
would otherwise propagate it.  Single statistics take one aggregate over the
table.  The full report reads the table once too: it stores how often each
value occurs in each column, and takes moments, extremes and quartiles from
that summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlane.functions.ranks import quantiles_of_counts
from statlane.session import checkpointed

FLOATING = ("double", "float")


def present(df: DataFrame, name: str):
    """The column as double, with NaN turned into NULL."""
    col = F.col(f"`{name}`")
    if df.schema[name].dataType.simpleString() in FLOATING:
        return F.when(~F.isnan(col), col.cast("double"))
    return col.cast("double")


def value_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stored (position, column, value, rows): how often each value occurs in each column, missing ones as NULL."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"), present(df, c).alias("value")) for i, c in enumerate(columns)
    ])).alias("_c")).select("_c.*")
    return checkpointed(stacked.groupBy("position", "column", "value").agg(F.count("*").alias("rows")))


def _skew_expr(n, skewness, std):
    nd = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(std == 0, F.lit(0.0))
        .otherwise(skewness * F.sqrt(nd * (nd - 1)) / (nd - 2))
    )


def moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One pass over ``df``: rows, count, mean, std, skew, sem, min and max per column.

    The columns are unpivoted to (position, column, value) rows and grouped
    by column, so the aggregate stays seven functions wide however many
    columns there are (a single wide aggregate compiles slowly) and is
    partially aggregated before its shuffle of one row per column per task.
    Returns one row per column in ``columns`` order.
    """
    spark = df.sparkSession
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"), present(df, c).alias("v"))
        for i, c in enumerate(columns)
    ])).alias("_c")).select("_c.*")
    agg = stacked.groupBy("position").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("v").alias("_n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("_std"),
        F.stddev_pop("v").alias("_pstd"),
        F.skewness("v").alias("_skew"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    # One row per requested column, so an empty table still reports each column.
    names = spark.range(len(columns)).select(
        F.col("id").cast("int").alias("position"),
        F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("id").cast("int") + 1).alias("column"),
    )
    n = F.coalesce(F.col("_n"), F.lit(0))
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    std = F.when(n >= 2, F.col("_std"))
    return (
        names.join(agg, "position", "left")
        .select(
            "position", "column", rows.alias("rows"), (rows - n).alias("missing"), n.alias("count"),
            "mean", std.alias("std"), (std / F.sqrt(n.cast("double"))).alias("sem"),
            _skew_expr(n, F.col("_skew"), F.col("_pstd")).alias("skew"), "min", "max",
        )
        .orderBy("position")
    )


def summary_moments(summary: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of :func:`moments` from a :func:`value_summary`; deviations are taken from the exact mean."""
    known = F.when(F.col("value").isNotNull(), F.col("rows"))
    totals = summary.groupBy("position").agg(
        F.sum("rows").alias("_rows"), F.sum(known).alias("_n"), (F.sum(F.col("rows") * F.col("value")) / F.sum(known)).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    off = F.col("value") - F.col("mean")
    # One row for each column.
    powers = summary.join(F.broadcast(totals.select("position", "mean")), "position").groupBy("position").agg(
        F.sum(F.col("rows") * off * off).alias("_two"), F.sum(F.col("rows") * off * off * off).alias("_three")
    )
    names = summary.sparkSession.createDataFrame(list(enumerate(columns)), "position int, column string")
    found = names.join(totals, "position", "left").join(powers, "position", "left")
    n, rows = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("_n", "_rows"))
    spread = F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(F.col("_two") / n))
    std = F.when(n >= 2, spread * F.sqrt(n / (n - 1)))
    return found.select(
        "position", "column", rows.alias("rows"), (rows - n).alias("missing"), n.alias("count"), "mean", std.alias("std"),
        (std / F.sqrt(n.cast("double"))).alias("sem"),
        _skew_expr(n, F.when(spread > 0, F.col("_three") / n / F.pow(spread, 3)), spread).alias("skew"), "min", "max",
    )


def summary_quartiles(summary: DataFrame) -> DataFrame:
    """Exact q25, q50 and q75 per column, as (column, q25, q50, q75)."""
    q = quantiles_of_counts(summary.where(F.col("value").isNotNull()), "column", "value", [0.25, 0.5, 0.75])
    return q.groupBy("column").agg(*(F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(f"q{p * 100:.0f}") for p in (0.25, 0.5, 0.75)))


def profile_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Moments, quartiles and extremes per numeric column, from one read of the table."""
    summary = value_summary(df, columns)
    # At most one row per column on each side.
    return summary_moments(summary, columns).join(F.broadcast(summary_quartiles(summary)), "column", "left").orderBy("position").select(
        "column", "rows", "missing", "count", "mean", "std", "sem", "skew",
        "min", "q25", "q50", "q75", "max",
    )


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    return profile_report(df, columns).select(
        "column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def column_means(df: DataFrame, columns: list[str]) -> DataFrame:
    return moments(df, columns).select("column", "mean")


def column_skew(df: DataFrame, columns: list[str]) -> DataFrame:
    return moments(df, columns).select("column", "skew")


def column_sem(df: DataFrame, columns: list[str]) -> DataFrame:
    return moments(df, columns).select("column", "sem")


def column_min_max(df: DataFrame, columns: list[str], text_columns: list[str]) -> DataFrame:
    """Extremes of every listed column; text by code-point order, numbers as doubles."""
    aggs = []
    for i, c in enumerate(columns):
        if c in text_columns:
            v = F.col(f"`{c}`")
        else:
            v = present(df, c)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        is_text = c in text_columns
        rows.append(F.struct(
            F.lit(c).alias("column"),
            (F.lit(None).cast("double") if is_text else F.col(f"lo{i}")).alias("min_number"),
            (F.lit(None).cast("double") if is_text else F.col(f"hi{i}")).alias("max_number"),
            (F.col(f"lo{i}") if is_text else F.lit(None).cast("string")).alias("min_text"),
            (F.col(f"hi{i}") if is_text else F.lit(None).cast("string")).alias("max_text"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("_m")).select("_m.*")


def table_info(df: DataFrame) -> DataFrame:
    """Position, name, type and non-missing count of every column, in one pass."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        col = F.col(f"`{f.name}`")
        if f.dataType.simpleString() in FLOATING:
            col = F.when(~F.isnan(col), col)
        aggs.append(F.count(col).alias(f"c{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_missing"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_i")).select("_i.*")


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).alias("columns")
    )


def value_counts(df: DataFrame, column: str, out_name: str | None = None) -> DataFrame:
    """Distinct non-NULL values with their row counts, ascending by value."""
    name = out_name or column
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(name))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(name)
    )


def approx_quartiles(df: DataFrame, column: str, rel_error: float = 0.001) -> DataFrame:
    """Approximate quartiles with rank error below ``rel_error`` of the row count.

    Uses Spark's Greenwald-Khanna summary (``percentile_approx`` with
    accuracy ``1/rel_error``); the summary is merged from partial summaries,
    so its memory does not grow with the table.
    """
    v = present(df, column)
    accuracy = int(round(1.0 / rel_error))
    probs = [0.25, 0.5, 0.75]
    agg = df.agg(F.percentile_approx(v, probs, accuracy).alias("_q"))
    rows = [F.struct(F.lit(p).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(probs)]
    return agg.select(F.explode(F.array(*rows)).alias("_z")).select("_z.p", "_z.value")
