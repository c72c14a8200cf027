"""Categorical encoding, feature assembly and standard scaling.

Levels of a categorical column are fitted once into a small table; the
join that applies them broadcasts that table only after checking its
size, and falls back to a shuffle join otherwise.  Scaling statistics are
one aggregate over the training rows and are applied as literal
expressions inside the same codegen stage as the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` only if it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def normalised(col: str) -> Column:
    """Category compared without surrounding blanks or case."""
    return F.lower(F.trim(F.col(col)))


def fit_levels(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct normalised non-NULL values of ``col`` with their 0-based code."""
    levels = df.select(normalised(col).alias("level")).where(F.col("level").isNotNull()).distinct()
    # Levels of a categorical column: a small table, numbered in one task.
    return levels.select("level", (F.row_number().over(Window.orderBy("level")) - 1).cast("int").alias("code"))


def label_encode(df: DataFrame, col: str, levels: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the code of the normalised value, NULL for NULL; an unseen value raises."""
    lv = broadcast_checked(levels.select(F.col("level").alias(f"_{out}_level"), F.col("code").alias(out)))
    joined = df.join(lv, normalised(col) == F.col(f"_{out}_level"), "left")
    unseen = F.col(col).isNotNull() & F.col(out).isNull()
    checked = F.when(unseen, F.raise_error(F.concat(F.lit(f"unseen {col} level: "), F.col(col)))).otherwise(F.col(out))
    return joined.withColumn(out, checked.cast("int")).drop(f"_{out}_level")


def one_hot_long(df: DataFrame, key: str, col: str, levels: DataFrame) -> DataFrame:
    """(key, level, indicator) for every level but the first; NULL value gives NULL indicators."""
    rest = broadcast_checked(levels.where(F.col("code") > 0).select("level"))
    value = normalised(col)
    return df.select(key, value.alias("_v")).join(rest, how="inner").select(
        key, "level", F.when(F.col("_v").isNull(), F.lit(None)).otherwise((F.col("_v") == F.col("level")).cast("double")).alias("indicator")
    )


def indicator_columns(col: str, level_values: list[str]) -> list[Column]:
    """Indicators for ``level_values`` (all but the first level), in level order."""
    value = normalised(col)
    return [(value == F.lit(lv)).cast("double") for lv in level_values]


def missing_any(df: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        if df.schema[c].dataType.simpleString() in ("double", "float"):
            cond = cond | F.col(c).isNull() | F.isnan(c)
        else:
            cond = cond | F.col(c).isNull()
    return cond


def fit_scaler(train: DataFrame, features: str, width: int) -> DataFrame:
    """One row: arrays of training means and population deviations per feature position."""
    aggs = []
    for i in range(width):
        x = F.col(features)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = train.agg(*aggs)
    return stats.select(
        F.array(*[F.col(f"m{i}") for i in range(width)]).alias("mean"),
        F.array(*[F.col(f"s{i}") for i in range(width)]).alias("std"),
    )


def scale_expr(features: str, mean: list[float], std: list[float]) -> Column:
    """(x - mean) / std per position, dividing by 1 where std is 0."""
    return F.array(*[
        (F.col(features)[i] - F.lit(m)) / F.lit(s if s and s > 0 else 1.0)
        for i, (m, s) in enumerate(zip(mean, std))
    ])
