"""Correlation tests, row-wise chi-square goodness of fit and least-squares lines.

Each test is one aggregate over the input (map-side partial aggregation),
and its p-value is computed on the resulting single row.  Spearman's ranks
use the distributed running totals, then join back on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlane.functions.ranks import rank_value_counts
from statlane.functions.special import chi2_p, correlation_p
from statlane.operators.profile import present


def complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """(x, y) as doubles, rows with a missing value on either side dropped."""
    return df.select(present(df, x).alias("x"), present(df, y).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )


def _pearson_row(pairs: DataFrame, name: str) -> DataFrame:
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("_cov"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    ok = (F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_cov") / (F.col("_sx") * F.col("_sy")))))
    return agg.select("n", r.alias(name)).select("n", name, correlation_p(F.col(name), F.col("n")).alias("p_value"))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """(n, r, p_value) for the complete pairs of x and y."""
    return _pearson_row(complete_pairs(df, x, y), "r")


def mid_ranks(counts: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with their average 1-based rank (ties averaged).

    ``counts`` says in ``rows`` how many rows each of its entries stands for.
    """
    totals = counts.groupBy(F.lit(0).alias("_g"), F.col(column).alias("value")).agg(F.sum("rows").alias("rows"))
    ranked = rank_value_counts(totals, "_g", "value", "rows")
    return ranked.select(
        "value", (F.col("rows_before") + (F.col("rows") + 1) / 2.0).alias("rank")
    )


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """(n, rho, p_value): Pearson correlation of the mid-ranks of complete pairs.

    Rows are reduced to distinct pairs and their counts first, so the joins
    with the ranks never move the rows of a frequent value.
    """
    counts = complete_pairs(df, x, y).groupBy("x", "y").agg(F.count(F.lit(1)).alias("rows"))
    rx = mid_ranks(counts, "x").withColumnRenamed("value", "x").withColumnRenamed("rank", "rx")
    ry = mid_ranks(counts, "y").withColumnRenamed("value", "y").withColumnRenamed("rank", "ry")
    ranked = counts.join(rx, "x").join(ry, "y")
    # The mean of all mid-ranks is (n + 1) / 2; ranks are centred on it, so the sums stay precise.
    centre = counts.agg(((F.sum("rows") + 1) / 2).alias("mid"))
    dx, dy = F.col("rx") - F.col("mid"), F.col("ry") - F.col("mid")
    # ``centre`` is a single row.
    sums = ranked.join(F.broadcast(centre), how="inner").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n"),
        F.sum(F.col("rows") * dx * dy).alias("_xy"),
        F.sum(F.col("rows") * dx * dx).alias("_xx"),
        F.sum(F.col("rows") * dy * dy).alias("_yy"),
    )
    ok = (F.col("n") >= 3) & (F.col("_xx") > 0) & (F.col("_yy") > 0)
    rho = F.col("_xy") / (F.sqrt("_xx") * F.sqrt("_yy"))
    bounded = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), rho)))
    return sums.select("n", bounded.alias("rho")).select("n", "rho", correlation_p(F.col("rho"), F.col("n")).alias("p_value"))


def chisquare_rows(df: DataFrame, observed: str, expected: str) -> DataFrame:
    """Each row is one cell: statistic = sum((o - e)^2 / e), df = cells - 1.

    Rows with a NULL on either side are dropped; rows with e <= 0 are
    dropped and counted in ``skipped_rows``.  Totals are not rescaled.
    """
    o, e = F.col(observed), F.col(expected)
    base = df.where(o.isNotNull() & e.isNotNull())
    agg = base.agg(
        F.count_if(e > 0).alias("cells"),
        F.count_if(e <= 0).alias("skipped_rows"),
        F.sum(F.when(e > 0, (o - e) * (o - e) / e.cast("double"))).alias("_stat"),
        F.sum(F.when(e > 0, o)).cast("long").alias("observed_total"),
        F.sum(F.when(e > 0, e)).cast("long").alias("expected_total"),
    )
    stat = F.when(F.col("cells") >= 2, F.col("_stat"))
    dof = (F.col("cells") - 1).cast("long")
    return agg.select(
        "cells", "skipped_rows", stat.alias("statistic"), dof.alias("df"),
        F.coalesce(F.col("observed_total"), F.lit(0)).alias("observed_total"),
        F.coalesce(F.col("expected_total"), F.lit(0)).alias("expected_total"),
    ).select(
        "cells", "skipped_rows", "statistic", "df",
        chi2_p(F.col("statistic"), F.col("df")).alias("p_value"),
        "observed_total", "expected_total",
    )


def ols_fit(pairs: DataFrame) -> DataFrame:
    """(n, slope, intercept) of y on x; NULL when x is constant or n < 2."""
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return agg.select("n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def regression_errors(pairs: DataFrame, fit: DataFrame) -> DataFrame:
    """(n, mae, mse, r2) of a fitted line over ``pairs``.

    r2 on a constant target is 1 if every prediction is exact, else 0.
    """
    # ``fit`` is a single row.
    scored = pairs.join(F.broadcast(fit.select("slope", "intercept")), how="inner").withColumn(
        "_err", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    )
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("_err")).alias("mae"),
        F.avg(F.col("_err") * F.col("_err")).alias("mse"),
        F.var_pop("y").alias("_vy"),
        F.max(F.abs("_err")).alias("_maxerr"),
        F.first("slope", ignorenulls=False).alias("_slope"),
    )
    r2 = (
        F.when(F.col("_slope").isNull(), F.lit(None).cast("double"))
        .when(F.col("_vy") == 0, F.when(F.col("_maxerr") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - F.col("mse") / F.col("_vy"))
    )
    fitted = F.col("_slope").isNotNull()
    return agg.select(
        "n", F.when(fitted, F.col("mae")).alias("mae"), F.when(fitted, F.col("mse")).alias("mse"), r2.alias("r2")
    )
