"""P-values from regularized incomplete beta and gamma functions.

PySpark has no incomplete beta or gamma, so these are evaluated in Python
on the single aggregated row of a test (via a pandas UDF), never per input
row.  Both use continued fractions (Lentz's method) whose iteration
budget grows with the parameters, because degrees of freedom grow with the
row count.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 1e-15


def _budget(*params: float) -> int:
    return int(200 + 20 * math.sqrt(max(1.0, *params)))


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _budget(a, b) + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(_budget(a, x) * 10):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _budget(a, x) + 1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(log_front) * h


def _floor_tiny(p: float) -> float:
    return 0.0 if p < 1e-300 else p


def correlation_p_value(r: float | None, n: float | None) -> float | None:
    """Two-sided p-value of a correlation r over n pairs: I(1 - r^2; (n-2)/2, 1/2)."""
    if r is None or n is None or math.isnan(r) or n < 3:
        return None
    x = max(0.0, min(1.0, 1.0 - r * r))
    return _floor_tiny(betainc((n - 2) / 2.0, 0.5, x))


def chi2_p_value(stat: float | None, df: float | None) -> float | None:
    """Upper tail Q(df/2, stat/2) of the chi-square distribution."""
    if stat is None or df is None or math.isnan(stat) or df < 1:
        return None
    return _floor_tiny(gammaincc(df / 2.0, stat / 2.0))


@F.pandas_udf(DoubleType())
def _corr_p(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(
        [correlation_p_value(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
         for a, b in zip(r, n)],
        dtype="float64",
    )


@F.pandas_udf(DoubleType())
def _chi2_p(stat: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [chi2_p_value(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
         for a, b in zip(stat, df)],
        dtype="float64",
    )


def correlation_p(r: Column, n: Column) -> Column:
    return _corr_p(r, n.cast("double"))


def chi2_p(stat: Column, df: Column) -> Column:
    return _chi2_p(stat, df.cast("double"))
