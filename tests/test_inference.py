import numpy as np
import pandas as pd
import pytest

from statlane.functions import special
from statlane.operators import inference


@pytest.fixture(scope="module")
def pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(18, 60, 300).astype(float)
    y = 2.5 * x + rng.normal(0, 20, 300)
    x[7] = np.nan  # a missing value drops its pair
    rows = [(None if np.isnan(a) else float(a), float(b)) for a, b in zip(x, y)]
    rows.append((30.0, None))
    return spark.createDataFrame(rows, "x double, y double"), pd.DataFrame(rows, columns=["x", "y"]).dropna()


def test_pearson_matches_numpy(pairs):
    df, pdf = pairs
    got = inference.pearson(df, "x", "y").first()
    assert got["n"] == len(pdf)
    assert got[1] == pytest.approx(np.corrcoef(pdf.x, pdf.y)[0, 1])
    assert 0.0 <= got["p_value"] < 1e-10


def test_correlation_p_value_known_case():
    # r = 0.5 over 10 pairs: t = 1.633 on 8 degrees of freedom, two-sided p = 0.1411.
    assert special.correlation_p_value(0.5, 10) == pytest.approx(0.14107, abs=1e-4)


def test_chi2_p_value_known_case():
    assert special.chi2_p_value(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert special.chi2_p_value(18.307, 10) == pytest.approx(0.05, abs=1e-4)


def test_spearman_averages_ties(pairs):
    df, pdf = pairs
    got = inference.spearman(df, "x", "y").first()
    rx, ry = pdf.x.rank(method="average"), pdf.y.rank(method="average")
    assert got["n"] == len(pdf)
    assert got["rho"] == pytest.approx(np.corrcoef(rx, ry)[0, 1])


def test_spearman_counts_repeated_pairs(spark):
    rows = [(1, 5), (1, 5), (1, 5), (2, 5), (2, 1), (3, 7), (3, 7), (4, None), (None, 2)]
    got = inference.spearman(spark.createDataFrame(rows, "x int, y int"), "x", "y").first()
    pdf = pd.DataFrame(rows, columns=["x", "y"]).dropna()
    assert got["n"] == 7
    assert got["rho"] == pytest.approx(np.corrcoef(pdf.x.rank(), pdf.y.rank())[0, 1])


def test_spearman_without_spread_is_null(spark):
    for rows in ([], [(1, 2)], [(1, 2), (1, 3), (1, 4)]):
        got = inference.spearman(spark.createDataFrame(rows, "x int, y int"), "x", "y").first()
        assert (got["n"], got["rho"], got["p_value"]) == (len(rows), None, None)


def test_chisquare_rows(spark):
    rows = [(5, 4), (7, 8), (2, 3), (None, 4), (3, 0)]
    df = spark.createDataFrame(rows, "o int, e int")
    got = inference.chisquare_rows(df, "o", "e").first()
    cells = [(5, 4), (7, 8), (2, 3)]
    stat = sum((o - e) ** 2 / e for o, e in cells)
    assert got["statistic"] == pytest.approx(stat)
    assert got["df"] == len(cells) - 1
    assert got["p_value"] == pytest.approx(special.chi2_p_value(stat, 2))


def test_ols_and_errors(pairs):
    df, pdf = pairs
    clean = inference.complete_pairs(df, "x", "y")
    fit = inference.ols_fit(clean)
    row = fit.first()
    slope, intercept = np.polyfit(pdf.x, pdf.y, 1)
    assert row["slope"] == pytest.approx(slope) and row["intercept"] == pytest.approx(intercept)
    err = inference.regression_errors(clean, fit).first()
    resid = pdf.y - (slope * pdf.x + intercept)
    assert err["mae"] == pytest.approx(np.abs(resid).mean())
    assert err["mse"] == pytest.approx((resid ** 2).mean())
    assert err["r2"] == pytest.approx(1 - (resid ** 2).sum() / ((pdf.y - pdf.y.mean()) ** 2).sum())


def test_ols_constant_x_gives_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    row = inference.ols_fit(df).first()
    assert row["slope"] is None
