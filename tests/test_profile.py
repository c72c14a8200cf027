import math

import numpy as np
import pandas as pd
import pytest

from statlane.operators import profile

ROWS = [
    (1, 10.0, "b"), (2, None, "a"), (None, 3.5, None), (4, float("nan"), "c"),
    (4, 7.25, "a"), (9, -2.0, "z"), (1, 10.0, "b"),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "a int, b double, t string")


def test_moments_match_pandas(table):
    got = {r["column"]: r for r in profile.moments(table, ["a", "b"]).collect()}
    pdf = pd.DataFrame(ROWS, columns=["a", "b", "t"]).astype({"a": "float", "b": "float"})
    for c in ["a", "b"]:
        s = pdf[c].dropna()
        r = got[c]
        assert r["rows"] == len(ROWS)
        assert r["count"] == len(s)
        assert r["missing"] == len(ROWS) - len(s)
        assert r["mean"] == pytest.approx(s.mean())
        assert r["std"] == pytest.approx(s.std(ddof=1))
        assert r["sem"] == pytest.approx(s.sem())
        assert r["skew"] == pytest.approx(s.skew())
        assert r["min"] == s.min() and r["max"] == s.max()


def test_quartiles_linear_interpolation(table):
    got = {r["column"]: r for r in profile.summary_quartiles(profile.value_summary(table, ["a", "b"])).collect()}
    pdf = pd.DataFrame(ROWS, columns=["a", "b", "t"]).astype({"a": "float", "b": "float"})
    for c in ["a", "b"]:
        s = pdf[c].dropna().to_numpy()
        for key, p in (("q25", 25), ("q50", 50), ("q75", 75)):
            assert got[c][key] == pytest.approx(np.percentile(s, p))


def test_single_value_column_has_no_spread(spark):
    df = spark.createDataFrame([(5.0,), (None,)], "x double")
    r = profile.moments(df, ["x"]).first()
    assert r["count"] == 1 and r["mean"] == 5.0
    assert r["std"] is None and r["sem"] is None


def test_value_counts_ascending(table):
    got = [tuple(r) for r in profile.value_counts(table, "a").collect()]
    assert got == [(1, 2), (2, 1), (4, 2), (9, 1)]


def test_table_shape_and_info(table):
    shape = profile.table_shape(table).first()
    assert tuple(shape) == (len(ROWS), 3)
    info = profile.table_info(table).orderBy("position").collect()
    assert [r["column"] for r in info] == ["a", "b", "t"]
    assert [r["data_type"] for r in info] == ["int", "double", "string"]
    # NaN counts as missing, like NULL.
    assert [r["non_missing"] for r in info] == [6, 5, 6]


def test_min_max_text_by_code_point(table):
    got = {r["column"]: r for r in profile.column_min_max(table, ["a", "t"], ["t"]).collect()}
    assert got["t"]["min_text"] == "a" and got["t"]["max_text"] == "z"
    assert got["a"]["min_number"] == 1.0 and got["a"]["max_number"] == 9.0


def test_approx_quartiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    values = rng.exponential(2.0, 20_000)
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    got = {r["p"]: r["value"] for r in profile.approx_quartiles(df, "x", 0.001).collect()}
    ordered = np.sort(values)
    assert sorted(got) == [0.25, 0.5, 0.75]
    for p, value in got.items():
        assert not math.isnan(value)
        rank = np.searchsorted(ordered, value)
        assert abs(rank - p * len(values)) <= 0.001 * len(values) + 1


def test_report_equals_single_statistics_and_reads_once(spark, tmp_path):
    """Moments of the stored summary equal those of the table, which may be gone once the report is planned."""
    rng = np.random.default_rng(1)
    rows = [(int(a) if a else None, float(b), 3.5) for a, b in zip(rng.integers(0, 9, 500), rng.gamma(2, 5, 500).round(2))]
    rows += [(1, float("nan"), 3.5), (None, None, 3.5)]
    spark.createDataFrame(rows, "a int, b double, same double").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    expected = {r["column"]: r.asDict() for r in profile.moments(table, table.columns).collect()}
    report = profile.profile_report(table, table.columns)
    for file in (tmp_path / "t").glob("*.parquet"):
        file.unlink()
    got = {r["column"]: r.asDict() for r in report.collect()}
    for name, row in expected.items():
        del row["position"], row["column"]
        assert {k: got[name][k] for k in row} == pytest.approx(row, rel=1e-9)
    assert got["same"]["std"] == got["same"]["skew"] == 0.0
    assert got["b"]["q50"] == pytest.approx(np.median([r[1] for r in rows[:500]]))
