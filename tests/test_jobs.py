"""Jobs over the customer and review tables against plain recounts of the same rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from statlane.models import  network
from statlane.plans import churn, customer_profile, customer_statistics, review_models
from statlane.session import output_dir
from statlane.sources.customers import FEATURE_COLUMNS
from statlane.sources.versioned import latest_version

LEVELS = ("geography", "gender")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def extracts(folder):
    return pd.read_parquet(os.path.join(folder, "bank_customers.parquet"))


@pytest.fixture(scope="module")
def current(extracts):
    """Latest extract of each customer, with plain levels."""
    rows = extracts.sort_values("extracted_at").drop_duplicates("customer_id", keep="last").set_index("customer_id").sort_index()
    return rows.assign(**{c: rows[c].str.strip().str.lower() for c in LEVELS})


@pytest.fixture(scope="module")
def features(current):
    """The eleven features of every customer that has all of them."""
    rows = current.dropna(subset=FEATURE_COLUMNS)
    countries, genders = (sorted(current[c].dropna().unique()) for c in LEVELS)
    columns = [(rows["geography"] == country) for country in countries[1:]]
    columns += [rows["credit_score"], rows["gender"].map(genders.index), *(rows[c] for c in FEATURE_COLUMNS[3:])]
    return pd.DataFrame(np.column_stack([c.astype(float) for c in columns]), index=rows.index)


def by_id(df, *columns):
    return df.toPandas().set_index("customer_id").sort_index()[list(columns)]


def test_projection_and_first_rows(spark, folder, extracts):
    got = customer_profile.customer_select_by_position(spark, folder).toPandas()
    wanted = extracts.iloc[:, 3:14]
    assert list(got.columns) == list(wanted.columns)
    order = list(wanted.columns)
    pd.testing.assert_frame_equal(
        got.sort_values(order, ignore_index=True), wanted.sort_values(order, ignore_index=True), check_dtype=False
    )
    first = extracts.sort_values(["extracted_at", "line_no", "customer_id"]).head(30)
    head = customer_profile.customer_head(spark, folder).toPandas().sort_values("rank")
    assert head["rank"].tolist() == list(range(1, 31))
    assert head[["line_no", "customer_id"]].values.tolist() == first[["line_no", "customer_id"]].values.tolist()


def test_encodings(spark, folder, current, features):
    codes = by_id(churn.churn_label_encode(spark, folder), "geography_code", "gender_code")
    for column in LEVELS:
        levels = sorted(current[column].dropna().unique())
        wanted = current[column].map(lambda v: levels.index(v) if isinstance(v, str) else -1)
        assert codes[f"{column}_code"].fillna(-1).astype(int).tolist() == wanted.tolist()
    hot = churn.churn_one_hot(spark, folder).toPandas().pivot(index="customer_id", columns="level", values="indicator").sort_index()
    countries = sorted(current["geography"].dropna().unique())
    assert list(hot.columns) == countries[1:]  # the first level has no indicator
    for country in countries[1:]:
        wanted = (current["geography"] == country).astype(float).where(current["geography"].notna())
        np.testing.assert_array_equal(hot[country].to_numpy(float), wanted.to_numpy(float))
    matrix = by_id(churn.churn_feature_matrix(spark, folder), "features", "label")
    assert matrix.index.tolist() == features.index.tolist()
    np.testing.assert_array_equal(np.stack(matrix["features"]), features.to_numpy())
    assert matrix["label"].tolist() == current.loc[features.index, "exited"].tolist()


def test_churn_jobs_find_current_customers_once(spark, folder):
    plan = churn.churn_feature_matrix(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "surname" not in plan


def test_churn_job_from_scaling_to_metrics(spark, folder, features, current):
    scaled = by_id(churn.churn_standard_scale(spark, folder), "split", "scaled")
    train = features[(scaled["split"] == "train").to_numpy()]
    plain = (features - train.mean()) / train.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(np.stack(scaled["scaled"]), plain.to_numpy(), atol=1e-9)

    report = churn.churn_network_evaluation(spark, folder, epochs=2).first()
    base = output_dir(spark, folder, "churn", "seed1")
    rows = latest_version(spark, f"{base}/weights_e2").collect()
    params = network.params_from_table(rows, [features.shape[1], *churn.LAYERS_HIDDEN])
    x = plain.to_numpy()
    for k, layer in enumerate(params):
        x = x @ layer["W"] + layer["b"]
        x = np.maximum(x, 0) if k < len(params) - 1 else 1 / (1 + np.exp(-x))
    scores = by_id(latest_version(spark, f"{base}/scores_e2"), "probability", "predicted")
    np.testing.assert_allclose(scores["probability"], x[:, 0], atol=1e-9)
    test = (scaled["split"] == "test").to_numpy()
    label, said = current.loc[features.index, "exited"].to_numpy()[test], (x[test, 0] > 0.5).astype(int)
    assert (report["n_train"], report["n_test"]) == ((~test).sum(), test.sum())
    assert [report[c] for c in ("tn", "fp", "fn", "tp")] == [((label == a) & (said == b)).sum() for a in (0, 1) for b in (0, 1)]
    assert report["accuracy"] == pytest.approx((label == said).mean())


def test_regression_job_errors(spark, folder):
    rows = customer_statistics.salary_age_holdout_predictions(spark, folder).toPandas()
    train, test = rows[rows["split"] == "train"], rows[rows["split"] == "test"]
    slope, intercept = np.polyfit(train["age"], train["estimated_salary"], 1)
    off = test["estimated_salary"] - (intercept + slope * test["age"])
    report = customer_statistics.salary_age_holdout_regression(spark, folder).first()
    assert (report["slope"], report["intercept"], report["mae"]) == pytest.approx((slope, intercept, off.abs().mean()))
    total = ((test["estimated_salary"] - test["estimated_salary"].mean()) ** 2).sum()
    assert report["r2"] == pytest.approx(1 - (off**2).sum() / total)


def test_forest_is_fitted_once(spark, folder, monkeypatch):
    first = review_models.random_forest_reviews(spark, folder, trees=3).toPandas().set_index("review_id").sort_index()
    assert first["prob_liked"].between(0, 1).all() and first["prob_liked"].nunique() > 2
    assert first["predicted"].tolist() == (first["prob_liked"] > 0.5).astype(int).tolist()
    accuracy = latest_version(spark, f"{output_dir(spark, folder, 'random_forest', 'trees3_seed1')}/holdout_accuracy").first()
    assert accuracy["accuracy"] > 0.5
    monkeypatch.setattr(review_models, "_forest", lambda *_: pytest.fail("fitted again"))
    again = review_models.random_forest_reviews(spark, folder, trees=3).toPandas().set_index("review_id").sort_index()
    pd.testing.assert_frame_equal(first, again)
