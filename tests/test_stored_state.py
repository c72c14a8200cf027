"""Stored tables and models stay valid when jobs run again, and the salary and density tables are right."""

from __future__ import annotations

import math
import os
import shutil
from collections import defaultdict

import pytest

from statlane.plans import customer_statistics
from statlane.session import output_dir
from statlane.sources.versioned import write_table
from statlane.streaming import jobs


def test_earlier_result_stays_readable(spark, tmp_path):
    first = write_table(spark.range(3), str(tmp_path / "t"))
    second = write_table(first.where("id > 0"), str(tmp_path / "t"))
    assert (first.count(), second.count()) == (3, 2)


def test_restarted_stream_keeps_its_model(spark, data_root, tmp_path):
    # The tables are copied, since the test adds reviews to them.
    for name in ("restaurant_reviews", "stop_words"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path / f"{name}.parquet" / "a.parquet")
    before = {r["review_id"]: r["prob_liked"] for r in jobs.review_stream_nb_scoring(spark, str(tmp_path)).collect()}
    reviews = spark.read.parquet(str(tmp_path / "restaurant_reviews.parquet"))
    # Copies under new keys with the opposite label would change a model that is fitted again.
    more = reviews.where("review IS NOT NULL").selectExpr(
        *(("-review_id AS review_id" if c == "review_id" else "CAST(1 - liked AS INT) AS liked" if c == "liked" else c) for c in reviews.columns)
    )
    more.select([more[c].cast(reviews.schema[c].dataType) for c in reviews.columns]).write.mode("append").parquet(
        str(tmp_path / "restaurant_reviews.parquet")
    )
    after = {r["review_id"]: r["prob_liked"] for r in jobs.review_stream_nb_scoring(spark, str(tmp_path)).collect()}
    new = [key for key in after if key < 0]
    assert new and before.items() <= after.items()
    assert all(after[key] == pytest.approx(before[-key], abs=1e-9) for key in new)


def test_restarted_churn_stream_keeps_its_model_and_unknown_levels(spark, data_root, tmp_path):
    folder = tmp_path / "bank_customers.parquet"
    folder.mkdir()
    shutil.copy(os.path.join(data_root, "sf0.001", folder.name), folder / "a.parquet")
    before = {r["customer_id"]: r["probability"] for r in jobs.customer_stream_churn_scoring(spark, str(tmp_path), epochs=1).collect()}
    customers = spark.read.parquet(str(folder))
    # Made-up rows: copies under new keys with the opposite label, and one customer from an unknown country.
    more = customers.withColumns({"customer_id": -customers["customer_id"], "exited": (1 - customers["exited"]).cast("int")})
    usable = customers.dropna().where("NOT isnan(balance)").limit(1)
    strange = usable.selectExpr(*("5L AS customer_id" if c == "customer_id" else "'Nowhere' AS geography" if c == "geography" else c for c in customers.columns))
    more.unionByName(strange).write.mode("append").parquet(str(folder))
    after = {r["customer_id"]: r["probability"] for r in jobs.customer_stream_churn_scoring(spark, str(tmp_path), epochs=1).collect()}
    assert after == pytest.approx(before | {-key: p for key, p in before.items()}, abs=1e-12)
    table = jobs.BatchTable(spark, output_dir(spark, str(tmp_path), "customer_stream_churn_scoring", "table"))
    assert [r["customer_id"] for r in table.read("customer_id bigint", part="unscored").collect()] == [5]


def test_holdout_predictions_follow_the_training_line(spark, data_root):
    rows = customer_statistics.salary_age_holdout_predictions(spark, os.path.join(data_root, "sf0.001")).collect()
    train = [(r["age"], r["estimated_salary"]) for r in rows if r["split"] == "train"]
    assert sum(r["split"] == "test" for r in rows) == math.ceil(0.3 * len(rows))
    mx, my = (sum(v) / len(train) for v in zip(*train))
    slope = sum((x - mx) * (y - my) for x, y in train) / sum((x - mx) ** 2 for x, _ in train)
    for r in rows:
        expected = my + slope * (r["age"] - mx) if r["split"] == "test" else None
        assert r["predicted_salary"] == (expected and pytest.approx(expected))


def test_each_density_curve_covers_its_values(spark, data_root):
    curves = defaultdict(list)
    for r in customer_statistics.distribution_densities(spark, os.path.join(data_root, "sf0.001")).collect():
        curves[r["series"]].append((r["x"], r["density"]))
    assert set(curves) == {"credit_score", "exponential", "normal", "uniform"}
    for points in curves.values():
        points.sort()
        assert len(points) == 200
        assert sum(d for _, d in points) * (points[1][0] - points[0][0]) == pytest.approx(1, abs=0.01)
