import numpy as np
import pandas as pd
import pytest

from statlane.operators import metrics


def _runs(seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for run, n in (("a", 60), ("b", 45)):
        y = rng.integers(0, 2, n)
        score = np.round(rng.random(n), 1)  # rounded so that scores tie
        pred = (score > 0.5).astype(int)
        for i in range(n):
            rows.append((run, int(i), int(y[i]), int(pred[i]), float(score[i])))
    rows.append(("a", 999, 1, None, 0.3))  # no prediction: skipped by label metrics
    return rows


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame(_runs(), "run string, review_id int, liked int, predicted int, score double")


@pytest.fixture(scope="module")
def frame():
    return pd.DataFrame(_runs(), columns=["run", "review_id", "liked", "predicted", "score"])


def test_counts_and_ratios(runs, frame):
    counts = metrics.binary_counts(runs, "run")
    acc = {r["run"]: r["accuracy"] for r in metrics.accuracy(counts).collect()}
    prec = {r["run"]: r["precision"] for r in metrics.precision(counts).collect()}
    rec = {r["run"]: r["recall"] for r in metrics.recall(counts).collect()}
    f1 = {r["run"]: r["f1"] for r in metrics.f1(counts).collect()}
    for run, g in frame.dropna(subset=["predicted"]).groupby("run"):
        y, p = g["liked"].to_numpy(), g["predicted"].to_numpy()
        tp, fp, fn = ((y == 1) & (p == 1)).sum(), ((y == 0) & (p == 1)).sum(), ((y == 1) & (p == 0)).sum()
        assert acc[run] == pytest.approx((y == p).mean())
        assert prec[run] == pytest.approx(tp / (tp + fp))
        assert rec[run] == pytest.approx(tp / (tp + fn))
        assert f1[run] == pytest.approx(2 * tp / (2 * tp + fp + fn))


def test_confusion_matrix_has_zero_cells(spark):
    df = spark.createDataFrame([("r", 1, 1), ("r", 1, 1), ("r", 0, 1)], "run string, liked int, predicted int")
    got = {(r["liked"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(df, "run").collect()}
    assert got == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_classification_report_rows(runs, frame):
    rep = {(r["run"], r["row_label"]): r for r in metrics.classification_report(runs, "run").collect()}
    g = frame[(frame.run == "b")]
    y, p = g["liked"].to_numpy(), g["predicted"].to_numpy()
    for c in (0, 1):
        tp = ((y == c) & (p == c)).sum()
        assert rep[("b", str(c))]["precision"] == pytest.approx(tp / (p == c).sum())
        assert rep[("b", str(c))]["recall"] == pytest.approx(tp / (y == c).sum())
        assert rep[("b", str(c))]["support"] == (y == c).sum()
    assert rep[("b", "accuracy")]["f1"] == pytest.approx((y == p).mean())
    assert rep[("b", "weighted avg")]["support"] == len(y)
    macro = np.mean([rep[("b", "0")]["f1"], rep[("b", "1")]["f1"]])
    assert rep[("b", "macro avg")]["f1"] == pytest.approx(macro)


def test_roc_auc_matches_pair_count(runs, frame):
    got = {r["run"]: r["auc"] for r in metrics.roc_auc(runs, "run").collect()}
    for run, g in frame.groupby("run"):
        pos = g.loc[g.liked == 1, "score"].to_numpy()
        neg = g.loc[g.liked == 0, "score"].to_numpy()
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert got[run] == pytest.approx(wins / (len(pos) * len(neg)))


def test_pr_curve_points(runs, frame):
    pts = metrics.pr_curve(runs, "run").where("run = 'a'").toPandas()
    g = frame[frame.run == "a"]
    y, s = g["liked"].to_numpy(), g["score"].to_numpy()
    for t in np.unique(s):
        sel = s >= t
        row = pts[np.isclose(pts["threshold"], t)]
        assert len(row) == 1
        assert row["precision"].iloc[0] == pytest.approx((y[sel] == 1).mean())
        assert row["recall"].iloc[0] == pytest.approx((y[sel] == 1).sum() / (y == 1).sum())


def test_roc_curve_ends_and_is_monotone(runs):
    pts = metrics.roc_curve(runs, "run").where("run = 'b'").toPandas()
    fpr, tpr = pts["fpr"].to_numpy(), pts["tpr"].to_numpy()
    order = np.argsort(fpr + tpr, kind="stable")
    assert np.all(np.diff(fpr[order]) >= 0) and np.all(np.diff(tpr[order]) >= 0)
    assert (fpr.min(), tpr.min()) == (0.0, 0.0)
    assert fpr.max() == 1.0 and tpr.max() == 1.0


def test_log_loss_clips_scores(spark):
    df = spark.createDataFrame(
        [("r", 1, 1.0), ("r", 0, 0.0), ("r", 1, 0.25), ("r", 0, None)], "run string, liked int, score double"
    )
    got = metrics.log_loss(df, "run").first()
    eps = 1e-7
    expected = -(np.log(1 - eps) + np.log(1 - eps) + np.log(0.25)) / 3
    assert got["log_loss"] == pytest.approx(expected)


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (None,)], "score double")
    got = [r["label"] for r in metrics.threshold(df).collect()]
    assert got[:2] == [0, 1]
