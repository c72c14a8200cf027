import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statlane.functions.splits import stratified_folds, train_test_split

WIDTH = 12


def _corpus(n=80, seed=4):
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for rid in range(n):
        y = int(rng.integers(0, 2))
        labels.append((rid, y if rid % 5 else None))
        terms = rng.choice(WIDTH, size=int(rng.integers(0, 5)), replace=False)
        for t in terms:
            rows.append((rid, int(t), int(rng.integers(1, 4)) + (2 * y if t < 3 else 0)))
    return rows, labels


@pytest.fixture(scope="module")
def corpus(spark):
    rows, labels = _corpus()
    counts = spark.createDataFrame(rows, "review_id long, term_id int, tf int")
    reviews = spark.createDataFrame(labels, "review_id long, liked int")
    vocab = spark.range(WIDTH).select(F.col("id").cast("int").alias("term_id"))
    return counts, reviews, vocab, rows, labels


def _dense(rows, ids):
    x = np.zeros((len(ids), WIDTH))
    pos = {r: i for i, r in enumerate(ids)}
    for rid, t, tf in rows:
        if rid in pos:
            x[pos[rid], t] = tf
    return x


def _brute_neighbours(rows, query_ids, train_ids, k):
    xq, xt = _dense(rows, query_ids), _dense(rows, train_ids)
    d = ((xq[:, None, :] - xt[None, :, :]) ** 2).sum(-1)
    tid = np.array(train_ids)
    return {q: [int(tid[j]) for j in np.lexsort((tid, d[i]))[:k]] for i, q in enumerate(query_ids)}


def _sparse(x):
    return [int(t) for t in np.flatnonzero(x)], [int(v) for v in x[x > 0]]


def test_train_test_split_exact_and_reproducible(spark):
    df = spark.range(1001).withColumnRenamed("id", "k")
    a = train_test_split(df, "k", 3, 0.3)
    b = train_test_split(df.repartition(5), "k", 3, 0.3)
    test_a = {r["k"] for r in a.where("split = 'test'").collect()}
    test_b = {r["k"] for r in b.where("split = 'test'").collect()}
    assert len(test_a) == int(np.ceil(0.3 * 1001))
    assert test_a == test_b
    other = {r["k"] for r in train_test_split(df, "k", 4, 0.3).where("split = 'test'").collect()}
    assert other != test_a


def test_stratified_folds_balance_classes(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, y int")
    got = stratified_folds(df, "k", "y", 3, 1).toPandas()
    assert len(got) == 400 and set(got["fold"]) == {0, 1, 2}
    per = got.groupby(["y", "fold"]).size().unstack()
    assert (per.max(axis=1) - per.min(axis=1)).max() <= 1
    assert pd.Series(got["k"]).is_unique
