"""Fitted models on newer files, holdout curves and comparisons against plain recounts."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from statlane.plans import customer_statistics

RATES = ["accuracy", "precision", "recall", "f1"]
# Made-up reviews: the same words in other order and case, an empty text, one without known words, a bad label.
DROP = ["review\tliked", "Tasty soup, friendly waiter\t1", "WAITER friendly soup tasty\t0", "\t1", "zzqx vvkw\t0", "Cold soup\tmaybe", ""]


def recount(label, predicted):
    tn, fp, fn, tp = (sum((a, b) == pair for a, b in zip(label, predicted)) for pair in ((0, 0), (0, 1), (1, 0), (1, 1)))
    shares = [(tn + tp, len(label)), (tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn)]
    return [tn, fp, fn, tp, *(a / b if b else 0.0 for a, b in shares)]


def test_constant_and_missing_columns_beside_samples(spark, tmp_path):
    columns = {c: [None, None] for c in customer_statistics.SHAPED_COLUMNS} | {"age": [40.0, 40.0], "balance": [float("nan"), 0.1]}
    ddl = ", ".join(f"{c} double" for c in columns)
    spark.createDataFrame(list(zip(*columns.values())), ddl).write.parquet(str(tmp_path / "bank_customers.parquet"))
    got = customer_statistics.sample_customer_comparison(spark, str(tmp_path)).where(F.col("rows") > 0)
    assert sorted((r["column"], r["bin"], r["rows"]) for r in got.collect()) == [("age", 50, 2), ("balance", 50, 1)]
