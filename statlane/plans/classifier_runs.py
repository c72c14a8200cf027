"""Evaluation jobs over stored out-of-fold predictions of several classifier runs.

The input holds one row per (run, review) with the true label, the
predicted label and, where the model has one, a class-1 probability.
Exact re-deliveries are collapsed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.operators import metrics
from statlane.session import read_table

RUN = "run_name"


def load_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (run_name, review_id); repeated rows are identical copies."""
    return read_table(spark, source_dir, "holdout_predictions").dropDuplicates([RUN, "review_id"])


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.confusion_matrix(load_predictions(spark, source_dir), RUN)


def _counts(spark, source_dir):
    return metrics.binary_counts(load_predictions(spark, source_dir), RUN)


def run_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.accuracy(_counts(spark, source_dir))


def run_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.precision(_counts(spark, source_dir))


def run_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.recall(_counts(spark, source_dir))


def run_f1(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.f1(_counts(spark, source_dir))


def run_log_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.log_loss(load_predictions(spark, source_dir), RUN)


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_report(load_predictions(spark, source_dir), RUN)


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.pr_curve(load_predictions(spark, source_dir), RUN)


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_curve(load_predictions(spark, source_dir), RUN)


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_auc(load_predictions(spark, source_dir), RUN)


def threshold_predictions(spark: SparkSession, source_dir: str, cut: float = 0.5) -> DataFrame:
    scored = load_predictions(spark, source_dir).where(F.col("score").isNotNull())
    return metrics.threshold(scored, "score", cut).select(RUN, "review_id", "score", "label")
