"""Classification metrics, reports and curves, per group of rows (e.g. per model run).

All functions take long-form rows with a group column, the true label and
either a predicted label or a class-1 score, and return small long-form
tables.  Counting is one partially-aggregated pass; curves rank distinct
scores with :func:`statlane.functions.ranks.running_totals`, so a group
with most of the rows is still split over many tasks.  Class 1 is the
positive class and 0/0 is reported as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlane.functions.ranks import running_totals


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def binary_counts(df: DataFrame, group: str, label: str = "liked", prediction: str = "predicted") -> DataFrame:
    """tp, fp, fn, tn and rows per group; rows with a NULL prediction are skipped."""
    y, p = F.col(label), F.col(prediction)
    return (
        df.where(p.isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
            F.count_if(~(((y == 1) & (p == 1)) | ((y == 0) & (p == 1)) | ((y == 1) & (p == 0)))).alias("tn"),
        )
    )


def accuracy(counts: DataFrame) -> DataFrame:
    return counts.select(counts.columns[0], "rows", _ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"))


def precision(counts: DataFrame) -> DataFrame:
    return counts.select(counts.columns[0], "rows", _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def recall(counts: DataFrame) -> DataFrame:
    return counts.select(counts.columns[0], "rows", _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def f1(counts: DataFrame) -> DataFrame:
    return counts.select(
        counts.columns[0], "rows",
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )


def rates() -> list:
    """Accuracy, precision, recall and F1 as columns over the counts tn, fp, fn and tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return [
        _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"), _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"), _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def confusion_matrix(df: DataFrame, group: str, label: str = "liked", prediction: str = "predicted") -> DataFrame:
    """Count per (group, true class, predicted class) over the union of seen classes, zeros included."""
    rows = df.where(F.col(prediction).isNotNull())
    cells = rows.groupBy(group, label, prediction).agg(F.count(F.lit(1)).alias("rows"))
    classes = (
        cells.select(group, F.col(label).alias("_c"))
        .unionByName(cells.select(group, F.col(prediction).alias("_c")))
        .where(F.col("_c").isNotNull())
        .distinct()
    )
    # Groups x classes x classes: the grid of all label pairs, as small as the class lists.
    grid = classes.withColumnRenamed("_c", label).join(
        classes.withColumnRenamed("_c", prediction), group
    )
    return (
        grid.join(cells, [group, label, prediction], "left")
        .select(group, label, prediction, F.coalesce(F.col("rows"), F.lit(0)).alias("rows"))
    )


def classification_report(
    df: DataFrame, group: str, label: str = "liked", prediction: str = "predicted",
) -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    cm = confusion_matrix(df, group, label, prediction)
    per_class_true = cm.groupBy(group, F.col(label).alias("_c")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("rows")).otherwise(0)).alias("hit"),
    )
    per_class_pred = cm.groupBy(group, F.col(prediction).alias("_c")).agg(F.sum("rows").alias("predicted_rows"))
    per = per_class_true.join(per_class_pred, [group, "_c"])
    prec = _ratio(F.col("hit"), F.col("predicted_rows"))
    rec = _ratio(F.col("hit"), F.col("support"))
    per = per.select(
        group, "_c", prec.alias("precision"), rec.alias("recall"),
        F.when(prec + rec == 0, F.lit(0.0))
        .otherwise(2 * prec * rec / (prec + rec)).alias("f1"),
        "support", "hit",
    )
    totals = per.groupBy(group).agg(
        F.sum("support").alias("_all"),
        F.sum("hit").alias("_hits"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    class_rows = per.select(
        group, F.col("_c").cast("string").alias("row_label"), "precision", "recall", "f1",
        F.col("support").cast("long").alias("support"),
    )
    acc = _ratio(F.col("_hits"), F.col("_all"))
    summary = totals.select(
        group,
        F.explode(F.array(
            F.struct(F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), acc.alias("f1")),
            F.struct(F.lit("macro avg").alias("row_label"), F.col("_mp").alias("precision"),
                     F.col("_mr").alias("recall"), F.col("_mf").alias("f1")),
            F.struct(F.lit("weighted avg").alias("row_label"), _ratio(F.col("_wp"), F.col("_all")).alias("precision"),
                     _ratio(F.col("_wr"), F.col("_all")).alias("recall"), _ratio(F.col("_wf"), F.col("_all")).alias("f1")),
        )).alias("_s"),
        F.col("_all").cast("long").alias("support"),
    ).select(group, "_s.row_label", "_s.precision", "_s.recall", "_s.f1", "support")
    return class_rows.unionByName(summary)


def log_loss(df: DataFrame, group: str, label: str = "liked", score: str = "score", eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy of clipped class-1 probabilities; NULL scores skipped."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label)
    return (
        df.where(F.col(score).isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (-F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        )
    )


def threshold(df: DataFrame, score: str = "score", cut: float = 0.5, out: str = "label") -> DataFrame:
    """Class 1 strictly above ``cut``."""
    return df.withColumn(out, (F.col(score) > F.lit(cut)).cast("int"))


def score_points(df: DataFrame, group: str, label: str = "liked", score: str = "score") -> DataFrame:
    """One row per (group, distinct score) with positives and negatives at it and below it.

    Adds ``pos_before``/``neg_before`` (rows scoring strictly lower), the
    group totals ``P`` and ``N``, and the previous (next lower) score's
    counts ``prev_pos``/``prev_neg``.
    """
    scored = df.where(F.col(score).isNotNull())
    points = scored.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    ranked = running_totals(points, group, score, ["pos", "neg"], previous=["pos", "neg"])
    totals = points.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per group.
    return ranked.join(F.broadcast(totals), group)


def pr_curve(df: DataFrame, group: str, label: str = "liked", score: str = "score") -> DataFrame:
    """Precision and recall at each distinct score (score >= threshold), plus the (1, 0) end point."""
    pts = score_points(df, group, label, score)
    tp = F.col("P") - F.col("pos_before")
    ge = tp + F.col("N") - F.col("neg_before")
    curve = pts.select(
        group, F.col(score).cast("double").alias("threshold"),
        (tp / ge).alias("precision"),
        F.when(F.col("P") > 0, tp / F.col("P")).alias("recall"),
    )
    ends = pts.select(group).distinct().select(
        group, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return curve.unionByName(ends)


def roc_curve(df: DataFrame, group: str, label: str = "liked", score: str = "score") -> DataFrame:
    """ROC points in descending threshold order, with collinear interior points dropped.

    A point's step in is its own (neg, pos) counts; its step out is the
    next lower score's counts.  The highest score's point is always kept
    (its step in starts at the origin) and so is the lowest (no step out).
    """
    pts = score_points(df, group, label, score)
    fp = F.col("N") - F.col("neg_before")
    tp = F.col("P") - F.col("pos_before")
    is_first = (F.col("pos_before") + F.col("neg_before") + F.col("pos") + F.col("neg")) == F.col("P") + F.col("N")
    is_last = F.col("prev_pos").isNull()
    collinear = (F.col("pos") == F.col("prev_pos")) & (F.col("neg") == F.col("prev_neg"))
    kept = pts.where(is_first | is_last | ~collinear).select(
        group, F.col(score).cast("double").alias("threshold"),
        fp.alias("fp"), tp.alias("tp"), "P", "N",
    )
    totals = kept.groupBy(group).agg(F.first("P").alias("P"), F.first("N").alias("N"))
    origin = totals.select(
        group, F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("fp"),
        F.lit(0).cast("long").alias("tp"), "P", "N",
    )
    allpts = kept.unionByName(origin).withColumn("one", F.lit(1))
    # Points are numbered in descending threshold order: count points with a higher threshold.
    numbered = running_totals(
        allpts.withColumn("_neg_t", -F.col("threshold")), group, "_neg_t", ["one"]
    )
    return numbered.select(
        group, F.col("one_before").cast("int").alias("point"), "threshold",
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )


def roc_auc(df: DataFrame, group: str, label: str = "liked", score: str = "score") -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half."""
    pts = score_points(df, group, label, score)
    return pts.groupBy(group).agg(
        (F.first("P") + F.first("N")).alias("rows"),
        F.sum(F.col("neg") * (F.col("P") - F.col("pos_before") - F.col("pos") / 2.0)).alias("_w"),
        F.first("P").alias("_p"), F.first("N").alias("_n"),
    ).select(
        group, F.col("rows").cast("long").alias("rows"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )
