"""Severity of toxic language, by cumulative-link ordinal regression on the words of a text.

The model has one weight per feature and one threshold per step between
grades: P(grade > k) = sigmoid(weights . x - threshold[k]).  All steps share
the weights, so a rare top grade still profits from the examples below it.
Features are the distinct words of a text and the first letters of longer
words, which cover inflected forms that no label shows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.storage import stored
from statlane.session import read_table

#: Labelled texts that a model is fitted on at most; beyond that, those with the smallest hash of their id.
EXAMPLES = 20_000

#: Features of a model at most.
FEATURES = 4096

#: Letters at the start of a word that count as a feature of their own.
STEMS = (5, 6)

_WORD = re.compile(r"\w+")


def features_of(text: str | None) -> set[str]:
    """Distinct lower-case words, and the starts of longer ones marked with a tilde."""
    words = set(_WORD.findall(text.lower())) if text else set()
    return words | {word[:n] + "~" for n in STEMS for word in words if len(word) >= n}


@dataclass
class OrdinalModel:
    """Weights by feature, and the ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Probability that a text's grade lies above each threshold."""
        total = sum(self.weights.get(name, 0.0) for name in features_of(text))
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -500, 500)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int, penalty: float = 1e-4,
                rounds: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ordered thresholds by gradient steps with momentum per coordinate (Adam).

    ``rows`` and ``columns`` say which example has which feature.  The
    thresholds stay in order because each is the one before plus a positive gap.
    """
    steps = int(grades.max())
    n = len(grades)
    weights, first, gaps = np.zeros(width), np.array([0.0]), np.zeros(steps - 1)
    state = np.zeros((2, width + steps))
    for turn in range(1, rounds + 1):
        thresholds = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        score = np.bincount(rows, weights[columns], n)
        above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -500, 500)))
        upper = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        share = np.maximum(upper[np.arange(n), grades] - upper[np.arange(n), grades + 1], 1e-12)
        slope = np.concatenate([np.zeros((n, 1)), above * (1 - above), np.zeros((n, 1))], axis=1)
        pull = np.zeros_like(slope)  # of the log-likelihood, by the value of score - threshold at each step
        pull[np.arange(n), grades] = slope[np.arange(n), grades] / share
        pull[np.arange(n), grades + 1] -= slope[np.arange(n), grades + 1] / share
        by_threshold = pull[:, 1:-1].sum(0) / n
        by_gap = np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(gaps)
        gradient = np.concatenate([
            -np.bincount(columns, pull.sum(1)[rows], width) / n + penalty * weights, [by_threshold.sum()], by_gap,
        ])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        step = 0.1 * (state[0] / (1 - 0.9**turn)) / (np.sqrt(state[1] / (1 - 0.99**turn)) + 1e-8)
        weights -= step[:width]
        first = first - step[width]
        gaps -= step[width + 1 :]
    return weights, np.concatenate([first, first + np.cumsum(np.exp(gaps))])


def fit_severity(examples: DataFrame, grade_col: str, id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Fit a model on labelled texts; grades are whole numbers from 0.

    Rows without a grade are left out.  With one grade only, the model gives
    every text that grade's side with near certainty.
    """
    some = (
        examples.where(F.col(grade_col).isNotNull())
        .select(F.xxhash64(F.col(id_col).cast("string"), text_col).alias("example"), text_col, F.col(grade_col).cast("int").alias("grade"))
        .orderBy("example")
        .limit(EXAMPLES)
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [sorted(features_of(text)) for text in batch[text_col]]
            yield pd.DataFrame({"example": batch["example"], "grade": batch["grade"], "names": names})

    schema = "example bigint, grade int, names array<string>"
    named = stored(some.repartition("example").mapInPandas(features, schema), "graded-features")
    totals = named.agg(F.count("*"), F.coalesce(F.max("grade"), F.lit(0)), F.avg((F.col("grade") > 0).cast("int"))).first()
    n, top, share = totals[0], totals[1], totals[2]
    if not n or not top:
        return OrdinalModel({}, np.array([20.0]))
    # Keep the features that tell most about the lowest step, judged by their log-likelihood ratio.
    pairs = named.select("example", "grade", F.explode("names").alias("name"))
    seen = pairs.groupBy("name").agg(
        F.count("*").alias("n"), F.sum((F.col("grade") > 0).cast("int")).alias("k")
    ).where("n >= 2")
    rate = F.col("k") / F.col("n")
    gain = F.col("n") * (
        F.when(rate > 0, rate * F.log(rate / F.lit(share))).otherwise(0)
        + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / F.lit(max(1 - share, 1e-9)))).otherwise(0)
    )
    kept = [row[0] for row in seen.orderBy(gain.desc(), "name").limit(FEATURES).collect()]
    numbers = named.sparkSession.createDataFrame(list(enumerate(kept)), "place int, name string")
    held = pairs.join(F.broadcast(numbers), "name").select("example", "place").toArrow()
    grades = named.select("example", "grade").dropDuplicates(["example"]).toArrow().sort_by("example")
    rows = np.searchsorted(grades["example"].to_numpy(), held["example"].to_numpy())
    weights, thresholds = fit_ordinal(rows, held["place"].to_numpy(), grades["grade"].to_numpy(), max(len(kept), 1))
    return OrdinalModel({name: float(w) for name, w in zip(kept, weights) if abs(w) > 1e-6}, thresholds)


def severity(model: OrdinalModel, text: str | Column) -> Column:
    """Expected grade and the probability of each step: ``severity double, above array<double>``.

    A null or empty text has no features and gets the model's base rate.
    """

    @F.pandas_udf("severity double, above array<double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        above = [model.above(text) for text in texts]
        return pd.DataFrame({"severity": [float(x.sum()) for x in above], "above": above})

    return score(text)


def severity_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Graded examples from yes-or-no labels: 0 clean, 1 toxic here and there, 2 toxic throughout.

    The labels name no degrees, so a toxic text's grade follows from how
    densely it uses words that only toxic texts of the sample use.
    """
    marked = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    marked = marked.orderBy(F.xxhash64(F.col("doc_id").cast("string"))).limit(EXAMPLES)
    # EXAMPLES short rows at most are sent to the tasks, so that no other text has to move.
    some = stored(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id"), "labelled-texts")
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    telling = (
        some.select("toxic", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where("toxic = n AND n >= 5 AND word != ''")
        .orderBy(F.desc("n"), "word").limit(1000)
    )
    known = F.lit([row[0] for row in telling.collect()] or [""])
    hits = F.size(F.filter(words, lambda w: F.array_contains(known, w)))
    dense = hits * 50 >= F.size(words)
    grade = F.when(F.col("toxic") == 0, 0).when(dense, 2).otherwise(1)
    return some.select("doc_id", "text", grade.alias("grade"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """The severity model of a corpus with toxicity labels for some of its documents."""
    return fit_severity(severity_grades(docs, labels), "grade")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", severity(model, F.col("text")).alias("found"))
    return scored.select(
        "doc_id", "found.severity", F.element_at("found.above", 1).alias("p_toxic"),
        (F.element_at("found.above", 1) >= 0.5).alias("toxic"),
    )
