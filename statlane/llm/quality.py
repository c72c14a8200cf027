"""Quality of documents, learnt by gradient-boosted trees over statistics of their text.

Trees are grown on histograms: each statistic is cut into bins once, and a
split is chosen from sums per bin.  A fitted model is a few flat arrays, so
that all documents of a batch walk down a tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.bytetext import LOWER, slices, span_hashes, words
from statlane.llm.shingles import NOT_BLANK
from statlane.session import read_table

#: Labelled documents that a model is fitted on at most; beyond that, those with the smallest hash of their id.
EXAMPLES = 20_000

_KINDS = {
    "upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "stop": b".,;:?",
    "line": b"\n", "blank": b" \t", "mark": b"!\"#$%&'()*+-/<=>@[]\\^_`{|}~", "wide": range(0xC0, 0x100),
}
_KIND = np.zeros((len(_KINDS), 256), bool)
for _row, _bytes in zip(_KIND, _KINDS.values()):
    _row[list(_bytes)] = True

STATISTICS = [
    "bytes", "words", *_KINDS, "word_length", "distinct", "repeated_next", "repeated_pair", "line_words", "marked_words",
]


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares are 0 where there is nothing to share."""
    def over(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(marks) + 1)
        np.cumsum(marks, out=sums[1:])
        return np.diff(sums[at])

    size = np.diff(offsets)
    kinds = [over(row[data], offsets) for row in _KIND]
    starts, ends, first = words(data, offsets, NOT_BLANK)
    n = np.diff(first)
    names = span_hashes(LOWER[data], starts, ends)
    again = np.zeros(len(names), bool)
    again[1:] = names[1:] == names[:-1]
    third = np.zeros(len(names), bool)
    third[2:] = names[2:] == names[:-2]
    heads = first[:-1][n > 0]
    again[heads] = third[heads] = False
    marked = _KIND[6][data[ends - 1]] if len(ends) else again
    distinct = np.array([len(np.unique(names[a:b])) for a, b in zip(first[:-1], first[1:])])
    most, some = np.maximum(size, 1), np.maximum(n, 1)
    return np.column_stack([
        size, n, *(kind / most for kind in kinds), over(ends - starts, first) / some, distinct / some,
        over(again, first) / some, over(third, first) / some, n / (kinds[4] + 1), over(marked, first) / some,
    ])


@dataclass
class BoostedTrees:
    """Complete binary trees in flat arrays, one row per tree; the score is a sum of leaves."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        score = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              weight: float = 5.0) -> BoostedTrees:
    """Boost trees of equal depth on the log-loss of labels 0 and 1; ``weight`` damps leaves with few rows."""
    share = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if not len(y):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T)])
    score, rows = np.full(len(y), base), np.arange(len(y))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        pull, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, start = 1 << level, (1 << level) - 1
            best = np.zeros(width)
            split = np.full(width, bins)
            for k, cut in enumerate(cuts):
                place = (node - start) * bins + binned[:, k]
                g = np.cumsum(np.bincount(place, pull, width * bins).reshape(width, bins), axis=1)
                h = np.cumsum(np.bincount(place, curve, width * bins).reshape(width, bins), axis=1)
                gain = g**2 / (h + weight) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + weight) - g[:, -1:] ** 2 / (h[:, -1:] + weight)
                at = gain[:, : len(cut)].argmax(1) if len(cut) else np.zeros(width, np.int64)
                found = gain[np.arange(width), at] if len(cut) else best
                better = np.flatnonzero(found > best + 1e-9)
                best[better], split[better] = found[better], at[better]
                model.features[tree, start + better] = k
                model.limits[tree, start + better] = cut[at[better]] if len(cut) else np.inf
            node = 2 * node + 1 + (binned[rows, model.features[tree, node]] > split[node - start])
        leaf = node - inner
        value = rate * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, curve, inner + 1) + weight)
        model.leaves[tree] = value
        score += value[leaf]
    return model


def _scorer(model: BoostedTrees | None, width: int):
    """Statistics of each text behind ``width`` columns that pass through, or the model's score for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in slices(batch.column(width)):
                found = statistics(data, offsets)
                passed = [column[start:stop] for column in batch.columns[:width]]
                if model is None:
                    last = pa.FixedSizeListArray.from_arrays(found.ravel(), len(STATISTICS)).cast(pa.list_(pa.float64()))
                else:
                    last = pa.array(model.predict(found))
                yield pa.RecordBatch.from_arrays([*passed, last], [*batch.schema.names[:width], "found"])

    return run


def fit_quality(examples: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> BoostedTrees:
    """Fit a model on labelled texts; rows without a label are left out."""
    some = (
        examples.where(F.col(label_col).isNotNull())
        .orderBy(F.xxhash64(F.col(id_col).cast("string")), text_col)
        .limit(EXAMPLES)
        .select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))
    )
    table: pd.DataFrame = some.mapInArrow(_scorer(None, 1), "label int, found array<double>").toPandas()
    x = np.array(table["found"].to_list(), float).reshape(-1, len(STATISTICS))
    return fit_trees(x, table["label"].to_numpy(float))


def quality_scores(docs: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher for better) of every row; null and empty texts are scored as empty."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("__text")).mapInArrow(
        _scorer(model, 1), f"`{id_col}` {kind}, found double"
    ).withColumnRenamed("found", "score")


def held_out(id_col: str) -> Column:
    """A fixed quarter of all ids, whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id") & F.col("quality").isNotNull())
    # EXAMPLES short rows at most are sent to the tasks, so that no text has to move.
    some = labels.select("doc_id", "quality").orderBy(F.xxhash64(F.col("doc_id").cast("string"))).limit(EXAMPLES)
    scores = quality_scores(docs, fit_quality(docs.join(F.broadcast(some), "doc_id")))
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
