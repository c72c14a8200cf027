"""Review text to bag-of-words counts.

Normalisation (keep ASCII letters, lower-case, split, drop stop words) is
native expressions on each row.  Stemming is the only Python step.  It turns
each review's token list into a list of stems in place, so tokens never move
between tasks, and a worker stems the distinct tokens of a batch only.  The
stems then feed the vocabulary (a partially-aggregated count and a distributed
top-k), the sparse counts (a join with the broadcast vocabulary, whose size is
bounded by its k), and the joined corpus text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from statlane.functions.porter import stem as porter_stem


def clean_text(review: Column) -> Column:
    """Every code point other than A-Z, a-z becomes one space; then lower case.  NULL gives ''."""
    return F.lower(F.regexp_replace(F.coalesce(review, F.lit("")), "[^a-zA-Z]", " "))


def tokenize(clean: Column) -> Column:
    """Runs of letters, in order, without empty tokens."""
    return F.filter(F.split(clean, " "), lambda t: t != "")


def load_stop_words(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The distinct stop words as a sorted Python list; a stop list is a small table that doesn't grow with the corpus."""
    words = stop_words.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[column] for r in words)


def remove_stop_words(tokens: Column, words: list[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats (a hashed set lookup)."""
    return F.filter(tokens, lambda t: ~t.isin(words))


@F.pandas_udf(StringType())
def stem_tokens(tokens: pd.Series) -> pd.Series:
    return tokens.map(porter_stem)


@lru_cache(maxsize=1 << 17)
def remembered_stem(token: str) -> str:
    return porter_stem(token)


@F.arrow_udf(ArrayType(StringType()))
def stem_each(tokens: pa.Array) -> pa.Array:
    """The stems of each token list, in order."""
    words = tokens.flatten().dictionary_encode()
    stems = pa.array([remembered_stem(word) for word in words.dictionary.to_pylist()], pa.string())
    ends = tokens.value_lengths().to_numpy(zero_copy_only=False).cumsum()
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), stems.take(words.indices))


def stem_lists(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``stems`` in place of the tokens; an empty array for reviews without any."""
    return tokens.select(*(c for c in tokens.columns if c != "tokens"), stem_each("tokens").alias("stems"))


def filtered_tokens(reviews: DataFrame, words: list[str], text: str = "review", keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """``keep`` and ``tokens`` after cleaning, splitting and stop-word removal."""
    return reviews.select(
        *keep, remove_stop_words(tokenize(clean_text(F.col(text))), words).alias("tokens")
    )


def token_positions(tokens: DataFrame) -> DataFrame:
    """(review_id, pos, token), one row per token occurrence."""
    return tokens.select("review_id", F.posexplode("tokens").alias("pos", "token"))


def stem_table(positions: DataFrame) -> DataFrame:
    """(token, stem) for every distinct token of the corpus."""
    return positions.select("token").distinct().select("token", stem_tokens(F.col("token")).alias("stem"))


def stemmed_positions(positions: DataFrame, stems: DataFrame) -> DataFrame:
    """(review_id, pos, stem)."""
    return positions.join(stems, "token").select(
        "review_id", "pos", "stem"
    )


def listed_positions(stems: DataFrame) -> DataFrame:
    """(review_id, pos, stem) from (review_id, stems)."""
    return stems.select("review_id", F.posexplode("stems").alias("pos", "stem"))


def corpus(reviews: DataFrame, stemmed: DataFrame) -> DataFrame:
    """(review_id, corpus): stems in order joined by single spaces; '' for reviews without tokens."""
    joined = stemmed.groupBy("review_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "stem"))), lambda s: s["stem"]), " "
        ).alias("corpus")
    )
    return reviews.select("review_id").join(joined, "review_id", "left").select(
        "review_id", F.coalesce(F.col("corpus"), F.lit("")).alias("corpus")
    )


def fit_vocabulary(stemmed: DataFrame, max_terms: int = 1500, min_length: int = 2) -> DataFrame:
    """(term, term_id, occurrences): the ``max_terms`` most frequent stems, ids in alphabetical order.

    Ties in frequency are broken alphabetically.  ``orderBy(...).limit``
    plans as a distributed top-k; only ``max_terms`` rows are numbered.
    """
    counts = (
        stemmed.where(F.length("stem") >= min_length)
        .groupBy(F.col("stem").alias("term"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    top = counts.orderBy(F.desc("occurrences"), F.asc("term")).limit(max_terms)
    return top.select(
        "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"), "occurrences"
    )


def term_counts(stemmed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(review_id, term_id, tf) for vocabulary terms present in each review."""
    # The vocabulary holds at most ``max_terms`` rows.
    vocab = F.broadcast(vocabulary.select(F.col("term").alias("stem"), "term_id"))
    return (
        stemmed.join(vocab, "stem")
        .groupBy("review_id", "term_id")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
    )


def count_vectors(stems: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``stems`` with sorted term ids ``terms`` and their counts ``tfs`` in place of the stems; no row leaves its task."""
    ids = {row["term"]: row["term_id"] for row in vocabulary.select("term", "term_id").collect()}  # a vocabulary is small
    known, places = pa.array([*ids], pa.string()), np.array([*ids.values(), -1], np.int64)
    width = max(places) + 1

    @F.arrow_udf("struct<terms: array<int>, tfs: array<int>>")
    def counted(stems: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(stems)), stems.value_lengths().to_numpy(zero_copy_only=False))
        term = places[pc.fill_null(pc.index_in(stems.flatten(), value_set=known), -1).to_numpy(zero_copy_only=False)]
        found, times = np.unique((row * width + term)[term >= 0], return_counts=True)
        starts = pa.array(np.searchsorted(found, np.arange(len(stems) + 1) * width), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(values, pa.int32())) for values in (found % max(width, 1), times)]
        return pa.StructArray.from_arrays(lists, ["terms", "tfs"])

    others = [c for c in stems.columns if c != "stems"]
    return stems.select(*others, counted("stems").alias("_v")).select(*others, "_v.terms", "_v.tfs")


def listed_counts(vectors: DataFrame, *keep: str) -> DataFrame:
    """(review_id, term_id, tf) and ``keep`` from rows with ``terms`` and ``tfs``."""
    pairs = vectors.select("review_id", *keep, F.explode(F.arrays_zip("terms", "tfs")).alias("_t"))
    return pairs.select("review_id", F.col("_t.terms").alias("term_id"), F.col("_t.tfs").alias("tf"), *keep)


def sparse_vectors(counts: DataFrame) -> DataFrame:
    """(review_id, terms, tfs): one row per review with its sorted term ids and counts."""
    return counts.groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("term_id", "tf"))).alias("_e")
    ).select("review_id", F.col("_e.term_id").alias("terms"), F.col("_e.tf").alias("tfs"))
