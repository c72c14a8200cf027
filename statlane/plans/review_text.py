"""Review text jobs: normalise, stem, build the vocabulary and sparse term counts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.operators import text
from statlane.session import output_dir
from statlane.sources.reviews import distinct_reviews, load_reviews, load_stop_words
from statlane.sources.versioned import latest_version, write_table

VOCABULARY_SIZE = 1500


@dataclass
class ReviewFeatures:
    reviews: DataFrame
    stemmed: DataFrame
    vocabulary: DataFrame
    counts: DataFrame
    stems: DataFrame | None = None
    vectors: DataFrame | None = None  # review_id, liked, and the counts as sorted terms and tfs
    folder: str | None = None  # where they are stored


#: Part of the stored features' names; raise it when a step of the text pipeline changes.
FEATURES_VERSION = 3


def reviews_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Name of the features of the current reviews and stop words; any changed, new or missing row gives another."""
    facts = [FEATURES_VERSION, VOCABULARY_SIZE]
    for table, columns in ((load_reviews(spark, source_dir), ["review_id", "liked", "review"]), (load_stop_words(spark, source_dir), ["word"])):
        row = F.xxhash64(*columns)
        facts += table.agg(F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32))).first()
    return hashlib.sha1(repr(facts).encode()).hexdigest()[:16]


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored below ``path``; it is built and written if there is none yet."""
    stored = latest_version(spark, path)
    return write_table(build(), path) if stored is None else stored


def build_features(spark: SparkSession, source_dir: str, store: bool = True) -> ReviewFeatures:
    """Distinct reviews, their stems, the vocabulary (fitted on all reviews) and term counts.

    With ``store`` the texts are stemmed once for as long as the reviews stay
    the same: stems, vocabulary and count vectors are written with the labels
    under the fingerprint of the reviews, and every later job starts from them.
    """
    reviews = distinct_reviews(spark, source_dir)
    lists = text.stem_lists(text.filtered_tokens(reviews, _stop_words(spark, source_dir), keep=("review_id", "liked")))
    if not store:
        stemmed = text.listed_positions(lists)
        vocabulary = text.fit_vocabulary(stemmed, VOCABULARY_SIZE)
        return ReviewFeatures(reviews, stemmed, vocabulary, text.term_counts(stemmed, vocabulary))
    base = output_dir(spark, source_dir, "review_features", reviews_fingerprint(spark, source_dir))
    stems = stored_once(spark, f"{base}/stems", lambda: lists)
    stemmed = text.listed_positions(stems)
    vocabulary = stored_once(spark, f"{base}/vocabulary", lambda: text.fit_vocabulary(stemmed, VOCABULARY_SIZE))
    vectors = stored_once(spark, f"{base}/count_vectors", lambda: text.count_vectors(stems, vocabulary))
    return ReviewFeatures(vectors.select("review_id", "liked"), stemmed, vocabulary, text.listed_counts(vectors), stems, vectors, base)


def _stop_words(spark, source_dir):
    return text.load_stop_words(load_stop_words(spark, source_dir))


def review_clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_reviews(spark, source_dir).select("review_id", text.clean_text(F.col("review")).alias("clean"))


def review_tokenize(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_reviews(spark, source_dir).select(
        "review_id", text.tokenize(text.clean_text(F.col("review"))).alias("tokens")
    )


def review_stopword_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return text.filtered_tokens(distinct_reviews(spark, source_dir), _stop_words(spark, source_dir))


def review_stem_table(spark: SparkSession, source_dir: str) -> DataFrame:
    tokens = text.filtered_tokens(distinct_reviews(spark, source_dir), _stop_words(spark, source_dir))
    return text.stem_table(text.token_positions(tokens))


def review_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    f = build_features(spark, source_dir, store=False)
    return text.corpus(f.reviews, f.stemmed)


def review_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_features(spark, source_dir, store=False).vocabulary


def review_term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_features(spark, source_dir, store=False).counts
