"""Restaurant reviews: distinct reviews and the stored, de-duplicated review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.session import output_dir, read_table
from statlane.sources.versioned import latest_version, write_version

REVIEW_COLUMNS = ["review_id", "restaurant_id", "review", "liked", "posted_at", "received_at", "channel"]


def load_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "restaurant_reviews")


def distinct_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per review_id; repeated deliveries are identical copies."""
    return load_reviews(spark, source_dir).dropDuplicates(["review_id"])


def load_stop_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stop_words")


def append_new_reviews(spark: SparkSession, table_dir: str, arrivals: DataFrame) -> DataFrame:
    """Append reviews whose review_id is not stored yet; re-running adds nothing.

    The arrivals are de-duplicated, anti-joined with the stored ids and the
    union written as the next table version.
    """
    fresh = arrivals.select(*REVIEW_COLUMNS).dropDuplicates(["review_id"])
    stored = latest_version(spark, table_dir)
    if stored is None:
        merged = fresh
    else:
        merged = stored.unionByName(fresh.join(stored.select("review_id"), "review_id", "left_anti"))
    return write_version(spark, table_dir, merged)


def review_dedup_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load delivered reviews into the stored review table, each review_id once."""
    table_dir = output_dir(spark, source_dir, "review_table")
    return append_new_reviews(spark, table_dir, load_reviews(spark, source_dir)).select(*REVIEW_COLUMNS)


def labelled(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("liked").isNotNull())
