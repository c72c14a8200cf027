"""Find passages of benchmark items in training documents, with DataFrame operations only.

Every run of ten words of an item is a window.  The windows' hashes form a
small table that Spark sends to all tasks and looks up for the word runs of
the documents; a hit is confirmed on the words themselves.  Few documents
are cut into runs: each window is known by its longest word, and only the
runs around such a word can be one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.storage import stored
from statlane.session import read_table

#: What lies between words: every ASCII character but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Windows that are sent to all tasks at a time, about.  A larger benchmark takes several passes over the texts.
SENT = 200_000


def words_of(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; none for a null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN), lambda w: w != "")


def _runs(words: Column, first: Column, last: Column, length: Column) -> Column:
    """Runs of ``length`` neighbouring words that start at ``first`` to ``last``, with their places."""
    last = F.least(last, F.size(words) - length)
    places = F.when(last >= first, F.sequence(first, F.greatest(first, last))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.struct(k.alias("place"), F.slice(words, k + 1, length).alias("run")))


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = 10) -> DataFrame:
    """Every window of the items once: ``window`` (its words), ``length`` and ``items`` (ids of items that hold it).

    An item of fewer than ``width`` words, but not none, is one window.
    """
    words = words_of(F.col(text_col))
    cut = items.select(F.col(id_col).alias("item"), words.alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(width))
    runs = cut.select("item", F.explode(_runs(F.col("words"), F.lit(0), F.size("words"), length)).alias("found"))
    return runs.groupBy(F.col("found.run").alias("window")).agg(F.collect_set("item").alias("items")).select(
        "window", F.size("window").alias("length"), "items"
    )


def find_windows(docs: DataFrame, windows: DataFrame, text_col: str = "text") -> DataFrame:
    """Where windows occur in the texts of ``docs``.

    Returns one row per distinct text with a hit: ``text_key`` (MD5 of the
    text), ``hit`` (numbers of the words inside an occurrence, from 0) and
    ``items`` (ids of the items found).
    """
    windows = stored(windows.withColumn("hash", F.xxhash64("window")), "benchmark-windows")
    lengths = [row[0] for row in windows.select("length").distinct().collect()]  # ten values at most
    if not lengths:
        return docs.select(F.md5(text_col).alias("text_key"), F.array(F.lit(0)).alias("hit"), F.array(F.lit("")).alias("items")).limit(0)
    texts = docs.select(F.md5(text_col).alias("text_key"), words_of(F.col(text_col)).alias("words"))
    passes = -(-windows.count() // SENT)
    parts = [windows.where(F.pmod("hash", F.lit(passes)) == k) for k in range(passes)] if passes > 1 else [windows]
    found = reduce(DataFrame.unionByName, (_occurrences(texts, part, lengths) for part in parts))
    covered = F.transform(F.sequence(F.lit(0), F.col("length") - 1), lambda k: F.col("place") + k)
    return found.groupBy("text_key").agg(
        F.array_distinct(F.flatten(F.collect_set(covered))).alias("hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def _occurrences(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Every place in ``texts`` (text_key, words) where one of ``windows`` occurs; they are sent to all tasks."""
    longest = F.array_max(F.transform("window", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    known = [row[0] for row in windows.select(longest).distinct().collect()]
    texts = texts.withColumn("marks", F.array_intersect("words", F.lit(known).cast("array<string>")))
    marked = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1), lambda k: F.array_contains("marks", F.get("words", k))
    )
    around = F.flatten(F.transform(marked, lambda k: F.flatten(F.array(
        *(_runs(F.col("words"), F.greatest(k - (n - 1), F.lit(0)), k, F.lit(n)) for n in lengths)
    ))))
    # A condition on the rows instead would make Spark split every text twice.
    return (
        texts.select("text_key", F.explode(F.when(F.size("marks") > 0, around)).alias("found"))
        .select("text_key", "found.place", F.col("found.run").alias("run"), F.xxhash64("found.run").alias("hash"))
        .join(F.broadcast(windows), "hash")
        .where("run = window")
    )


def without_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item.

    Null and empty texts hold none and stay; all columns and repeated rows are
    kept.  Without items every document stays.
    """
    hits = find_windows(docs, benchmark_windows(items, item_col), text_col).select(F.col("text_key").alias("__hit"))
    return docs.join(hits, F.md5(docs[text_col]) == hits["__hit"], "left_anti")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents")
    hits = find_windows(docs, benchmark_windows(read_table(spark, folder, "benchmark")))
    named = F.concat_ws(",", F.array_sort(F.transform("items", lambda x: x.cast("string"))))
    hits = hits.select("text_key", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), named.alias("named"))
    rows = docs.select("doc_id", F.md5("text").alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return rows.join(hits, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("named", F.lit("")), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
