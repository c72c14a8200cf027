import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statlane.functions.porter import stem
from statlane.operators import text
from statlane.plans import review_text

# Made-up texts, one case of cleaning, stopping or stemming each.
REVIEWS = [
    (1, "one... two, two!three?"),
    (2, "tab\tand\nnewline between words"),
    (3, None),
    (4, "   \n"),
    (5, "digits 12/34 and an emoji \U0001F600 vanish"),
    (6, "I wasn't SHOUTING: naïve tick tick tick"),
    (7, "sorting sorted sorts the sortable; relating relates the relation"),
]
STOP = ["the", "and", "an", "i", "t", "between"]


def test_clean_and_tokenize(spark):
    df = spark.createDataFrame(REVIEWS, "review_id long, review string")
    got = {r["review_id"]: r["t"] for r in df.select(
        "review_id", text.tokenize(text.clean_text(F.col("review"))).alias("t")).collect()}
    for rid, raw in REVIEWS:
        expected = re.sub("[^a-zA-Z]", " ", raw or "").lower().split()
        assert got[rid] == expected
    assert got[6][:3] == ["i", "wasn", "t"]
    assert got[6][4:6] == ["na", "ve"]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame(REVIEWS, "review_id long, review string")
    got = {r["review_id"]: r["tokens"] for r in text.filtered_tokens(df, STOP).collect()}
    assert got[6] == ["wasn", "shouting", "na", "ve", "tick", "tick", "tick"]
    assert got[3] == [] and got[4] == []


@pytest.mark.parametrize("word,expected", [
    ("caresses", "caress"), ("ponies", "poni"), ("cats", "cat"), ("feed", "feed"),
    ("agreed", "agre"), ("plastered", "plaster"), ("motoring", "motor"), ("sing", "sing"),
    ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
    ("falling", "fall"), ("hissing", "hiss"), ("filing", "file"), ("happy", "happi"),
    ("relational", "relat"), ("conditional", "condit"), ("digitizer", "digit"),
    ("operator", "oper"), ("feudalism", "feudal"), ("hopefulness", "hope"), ("goodness", "good"),
    ("triplicate", "triplic"), ("formative", "form"), ("electrical", "electr"),
    ("allowance", "allow"), ("adjustable", "adjust"), ("replacement", "replac"),
    ("adoption", "adopt"), ("effective", "effect"), ("probate", "probat"), ("rate", "rate"),
    ("cease", "ceas"), ("controlling", "control"), ("roll", "roll"), ("loved", "love"),
    ("generalizations", "gener"), ("oscillators", "oscil"), ("a", "a"), ("is", "is"),
])
def test_porter_stems(word, expected):
    assert stem(word) == expected


def _pipeline(spark):
    df = spark.createDataFrame(REVIEWS, "review_id long, review string")
    positions = text.token_positions(text.filtered_tokens(df, STOP))
    stemmed = text.stemmed_positions(positions, text.stem_table(positions))
    return df, stemmed


def test_corpus_and_counts_match_python(spark):
    df, stemmed = _pipeline(spark)
    corpus = {r["review_id"]: r["corpus"] for r in text.corpus(df, stemmed).collect()}
    expected = {}
    for rid, raw in REVIEWS:
        toks = [t for t in re.sub("[^a-zA-Z]", " ", raw or "").lower().split() if t not in STOP]
        expected[rid] = " ".join(stem(t) for t in toks)
    assert corpus == expected

    vocab = text.fit_vocabulary(stemmed, max_terms=5).collect()
    freq = Counter(s for c in expected.values() for s in c.split() if len(s) >= 2)
    top = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert sorted((r["term"], r["occurrences"]) for r in vocab) == sorted(top)
    assert [r["term"] for r in sorted(vocab, key=lambda r: r["term_id"])] == sorted(t for t, _ in top)

    ids = {r["term"]: r["term_id"] for r in vocab}
    counts = {(r["review_id"], r["term_id"]): r["tf"] for r in text.term_counts(stemmed, text.fit_vocabulary(stemmed, 5)).collect()}
    brute = {}
    for rid, c in expected.items():
        for s, n in Counter(c.split()).items():
            if s in ids:
                brute[(rid, ids[s])] = n
    assert counts == brute


def test_stems_are_made_where_the_texts_are(spark):
    tokens = text.filtered_tokens(spark.createDataFrame(REVIEWS, "review_id long, review string"), STOP)
    stems = text.stem_lists(tokens)
    assert {r["review_id"]: r["stems"] for r in stems.collect()} == {
        r["review_id"]: [stem(t) for t in r["tokens"]] for r in tokens.collect()
    }


def test_term_counts_move_no_words_between_tasks(spark, data_root):
    stemmed = review_text.build_features(spark, os.path.join(data_root, "sf0.001"), store=False).stemmed
    plan = stemmed._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1  # to find repeated deliveries


def test_counting_moves_no_rows(spark):
    """Count vectors are those of the counted terms, and are made without a shuffle; labels come along."""
    vocabulary = spark.createDataFrame([("bad", 0), ("good", 1), ("soup", 2)], "term string, term_id int")
    rows = [(1, 1, ["soup", "good", "soup"]), (2, None, []), (3, 0, ["x"]), (4, 0, ["bad", "x", "soup", "bad", "bad"])]
    stems = spark.createDataFrame(rows, "review_id long, liked int, stems array<string>")
    vectors = text.count_vectors(stems, vocabulary)
    assert "Exchange" not in vectors._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, vectors.collect())) == [(1, 1, [1, 2], [1, 2]), (2, None, [], []), (3, 0, [], []), (4, 0, [0, 2], [3, 1])]
    counted = text.term_counts(text.listed_positions(stems), vocabulary)
    assert sorted(map(tuple, text.listed_counts(vectors).collect())) == sorted(map(tuple, counted.collect()))
    assert text.count_vectors(stems, vocabulary.limit(0)).where(F.size("terms") > 0).isEmpty()


def test_sparse_vectors_sorted(spark):
    counts = spark.createDataFrame([(1, 5, 2), (1, 0, 1), (2, 3, 4)], "review_id long, term_id int, tf int")
    got = {r["review_id"]: (r["terms"], r["tfs"]) for r in text.sparse_vectors(counts).collect()}
    assert got == {1: ([0, 5], [1, 2]), 2: ([3], [4])}


def test_texts_are_stemmed_once_until_reviews_change(spark, data_root, tmp_path):
    """A second job starts from the stored features; a changed review gives new ones, and the old ones stay."""
    for name in ("restaurant_reviews", "stop_words"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).limit(60).write.parquet(str(tmp_path / f"{name}.parquet"))
    first, again = (review_text.build_features(spark, str(tmp_path)) for _ in range(2))
    assert first.counts.inputFiles() == again.counts.inputFiles() and first.stems.inputFiles() == again.stems.inputFiles()
    reviews = spark.read.parquet(str(tmp_path / "restaurant_reviews.parquet"))
    more = reviews.limit(1).withColumns({"review_id": F.lit(-1).cast("long"), "review": F.lit("unheardof")})
    more.write.mode("append").parquet(str(tmp_path / "restaurant_reviews.parquet"))
    changed = review_text.build_features(spark, str(tmp_path))
    assert set(changed.stems.inputFiles()).isdisjoint(first.stems.inputFiles())
    assert changed.stems.where("review_id = -1").first()["stems"] == [stem("unheardof")]
    assert first.stems.where("review_id = -1").count() == 0
