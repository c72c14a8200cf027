"""Stages of the corpus pipeline on rows that repeat ids and texts."""

from __future__ import annotations

import random

import corpus_pipeline

LONG = " ".join(f"word{k}" for k in range(200))
OTHER = " ".join(f"term{k}" for k in range(200))
THIRD = " ".join(f"name{k}" for k in range(200))


def test_one_row_of_each_group_stays(spark):
    rows = [(5, LONG), (1, LONG), (1, LONG), (None, OTHER), (None, OTHER), (2, THIRD + " end"), (3, THIRD), (3, "another text"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    expected = [(1, LONG), (None, OTHER), (2, THIRD + " end"), (3, "another text"), (4, None), (4, "")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, corpus_pipeline.cut_repeats(spark, kept, "").collect()), key=str) == sorted(expected, key=str)


def test_cut_passages_take_only_the_characters_at_their_edges(spark):
    # Made-up texts with replacement characters of their own; \u00e9 and \u00e8 share their first byte, \u00e9 and \u0129 their last.
    texts = ["a\ufffdb \u00e9" + LONG + "\u00e9 c\ufffd", "d \u0129" + LONG + "\u00e8 e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left == {0: "a\ufffdb  c\ufffd", 1: "d  e"}


def test_passages_of_over_fifty_words_are_cut(spark):
    """Passages of 51 to 90 words that stand in two documents go; documents without one stay as they are."""
    rng = random.Random(4)
    letters = "aaeeiioouurstlnmdpcbgf"

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice(letters) for _ in range(rng.choice((1, 2, 3, 4, 5, 6, 8)))) for _ in range(n))

    texts, expected = [prose(150) for _ in range(20)], []
    expected += texts
    for words in range(51, 91):
        passage = prose(words)
        for copy in "01":  # the characters beside the passage differ
            before, after = prose(60) + copy, copy + prose(60)
            texts.append(f"{before}\n{passage}\n{after}")
            expected.append(before + after)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert {k: text.replace("\n", "") for k, text in left.items()} == dict(enumerate(expected))
