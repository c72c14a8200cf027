"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from statlane.llm.lexical_search import benchmark_matches, rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(texts: dict[int, str | None], items: dict[int, str | None], best: int = 20) -> list[tuple]:
    counts = {name: Counter(terms(text)) for name, text in texts.items() if terms(text)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items.items():
        scores = []
        for name, count in counts.items():
            damping = 75 + 25 * sum(count.values()) * n // total
            score = 0
            for term in terms(text):
                if tf := count[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * damping))
            scores.append((-score, name))
        rows += [(item, k, name, -score) for k, (score, name) in enumerate(sorted(scores)[:best], 1) if score]
    return sorted(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_of_a_benchmark(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    items = dict(map(tuple, spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()))
    assert sorted(map(tuple, benchmark_matches(spark, folder).collect())) == ranked(texts, items)


def test_odd_rows(spark):
    """Ties go by id, repeated ids take one place, and texts without terms match nothing."""
    texts = {k: "the Red fox " * (k % 4 + 1) + "jumps" * (k % 3) for k in range(12)} | {20: None, 21: " ?! ", 22: "fox", 23: "été"}
    rows = [(name, text, 1, "") for name, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, query int, rank string")
    items = {1: "red FOX fox", 2: "jumps", 3: None, 4: "unknown", 5: "ÉTÉ été"}
    table = spark.createDataFrame([(*x, 0) for x in items.items()], "item_id long, text string, score int")
    assert sorted(map(tuple, rank_documents(docs, table, 5).collect())) == ranked(texts, items, 5)
    twice = rank_documents(docs.union(docs.where("doc_id = 22")), table, 20).where("item_id = 1 AND doc_id = 22")
    assert twice.count() == 1
    assert rank_documents(docs.limit(0), table).count() == rank_documents(docs, table.limit(0)).count() == 0
