"""Operators on small tables with nulls, empty texts, repeated rows and extra columns."""

from __future__ import annotations

import os
import random

import pytest

from statlane.llm import chat, decontaminate, jaccard_join, packing, paragraph_dedup, storage, suffix_dedup, token_store

LONG = " ".join(f"word{k}" for k in range(200))
OTHER = " ".join(f"term{k}" for k in range(200))


@pytest.fixture(scope="module")
def docs(spark):
    # Made up for the test; the columns behind the text clash with names that the operators use.
    rows = [(1, LONG), (2, LONG + " end"), (3, OTHER), (4, None), (5, ""), (6, "  \n"), (7, LONG), (7, LONG), (None, OTHER), (8, "short")]
    return spark.createDataFrame([(a, b, "x", 0) for a, b in rows], "doc_id long, text string, node string, component int")


def test_compressed_texts_come_back(docs):
    odd = docs.select("text").union(docs.sparkSession.createDataFrame([("na\u00efve \U0001f600\x00",)], "text string"))
    assert odd.where(~storage.expanded(storage.compressed("text")).eqNullSafe(odd["text"])).count() == 0


def test_near_duplicates(docs):
    found = {(r["doc_id"], r["component_id"]) for r in jaccard_join.link_documents(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 1), (None, None), (8, 8)}
    assert jaccard_join.link_documents(docs.limit(0)).count() == 0


def test_repeated_passages(docs):
    left = {r["kept"].decode(): r["n_removed"] for r in suffix_dedup.repeats_removed(docs).collect()}
    assert left == {"": max(len(LONG), len(OTHER)), " end": len(LONG)} and len(LONG) == len(OTHER)
    assert suffix_dedup.repeats_removed(docs.limit(0)).count() == 0


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(1, "Word3, word4 word5 word6 word7 word8 word9 word10 word11 WORD12!"), (2, "short"), (3, None)], "item_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in decontaminate.without_benchmark(docs, items).collect()) == [0, 3, 4, 5, 6]
    assert decontaminate.without_benchmark(docs, items.limit(0)).count() == docs.count()


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", "<|user|>hi<|/|>"), (1, 1, "assistant", "a<||b<"), (1, 2, "odd|>/%", None), (2, 0, "user", "<|"), (3, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat.chat_examples(table).selectExpr("conv_id", "example", "concat(prompt, coalesce(target, '')) AS f", "target")
    rows = rows.select("conv_id", "example", chat.read_turns(rows["f"]).alias("turns"), chat.read_target(rows["target"]).alias("reply")).collect()
    found = {(r["conv_id"], r["example"]): ([(t["role"], t["text"]) for t in r["turns"]], r["reply"]) for r in rows}
    first = [("user", "<|user|>hi<|/|>"), ("assistant", "a<||b<")]
    assert found == {
        (1, 0): (first, "a<||b<"), (1, 1): ([*first, ("odd|>/%", "")], None), (2, 0): ([("user", "<|")], None), (3, 0): ([("assistant", "")], ""),
    }


def test_packing_keeps_every_row(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, end_id=2, size=64).collect()
    assert sum(r["piece"] == 0 for r in rows) == docs.count()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)


def test_stored_documents_are_read_by_id(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK", 300)
    folder = str(tmp_path / "store")
    token_store.write_store(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    assert spark.read.parquet(folder).count() > 2
    stored = sorted(token_store.read_store(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["start"] for r in stored] == [sum(len(r["ids"]) for r in stored[:k]) for k in range(len(stored))]
    everything = [(r["doc_id"], r["ids"]) for r in stored]
    for wanted in ([7], [1, 5, 8, 99, None], range(100), [99], []):
        found = [(r["doc_id"], r["ids"]) for r in token_store.read_documents(spark, folder, wanted).collect()]
        assert sorted(found) == sorted(x for x in everything if x[0] is not None and x[0] in wanted)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = token_store.read_documents(spark, folder, [7])._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(last_id,7)" in plan


def test_near_paragraphs(docs):
    found = {(r["id"], r["component"] is not None) for r in paragraph_dedup.paragraph_groups(docs).collect()}
    assert found == {(1, True), (2, True), (7, True), (3, False), (None, False)}


def test_short_lines_are_paragraphs(spark):
    """Lines of five words are compared alone, shorter ones together with their neighbours."""
    texts = [
        "one two three four five\n" + LONG + "\nRed\n\ngreen blue\nwhite black grey", "alone\nOne two three four  five\nalone",
        OTHER + "\nRed\ngreen blue\nwhite black grey\n" + OTHER + " end\nalone", "one two three four six",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = paragraph_dedup.paragraph_groups(table).collect()
    names = {(r["id"], *r["lines"]): r["component"] for r in rows}
    assert set(names) == {(0, 0), (0, 1), (0, 2, 4, 5), (1, 1), (2, 0), (2, 1, 2, 3), (2, 4), (3, 0)}
    assert names[0, 0] == names[1, 1] is not None and names[2, 0] == names[2, 4] is not None
    assert names[3, 0] is None and names[0, 1] is None
    assert len({r["component"] or r["paragraph"] for r in rows if len(r["lines"]) == 3}) == 1


def test_near_paragraphs_match_all_pairs(spark, monkeypatch):
    """Groups that are cut into many blocks still hold every link that comparing all pairs finds."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 300)
    rng = random.Random(5)
    bases = [[f"w{rng.randrange(400)}" for _ in range(60)] for _ in range(6)]
    lines = []
    for k in range(90):
        words = list(bases[k % 6])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = f"x{rng.randrange(9)}"
        lines.append(" ".join(words))
    sets = [{tuple(line.split()[i : i + 5]) for i in range(56)} for line in lines]
    group = list(range(90))
    for a in range(90):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    table = spark.createDataFrame([(k, "\n".join(lines[3 * k : 3 * k + 3])) for k in range(30)], "doc_id long, text string")
    named = {3 * r["id"] + r["line"]: r["component"] for r in paragraph_dedup.paragraph_groups(table).collect()}
    alone = {k for k in range(90) if group.count(group[k]) == 1 and lines.count(lines[k]) == 1}
    assert {k for k, name in named.items() if name is None} == alone
    pairs = {(group[k], named[k]) for k in set(range(90)) - alone}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
