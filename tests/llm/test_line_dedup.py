"""Removal of repeated lines against a dictionary of all lines."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from statlane.llm.line_dedup import LineIndex, drop_repeated_lines, unrepeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def kept_lines(texts: dict[int, str | None]) -> dict[int, list[str]]:
    owner: dict[str, int] = {}
    for name in sorted(texts):
        for line in (texts[name] or "").split("\n"):
            owner.setdefault(key(line), name)
    return {
        name: [line for line in (text or "").split("\n") if len(key(line)) < 10 or owner[key(line)] == name]
        for name, text in texts.items()
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lines_of_a_corpus(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    wanted = {}
    for name, lines in kept_lines(texts).items():
        n = (texts[name] or "").count("\n") + 1
        wanted[name] = (n, n - len(lines), hashlib.sha256("\n".join(lines).encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in unrepeated_lines(spark, folder).collect()} == wanted


def test_batches_meet_all_earlier_lines(spark, tmp_path):
    """Eleven batches, merged twice on the way, with the index opened anew for each."""
    common, texts = "The same footer", {}
    for k in range(22):
        texts[k] = f"Line number {k // 3} \n{common.upper() if k % 2 else common}\nshort\nshort\nonly in {k:010d}\nÉtage {k // 5} droite"
    found = {}
    for batch in range(11):
        index = LineIndex(spark, str(tmp_path / "index"))
        docs = spark.createDataFrame([(k, texts[k]) for k in (2 * batch, 2 * batch + 1)], "doc_id long, text string")
        found |= {r["doc_id"]: r["text"].split("\n") for r in drop_repeated_lines(docs, index).collect()}
        assert len(index.runs) <= 6
    assert found == kept_lines(texts)


def test_odd_rows(spark, tmp_path):
    """Repeated rows count as one document, rows without an id stay, clashing columns do no harm."""
    rows = [(1, "a repeated line\nx"), (1, "a repeated line\nx"), (2, "A repeated line\r\nx"), (None, "a repeated line"), (3, None), (4, ""), (1, "another repeated line\na repeated line"), (5, "another repeated line")]
    docs = spark.createDataFrame([(a, b, 7, 8) for a, b in rows], "doc_id long, text string, line int, id int")
    left = drop_repeated_lines(docs, LineIndex(spark, str(tmp_path / "index")), batches=3)
    assert left.columns == ["doc_id", "line", "id", "text", "n_lines", "n_dropped"]
    found = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in left.collect()), key=str)
    expected = [(a, b, (b or "").count("\n") + 1, 0) for a, b in rows if a not in (2, 5)] + [(2, "x", 2, 1), (5, "", 1, 1)]
    assert found == sorted(expected, key=str)
    empty = drop_repeated_lines(docs.where(F.lit(False)), LineIndex(spark, str(tmp_path / "other")))
    assert empty.count() == 0
