"""Find paragraphs that are nearly the same across a corpus, and drop all but one of each group.

Paragraphs are lines that hold a five-word shingle, and runs of shorter lines
that hold one together.  Those that agree in a MinHash band are candidates.
Candidates are searched for pairs whose exact Jaccard similarity over
five-word shingles reaches the threshold, and such pairs are joined to
components.  The first paragraph of a component stays.

With two rows a band and 17 bands, paragraphs at the threshold of 0.8 miss
each other in all bands with a probability below 1e-7.  Longer bands would need
more keys for that, which is what the search keeps on disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.bytetext import slices
from statlane.llm.graph import components
from statlane.llm.jaccard_join import found_links, search_routes
from statlane.llm.shingles import WIDTH, band_keys, shingle_hashes
from statlane.llm.storage import stored
from statlane.session import read_table

BANDS, ROWS = 17, 2

#: A set of so few shingles reaches the threshold with equal sets only, and these agree in every band.
FEW = 3


def paragraphs_of(text: bytes) -> Iterator[tuple[list[int], int, bytes]]:
    """Line numbers, number of words and text of each paragraph.

    Blank lines belong to none and do not end a run of short lines.
    """
    run: list[tuple[int, int, bytes]] = []

    def joined() -> Iterator[tuple[list[int], int, bytes]]:
        words = sum(n for _, n, _ in run)
        if words >= WIDTH:
            yield [k for k, _, _ in run], words, b"\n".join(line for _, _, line in run)
        run.clear()

    for k, line in enumerate(text.split(b"\n")):
        words = len(line.split())
        if words >= WIDTH:
            yield from joined()
            yield [k], words, line
        elif words:
            run.append((k, words, line))
    yield from joined()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its paragraphs, one a row."""
    for batch in batches:
        for start, _, data, offsets in slices(batch.column(1)):
            rows, lines, words, texts = [], [], [], []
            for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), start):
                for numbers, n, text in paragraphs_of(data[a:b].tobytes()):
                    rows.append(row)
                    lines.append(numbers)
                    words.append(n)
                    texts.append(text)
            yield pa.record_batch({
                "id": batch.column(0).take(pa.array(rows, pa.int64())), "lines": pa.array(lines, pa.list_(pa.int32())),
                "words": pa.array(words, pa.int32()), "text": pa.array(texts, pa.binary()),
            })


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its band keys."""
    for batch in batches:
        for start, stop, data, offsets in slices(batch.column(batch.num_columns - 1)):
            hashes, at = shingle_hashes(data, offsets)
            keys = band_keys(hashes, at, BANDS, ROWS)  # no paragraph is without words
            n_keys = np.where(np.diff(at) <= FEW, 1, BANDS)
            ends = np.concatenate([[0], np.cumsum(n_keys)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(ends, keys[np.arange(BANDS) < n_keys[:, None]])
            kept = batch.slice(start, stop - start).columns[:-1]
            yield pa.RecordBatch.from_arrays([*kept, bands], [*batch.schema.names[:-1], "bands"])


def paragraph_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All paragraphs: ``id, line`` (its first, from 0), ``lines, words, paragraph`` (key of its text) and ``component``.

    Paragraphs of one component are near copies of one another or joined by
    such; a null component means that a paragraph is like no other.  Null and
    empty texts have no paragraphs.  Neither have fewer than five words
    that stand alone between longer lines: they hold no shingle to compare.
    Rows that repeat an id or a text are documents of their own.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    # Candidates go by short names.
    cut = docs.mapInArrow(_cut, f"id {kind}, lines array<int>, words int, text binary").withColumn("node", F.xxhash64("text"))
    paragraphs = stored(cut.select("id", "lines", "words", F.md5("text").alias("paragraph")), "paragraphs")

    # Equal paragraphs are one from here on, however often a line stands in the corpus.
    sketches = stored(
        cut.select("node", "words", "text").mapInArrow(_with_bands, "node bigint, words int, bands array<bigint>")
        .groupBy("node").agg(F.max("words").alias("n_shingles"), F.first("bands").alias("bands")),
        "paragraph-bands",
    )

    # Few keys are shared, so their table is written first: Spark then knows its size when it plans the join.
    keys = sketches.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    near = components(keys.join(stored(shared.drop("last"), "shared-bands"), "key").select("node", "first"), "node", "first")
    members = stored(near.union(near.select("component", "component").distinct()), "candidates")
    routed = stored(search_routes(members.join(sketches.drop("bands"), "node")), "routes")
    texts = (
        cut.select("text", "node").join(members, "node", "left_semi")
        .groupBy(F.md5("text").alias("id")).agg(F.first("text").alias("text"), F.first("node").alias("node"))
    )
    linked = components(found_links(texts.join(routed, "node"), 80), "a", "b")
    linked = linked.union(linked.select("component", "component").distinct())
    return (
        paragraphs.join(linked.withColumnRenamed("node", "paragraph"), "paragraph", "left")
        .select("id", F.col("lines")[0].alias("line"), "lines", "words", "paragraph", "component")
    )


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its paragraphs repeat others, and which ones go.

    A group's paragraph in the document with the smallest id stays, and within
    it the first line.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = paragraph_groups(docs).withColumn("group", F.coalesce("component", "paragraph"))
    kept = found.groupBy("group").agg(F.min(F.struct("id", "line")).alias("kept"), F.count("*").alias("members"))
    repeats = found.join(kept.where("members > 1"), "group")
    gone = F.struct("id", "line") != F.col("kept")
    per_document = repeats.groupBy("id").agg(
        F.count("*").alias("n_repeated"),
        F.sum(gone.cast("long")).alias("n_removed"),
        F.array_sort(F.flatten(F.collect_list(F.when(gone, F.col("lines"))))).alias("removed_lines"),
    )
    return docs.select("doc_id").join(per_document, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )
