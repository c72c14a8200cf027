"""Rank documents for a set of queries by weighted term matches, through bit-sliced signatures.

Every document sets a few bits of a Bloom signature for each of its terms, and
more for terms that occur often.  Signatures of many documents are stored as
slices: one bitmap over the documents for each bit.  The slices of a term,
ANDed, show all documents that hold it and a few that do not, so that the
weighted sum of the terms' bitmaps is never below a document's true score.

A search reads the texts of a few promising documents first.  Their exact
scores give a bar that the best documents of all must reach, and every document
whose upper bound reaches it is scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlane.llm.bytetext import LOWER, mixed, packed, slices, span_hashes, words
from statlane.llm.storage import stored
from statlane.session import read_table

#: Bytes of terms: letters and digits of ASCII, and everything beyond ASCII.
_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Signatures tell apart how often a term occurs: at least so many times.
LEVELS = np.array([1, 2, 3, 5, 9])
PROBES, BITS_PER_ENTRY = 6, 8

#: Bits in one stored block of slices; short signatures share it with more documents.
BLOCK_BITS = 1 << 23

#: Terms of the queries that are searched at once.
QUERY_TERMS = 100_000


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of each text, A-Z lower-cased, and each text's first term."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets, _TERM)
    return span_hashes(data, starts, ends), first


def _places(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """Bits that a term sets at a level: one row for each probe."""
    hashes = mixed(terms + np.uint64(level + 1))
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes + np.arange(PROBES, dtype=np.uint64)[:, None] * step) & np.uint64(width - 1)).astype(np.int64)


def _block(width: int, held: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    bits = np.zeros((width, -(-len(held) // 8) * 8), bool)
    for k, (_, _, terms, times) in enumerate(held):
        for level, least in enumerate(LEVELS):
            bits[_places(terms[times >= least], level, width), k] = True
    terms, documents = np.unique(np.concatenate([h[2] for h in held]), return_counts=True)
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    return pa.record_batch({
        "width": pa.array([width], pa.int32()), "ids": one([h[0] for h in held], kind), "lengths": one([h[1] for h in held], pa.int64()),
        "slices": pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
        "terms": one(terms.view(np.int64), pa.int64()), "documents": one(documents, pa.int64()),
    })


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, list[tuple]] = {}
    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for start, stop, data, offsets in slices(batch.column(1)):
            hashes, first = term_hashes(data, offsets)
            for name, a, b in zip(batch.column(0)[start:stop].to_pylist(), first[:-1], first[1:]):
                if a == b:
                    continue
                terms, times = np.unique(hashes[a:b], return_counts=True)
                entries = int(sum((times >= least).sum() for least in LEVELS))
                width = max(256, 1 << (BITS_PER_ENTRY * entries - 1).bit_length())
                held = waiting.setdefault(width, [])
                held.append((name, int(b - a), terms, times))
                if len(held) * width >= BLOCK_BITS:
                    yield _block(width, waiting.pop(width), kind)
    for width, held in waiting.items():
        yield _block(width, held, kind)


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index of ``docs``: blocks of bit slices, with the documents' lengths and their terms' counts.

    A text without terms is in no block.  The index serves any queries.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return stored(docs.select(id_col, text_col).mapInArrow(
        _sign, f"width int, ids array<{kind}>, lengths array<bigint>, slices binary, terms array<bigint>, documents array<bigint>"
    ), "signatures")


@dataclass
class Queries:
    """Some queries: their terms' hashes (sorted) and weights, and per query the places and repeats of its terms."""

    names: list
    terms: np.ndarray
    weights: np.ndarray
    held: list[tuple[np.ndarray, np.ndarray]]
    documents: int = 0
    length: int = 1

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How strongly a document's length counts against it, in hundredths."""
        return 75 + 25 * lengths * self.documents // self.length


def _gain(times: np.ndarray | int, damping: np.ndarray) -> np.ndarray:
    """What a term that occurs so many times adds to the score, before its weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


def _queries(names: list, texts: list[str]) -> Queries:
    hashes, first = term_hashes(*packed(pa.array(texts, pa.string())))
    terms, place = np.unique(hashes, return_inverse=True)
    held = [np.unique(place[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
    return Queries(names, terms, np.zeros(len(terms), np.int64), held)


def _weigh(queries: Queries, index: DataFrame) -> None:
    """Set the terms' weights from the number of documents that hold them."""
    asked = index.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(asked.value), np.int64)
        for batch in batches:
            terms = batch.column(0).flatten().to_numpy().view(np.uint64)
            place = np.minimum(np.searchsorted(asked.value, terms), len(found) - 1)
            hit = asked.value[place] == terms
            np.add.at(found, place[hit], batch.column(1).flatten().to_numpy()[hit])
        some = np.flatnonzero(found)
        yield pa.record_batch({"place": some, "documents": found[some]})

    rows = index.select("terms", "documents").mapInArrow(count, "place bigint, documents bigint")
    totals = rows.groupBy("place").agg(F.sum("documents").alias("documents")).toArrow()
    holding = np.zeros(len(queries.terms), np.int64)
    holding[totals["place"].to_numpy()] = totals["documents"].to_numpy()
    n = queries.documents
    queries.weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def _upper_bounds(queries: Queries, width: int, lengths: np.ndarray, data: bytes) -> Iterator[np.ndarray]:
    """For each query, a score that no document of a block exceeds."""
    rows = np.frombuffer(data, np.uint8).reshape(width, -1)
    damping = queries.damping(lengths)
    places = [_places(queries.terms, level, width) for level in range(len(LEVELS))]
    most = [*(_gain(int(least) - 1, damping) for least in LEVELS[1:]), np.full(len(lengths), 1_000_000)]
    steps = np.diff(most, axis=0, prepend=0).astype(float)
    for place, times in queries.held:
        weights = (queries.weights[place] * times).astype(float)  # sums stay below 2 ** 53 and are exact
        total = np.zeros(len(lengths))
        present: np.ndarray | int = 0xFF
        for probes, step in zip(places, steps):
            present = present & np.bitwise_and.reduce([rows[probe[place]] for probe in probes])
            some = present.any(axis=1)
            place, weights, present = place[some], weights[some], present[some]
            if not len(place):
                break
            total += step * (weights @ np.unpackbits(present, axis=1, count=len(lengths)))
        yield total


def _promising(sent, best: int):
    """Per task and query, the documents with the highest upper bounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = sent.value
        top: list[list[tuple]] = [[] for _ in queries.names]
        kind = pa.null()
        for batch in batches:
            kind = batch.column(1).type.value_type
            for row in range(len(batch)):
                width, ids, lengths, data = (column[row] for column in batch.columns)
                for k, bound in enumerate(_upper_bounds(queries, width.as_py(), lengths.values.to_numpy(), data.as_py())):
                    highest = np.argpartition(bound, -best)[-best:] if len(bound) > best else np.arange(len(bound))
                    more = [(float(bound[d]), ids.values[d].as_py()) for d in highest if bound[d] > 0 and ids.values[d].is_valid]
                    top[k] = sorted(top[k] + more, key=lambda x: -x[0])[:best]
        if kind != pa.null():
            found = [(k, bound, name) for k, some in enumerate(top) for bound, name in some]
            yield pa.record_batch({
                "query": pa.array([x[0] for x in found], pa.int32()), "bound": pa.array([x[1] for x in found], pa.float64()),
                "id": pa.array([x[2] for x in found], kind),
            })

    return run


def _reaching(sent, bars: np.ndarray):
    """Every document whose upper bound reaches a query's bar, with these queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = sent.value
        for batch in batches:
            for row in range(len(batch)):
                width, ids, lengths, data = (column[row] for column in batch.columns)
                bounds = _upper_bounds(queries, width.as_py(), lengths.values.to_numpy(), data.as_py())
                hits = [np.flatnonzero(bound >= bar) for bound, bar in zip(bounds, bars)]
                document = np.concatenate(hits)
                order = np.argsort(document, kind="stable")
                query = np.repeat(np.arange(len(hits), dtype=np.int32), [len(h) for h in hits])[order]
                some, first = np.unique(document[order], return_index=True)
                yield pa.record_batch({
                    "id": ids.values.take(pa.array(some)),
                    "queries": pa.ListArray.from_arrays(pa.array([*first, len(query)], pa.int32()), pa.array(query)),
                })

    return run


def _exact(sent):
    """Scores above 0 of documents (``id, text, queries``) for the queries that each names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = sent.value
        gains = np.zeros(len(queries.terms), np.int64)  # what each term adds to the score of the document at hand
        for batch in batches:
            for start, stop, data, offsets in slices(batch.column(1)):
                hashes, first = term_hashes(data, offsets)
                place = np.minimum(np.searchsorted(queries.terms, hashes), len(queries.terms) - 1)
                known = queries.terms[place] == hashes
                damping = queries.damping(np.diff(first))
                found: list[tuple] = []
                for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    held, times = np.unique(place[a:b][known[a:b]], return_counts=True)
                    gains[held] = queries.weights[held] * _gain(times, damping[row])
                    for query in batch.column(2)[start + row].as_py():
                        terms, repeats = queries.held[query]
                        if (score := int(gains[terms] @ repeats)) > 0:
                            found.append((query, start + row, score))
                    gains[held] = 0
                yield pa.record_batch({
                    "query": pa.array([x[0] for x in found], pa.int32()),
                    "id": batch.column(0).take(pa.array([x[1] for x in found], pa.int64())),
                    "score": pa.array([x[2] for x in found], pa.int64()),
                })

    return run


def _best(rows: DataFrame, order: list, best: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= best)


def _search(docs: DataFrame, index: DataFrame, queries: Queries, best: int) -> DataFrame:
    _weigh(queries, index)
    sent = docs.sparkSession.sparkContext.broadcast(queries)
    kind = docs.schema["id"].dataType.simpleString()
    blocks = index.select("width", "ids", "lengths", "slices")

    def scored(candidates: DataFrame) -> DataFrame:
        found = docs.join(candidates, "id").select("id", "text", "queries").mapInArrow(_exact(sent), f"query int, id {kind}, score bigint")
        return _best(found.groupBy("query", "id").agg(F.max("score").alias("score")), [F.desc("score"), "id"], best)

    first = blocks.mapInArrow(_promising(sent, best), f"query int, bound double, id {kind}")
    first = _best(first, [F.desc("bound"), "id"], best).groupBy("id").agg(F.collect_set("query").alias("queries"))
    bars = np.ones(len(queries.names))
    for row in scored(F.broadcast(first)).where(F.col("rank") == best).collect():  # one row for each query at most
        bars[row["query"]] = row["score"]
    reaching = blocks.mapInArrow(_reaching(sent, bars), f"id {kind}, queries array<int>")
    return scored(stored(reaching, "documents-to-score"))


def rank_documents(
    docs: DataFrame, items: DataFrame, best: int = 20,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text",
) -> DataFrame:
    """The ``best`` documents for each item: the item's id, ``rank`` (from 1), the document's id, ``score``.

    Documents score for each of an item's terms that they hold, repeats in the
    item included: more for rare terms and for terms that they repeat, less if
    they are long.  Those that score 0 are not listed; equal scores go by
    ascending id.  Statistics cover all documents that have terms.

    Texts that are null or without terms match nothing.  Rows that repeat a
    document's id take one place, with their best score; rows without an id
    count in the statistics only.  Rows that repeat an item's id are one item
    with the terms of all its different texts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = signatures(docs, "id")
    lengths = index.select(F.explode("lengths").alias("n")).agg(F.count("*"), F.sum("n")).first()
    texts = items.groupBy(F.col(item_col).alias("name")).agg(F.array_join(F.sort_array(F.collect_set(query_col)), "\n").alias("text"))
    kinds = f"{item_col} {items.schema[item_col].dataType.simpleString()}, rank int, {id_col} {docs.schema['id'].dataType.simpleString()}, score bigint"

    results, names, held, size = [], [], [], 0

    def search() -> None:
        queries = _queries(names, held)
        if not len(queries.terms) or not lengths[0]:
            return
        queries.documents, queries.length = lengths
        named = spark.createDataFrame(list(enumerate(names)), f"query int, name {items.schema[item_col].dataType.simpleString()}")
        found = _search(docs, index, queries, best).join(F.broadcast(named), "query")
        results.append(found.select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"))

    for row in texts.toLocalIterator():  # a bounded number of queries at a time
        names.append(row["name"])
        held.append(row["text"])
        size += len(row["text"]) // 2 + 1
        if size >= QUERY_TERMS:
            search()
            names, held, size = [], [], 0
    search()
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], kinds)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents of the corpus that best match each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
