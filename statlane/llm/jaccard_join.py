"""Join documents whose sets of five-word shingles overlap enough, by T-occurrence search.

Two documents link when their sets' Jaccard similarity reaches a threshold.
That fixes a least number T of shingles that a partner must share, so a
document's partners are those that occur T times in the inverted lists of
its shingles.  DivideSkip finds them: it merges the short lists only, where
a partner must still occur a few times, and probes the long lists by binary
search for the few documents that remain.

On a cluster the search runs in many small indexes.  MinHash bands decide
which documents must share an index: two documents at the threshold of 0.8
agree in none of the 52 keys with a probability of 1e-9, and unlike
documents seldom meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.bytetext import mixed, slices
from statlane.llm.graph import components
from statlane.llm.shingles import band_keys, shingle_hashes
from statlane.llm.storage import stored
from statlane.session import read_table

BANDS, ROWS = 52, 5

#: Shingles in one index.  A larger cluster is searched block against block.
BLOCK = 2_000_000


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop, data, offsets in slices(batch.column(1)):
            hashes, at = shingle_hashes(data, offsets)
            sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
            filled = np.diff(at) > 0
            keys = np.zeros((stop - start, BANDS), np.int64)
            if filled.any():
                keys[filled] = band_keys(hashes, at, BANDS, ROWS)
            yield pa.record_batch({
                "id": batch.column(0)[start:stop],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "set_b": np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "bands": pa.FixedSizeListArray.from_arrays(keys.ravel(), BANDS).cast(pa.list_(pa.int64())),
            })


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = x = parent[parent[x]]
    return x


def search(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between shingle sets (sorted, without repeats) that join all sets that belong together.

    Every pair that reaches ``percent`` is found or already joined through other links.
    """
    order = sorted((i for i, s in enumerate(sets) if len(s)), key=lambda i: len(sets[i]))
    if not order:
        return []
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    names, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    by_token = np.argsort(token, kind="stable")
    holder = np.repeat(np.arange(len(order)), sizes)[by_token]  # the inverted lists, end to end
    lists = np.zeros(len(names) + 1, np.int64)
    np.cumsum(np.bincount(token, minlength=len(names)), out=lists[1:])
    length = np.diff(lists)

    parent, links = list(range(len(order))), []
    for x, (end, size) in enumerate(zip(ends, sizes)):
        own = token[end - size : end]
        own = own[length[own] > 1]
        least = -(-percent * int(size) // 100)  # a smaller partner lies almost wholly in this set
        if len(own) < least:
            continue
        own = own[np.argsort(length[own], kind="stable")]
        skipped = int(least / (0.01 * np.log2(length[own[-1]]) + 1))
        short, long = own[: len(own) - skipped], np.sort(own[len(own) - skipped :])
        merged = np.concatenate([holder[lists[t] : lists[t + 1]] for t in short])
        found, times = np.unique(merged[merged < x], return_counts=True)
        enough = (times >= least - skipped) & (100 * sizes[found] >= percent * size)
        for y, shared in zip(found[enough][::-1].tolist(), times[enough][::-1].tolist()):
            a, b = _root(parent, x), _root(parent, y)
            if a == b:
                continue
            theirs = token[ends[y] - sizes[y] : ends[y]]
            at = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
            shared += int((theirs[at] == long).sum())
            if 100 * shared >= percent * (int(size) + int(sizes[y]) - shared):
                parent[a] = b
                links.append((order[x], order[y]))
    return links


def _searcher(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        sets: list[np.ndarray] = []
        last, held = None, 0

        def found() -> pa.RecordBatch:
            links = search(sets, percent)
            return pa.record_batch({
                "a": pa.array([ids[x] for x, _ in links], kind), "b": pa.array([ids[y] for _, y in links], kind)
            })

        for batch in batches:
            kind = batch.column(0).type
            for start, stop, data, offsets in slices(batch.column(1)):
                hashes, at = shingle_hashes(data, offsets)
                groups = batch.column(2)[start:stop].to_pylist()
                for k, (name, group) in enumerate(zip(batch.column(0)[start:stop].to_pylist(), groups)):
                    if group != last and held >= BLOCK:
                        yield found()
                        ids, sets, held = [], [], 0
                    last = group
                    ids.append(name)
                    sets.append(np.unique(hashes[at[k] : at[k + 1]]))
                    held += len(sets[-1])
        if ids:
            yield found()

    return run


def search_routes(members: DataFrame) -> DataFrame:
    """Deal candidate groups (``node, component, n_shingles``) to searches of bounded size.

    Returns ``node, route``.  A group of more than ``BLOCK`` shingles is cut
    into blocks, and any two of its blocks share a route.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(blocks, "component")
        .select("node", "component", block.alias("block"), other.alias("other"))
        .select("node", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("route"))
    )


def found_links(routed: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the texts (``id, text, route``) that share a route."""
    kind = routed.schema["id"].dataType.simpleString()
    dealt = routed.select("id", "text", "route").repartition("route").sortWithinPartitions("route")
    return dealt.mapInArrow(_searcher(percent), f"a {kind}, b {kind}")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are what stands between blanks, A-Z lower-cased.  Returns one row
    per row of ``docs``: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id it reaches over links, itself included.

    A null or blank text has no shingles and links with nothing.  Rows that
    repeat an id count as one document with the links of all of them; a row
    without an id gets a null component.  Other columns are not looked at.
    ``percent`` below 80 needs more bands than this module uses.
    """
    if percent < 80:
        raise ValueError("the candidate search holds for a similarity of 80 percent or more")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = stored(
        docs.mapInArrow(
            _sketch, f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
        ),
        "shingle-sketches",
    )
    named = sketches.where("id IS NOT NULL AND n_shingles > 0")

    # Equal sets are one class: its smallest id stands for it in the search.
    classes = named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("head"), F.first("bands").alias("bands"))
    copies = named.join(classes.drop("bands"), ["set_a", "set_b", "n_shingles"]).select("id", "head")

    keys = classes.select("head", F.posexplode("bands").alias("band", "key"))
    meeting = keys.groupBy("band", "key").agg(F.min("head").alias("first"), F.max("head").alias("last")).where("first < last")
    near = components(keys.join(meeting.drop("last"), ["band", "key"]).select("head", "first"), "head", "first")

    members = near.union(near.select("component", "component").distinct())
    weighted = members.join(classes.select(F.col("head").alias("node"), "n_shingles"), "node")
    routed = search_routes(weighted)
    links = found_links(docs.join(routed, docs["id"] == routed["node"]).select("id", "text", "route"), percent)
    linked = components(links.union(copies), "a", "b")
    return sketches.join(linked, sketches["id"] == linked["node"], "left").select(
        sketches["id"].alias(id_col), "n_shingles", F.coalesce("component", sketches["id"]).alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return link_documents(read_table(spark, folder, "documents"))
