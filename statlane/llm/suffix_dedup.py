"""Remove long passages that occur more than once in a corpus, found with suffix arrays.

A byte goes if a string of ``window`` bytes around it also starts anywhere
else, in the same text or another.  The work is cut into shards that a task
can hold:

1. Each window is named by the smallest hash of the short strings in it.
   Equal windows have equal names, so only windows whose name occurs twice
   can repeat, and all windows of a name go to the same shard.
2. A shard sorts the suffixes of its text (Larsson-Sadakane doubling) and
   takes the common prefix of neighbours (Kasai).  Neighbours that share a
   whole window are repeats.
3. A name with very many windows is spread over several shards.  These
   exchange their sorted lists of distinct windows in ranges, and the lists
   of a range are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.bytetext import packed, slices, span_hashes
from statlane.llm.storage import stored
from statlane.session import read_table

#: Bytes of the short strings whose smallest hash names a window.
NAMING = 48

#: Stretches of text with the same name that one shard takes.
SPREAD = 3000

#: Bytes of text in one suffix array.
SHARD = 1 << 20


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in sorted order, and the first eight bytes at each position."""
    n = len(text)
    wide = np.zeros(n + 8, np.uint64)
    wide[:n] = text
    for step in (1, 2, 4):
        wide[:-step] = (wide[:-step] << np.uint64(8 * step)) | wide[step:]
    order = np.argsort(wide[:n])
    group = np.zeros(n, np.int64)  # where the group of equal prefixes begins that holds a suffix

    def regroup(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        fresh = np.ones(len(slots), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        group[order[slots]] = slots[fresh][np.cumsum(fresh) - 1]
        alone = fresh.copy()
        alone[:-1] &= fresh[1:]
        return slots[~alone]

    unsorted, depth = regroup(np.arange(n), wide[order]), 8
    while len(unsorted):
        suffix = order[unsorted]
        after = suffix + depth
        behind = np.where(after < n, group[np.minimum(after, n - 1)] + n, n - 1 - suffix)  # past the end: shortest first
        keys = (group[suffix] << 32) | behind
        again = np.argsort(keys)
        order[unsorted] = suffix[again]
        unsorted, depth = regroup(unsorted, keys[again]), 2 * depth
    return order, wide


def common_prefixes(order: np.ndarray, wide: np.ndarray, most: int, lane: int = 128) -> np.ndarray:
    """Length that each suffix shares with its neighbour before it in ``order``, up to about ``most``.

    Kasai's walk in text order, where the shared length falls by one at most
    from one position to the next, in many lanes side by side.
    """
    n = len(order)
    slot = np.empty(n, np.int64)
    slot[order] = np.arange(n)
    shared = np.zeros(n, np.int64)
    heads = np.arange(0, n, lane)
    length = np.zeros(len(heads), np.int64)
    wide = np.concatenate([wide, np.zeros(most + 16, np.uint64)])
    for step in range(min(lane, n)):
        here = heads + step
        if here[-1] >= n:
            heads, length, here = heads[:-1], length[:-1], here[:-1]
        place = slot[here]
        before = order[place - 1]
        length = np.maximum(length - 1, 0)
        room = n - np.maximum(here, before)
        left = np.arange(len(here))
        while len(left):
            done = length[left]
            differ = wide[here[left] + done] ^ wide[before[left] + done]
            # Clearing the bit below the highest keeps the rounding to a float from reaching the next power of two.
            bits = np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]
            done += (64 - bits) >> 3
            length[left] = done
            left = left[(differ == 0) & (done < most) & (done < room[left])]
        length = np.minimum(length, room)
        length[place == 0] = 0
        shared[here] = length
    return shared[order]


def repeated_windows(text: np.ndarray, copies: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Mark the windows that occur twice or more.

    ``copies`` says how often the window at each position counts, 0 where
    none begins.  The second array marks one window of each kind.
    """
    order, wide = suffix_array(text)
    begins = common_prefixes(order, wide, window) < window
    kind = np.cumsum(begins) - 1
    held = copies[order]
    total = np.bincount(kind, held)
    repeated = np.zeros(len(text), bool)
    repeated[order] = (total[kind] > 1) & (held > 0)
    some = np.flatnonzero(held)
    one = np.zeros(len(text), bool)
    one[order[some[np.unique(kind[some], return_index=True)[1]]]] = True
    return repeated, one


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _namer(window: int):
    """Names of all windows of each text, as stretches of neighbouring windows with the same name."""
    reach = window - NAMING + 1

    def places(hashes: np.ndarray, names: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How many short strings within each stretch have its name: several where a text repeats itself."""
        known, name = np.unique(names, return_inverse=True)
        small = np.flatnonzero(hashes <= known[-1])
        small = small[np.isin(hashes[small], known)]
        spots = np.sort(np.searchsorted(known, hashes[small]) * len(hashes) + small)
        first = name * len(hashes) + starts
        return np.searchsorted(spots, first + counts + reach - 1) - np.searchsorted(spots, first)

    def name(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        n = len(data) - NAMING + 1
        long = np.diff(offsets) >= window
        if not long.any():
            none = np.zeros(0, np.int64)
            return none, none, none.view(np.uint64), none
        at = np.arange(n)
        hashes = np.full(-(-n // reach) * reach, np.iinfo(np.uint64).max)
        hashes[:n] = span_hashes(data, at, at + NAMING)
        blocks = hashes.reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(back[: n - reach + 1], ahead[reach - 1 : n])
        inside = np.zeros(len(data) + 1, np.int32)
        inside[offsets[:-1][long]] += 1
        inside[offsets[1:][long] - window + 1] -= 1
        inside = np.cumsum(inside[: len(least)]) > 0
        fresh = inside.copy()
        fresh[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
        fresh[offsets[:-1][long]] = True
        starts = np.flatnonzero(fresh)
        ends = np.concatenate([starts[1:], [len(data)]])
        text = np.searchsorted(offsets, starts, "right") - 1
        counts = np.minimum(ends, offsets[text + 1] - window + 1) - starts
        return starts, counts, least[starts], places(hashes[:n], least[starts], starts, counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in slices(batch.column(1)):
                starts, counts, names, times = name(data, offsets)
                cut = np.searchsorted(starts, offsets).astype(np.int32)
                rebased = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
                yield pa.record_batch({
                    "text_key": batch.column(0)[start:stop],
                    "names": pa.ListArray.from_arrays(cut, names.view(np.int64)),
                    "starts": pa.ListArray.from_arrays(cut, rebased.astype(np.int32)),
                    "windows": pa.ListArray.from_arrays(cut, counts.astype(np.int32)),
                    "places": pa.ListArray.from_arrays(cut, np.minimum(times, 2).astype(np.int32)),
                })

    return run


_FOUND = (
    "text_key binary, starts array<int>, ends array<int>, "
    "name bigint, part int, prints array<bigint>, keys array<binary>, places array<int>"
)


def _sharder(window: int):
    """Search each shard; report repeated spans, and windows that other shards of a name may hold."""

    def search(rows: list[tuple]) -> Iterator[dict]:
        alike: dict[tuple, list] = {}  # equal stretches enter the suffix array once, with their count
        for key, copies, name, shards, start, stretch in rows:
            alike.setdefault((name, shards, stretch), []).append((key, copies, start))
        text = np.frombuffer(b"".join(stretch for _, _, stretch in alike), np.uint8)
        sizes = np.array([len(stretch) for _, _, stretch in alike])
        heads = np.cumsum(sizes) - sizes
        copies = np.zeros(len(text), np.int64)
        for head, size, owners in zip(heads, sizes, alike.values()):
            copies[head : head + size - window + 1] = sum(n for _, n, _ in owners)
        repeated, one = repeated_windows(text, copies, window)
        for (name, shards, _), owners, head, size in zip(alike, alike.values(), heads, sizes):
            starts, ends = _runs(repeated[head : head + size - window + 1])
            if len(starts):
                for key, _, start in owners:
                    yield {"text_key": key, "starts": starts + start, "ends": ends + start + window - 1}
            if shards > 1:
                places = np.flatnonzero(one[head : head + size - window + 1])
                if len(places):
                    prints = span_hashes(text[head : head + size], places, places + window)
                    yield {"name": name, "shards": shards, "prints": prints, "places": places + owners[0][2],
                           "key": owners[0][0], "open": ~repeated[head + places]}

    def listed(rows: Iterator[dict]) -> Iterator[dict]:
        """Gather the open windows of a name into one sorted list for each range of hashes."""
        by_name: dict[int, list] = {}
        for row in rows:
            if "name" in row:
                by_name.setdefault(row["name"], []).append(row)
            else:
                yield row
        for name, found in by_name.items():
            prints = np.concatenate([x["prints"] for x in found])
            order = np.argsort(prints)
            prints = prints[order]
            places = np.concatenate([x["places"] for x in found])[order]
            keys = np.repeat(np.arange(len(found)), [len(x["prints"]) for x in found])[order]
            keys = np.where(np.concatenate([x["open"] for x in found])[order], keys, -1)
            shards = found[0]["shards"]
            bounds = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
            cuts = [0, *np.searchsorted(prints, bounds), len(prints)]
            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    yield {"name": name, "part": part, "prints": prints[a:b].view(np.int64), "places": places[a:b],
                           "keys": [found[k]["key"] if k >= 0 else None for k in keys[a:b]]}

    def table(rows: Iterator[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(list(rows), schema)

    schema = pa.schema([
        ("text_key", pa.binary()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
        ("name", pa.int64()), ("part", pa.int32()), ("prints", pa.list_(pa.int64())),
        ("keys", pa.list_(pa.binary())), ("places", pa.list_(pa.int32())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held, last = 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held >= SHARD and (row[2], row[6]) != last:
                    yield table(listed(search(rows)))
                    rows, held = [], 0
                last = (row[2], row[6])
                rows.append(row[:6])
                held += len(row[5])
        if rows:
            yield table(listed(search(rows)))

    return run


def _merger(window: int):
    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        """Windows of one range of hashes that lie in more than one shard's list."""
        everything = np.sort(np.concatenate(lists["prints"].to_list()))
        keys, starts = [], []
        for prints, owners, places in zip(lists["prints"], lists["keys"], lists["places"]):
            times = np.searchsorted(everything, prints, "right") - np.searchsorted(everything, prints)
            for k in np.flatnonzero(times > 1):
                if owners[k] is not None:
                    keys.append(owners[k])
                    starts.append(places[k])
        return pd.DataFrame({"text_key": keys, "start": starts, "end": [x + window for x in starts]})

    return merge


def _cutter(whole_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take the spans out of each text."""
        for batch in batches:
            data, offsets = packed(batch.column(1))
            kept, removed, spans = [], [], []
            for k, (starts, ends) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                text = data[offsets[k] : offsets[k + 1]]
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, np.concatenate(starts).astype(np.int64), 1)
                np.add.at(depth, np.concatenate(ends).astype(np.int64), -1)
                gone = np.cumsum(depth[:-1]) > 0
                if whole_characters:
                    character = np.cumsum((text & 0xC0) != 0x80)  # all but a character's first byte begin with bits 10
                    gone = (np.bincount(character, gone) > 0)[character]
                kept.append(text[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(len(_runs(gone)[0]))
            yield pa.record_batch({
                "text_key": batch.column(0), "kept": pa.array(kept, pa.binary()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
            })

    return cut


def text_key(column: str):
    """128-bit key of a text; equal texts have equal keys, and a null counts as an empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit(""))))


def repeats_removed(
    docs: DataFrame, text_col: str = "text", window: int = 400, whole_characters: bool = False
) -> DataFrame:
    """What is left of each text of ``docs`` that holds repeated passages.

    Texts count as UTF-8 bytes, and matches never cross rows.  Returns one
    row per distinct text with a repeated passage: ``text_key`` (see
    ``text_key``), ``kept`` (the remaining bytes, which may begin or end
    inside a character), ``n_removed`` and ``n_spans``.  With
    ``whole_characters``, a character that a passage's edge cuts through goes
    as a whole, so that ``kept`` is text again.  A text that occurs in
    two rows repeats as a whole if it has ``window`` bytes.  Null, empty and
    shorter texts never appear.  No other column is looked at.
    """
    texts = docs.select(text_key(text_col).alias("text_key"), F.col(text_col).alias("text")).where(
        F.octet_length("text") >= window
    )
    named = stored(
        texts.mapInArrow(
            _namer(window),
            "text_key binary, names array<bigint>, starts array<int>, windows array<int>, places array<int>",
        ),
        "window-names",
    )
    stretches = named.select("text_key", F.inline(F.arrays_zip("names", "starts", "windows", "places")))
    shared = stretches.groupBy("names").agg(F.sum("places").alias("times")).where("times > 1")
    wanted = (
        stretches.join(shared, "names")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("names", "times", "starts", "windows")).alias("stretches"))
    )
    once = texts.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    holders = stored(once.join(wanted, "text_key"), "texts-with-shared-windows")

    shards = F.ceil(F.col("times") / SPREAD).cast("int")
    cut = (
        "inline(transform(stretches, s -> struct(s.names AS name, s.times AS times, s.starts AS start, "
        f"substring(CAST(text AS BINARY), s.starts + 1, s.windows + {window - 1}) AS stretch)))"
    )
    found = stored(
        holders.select("text_key", "copies", F.expr(cut))
        .select("text_key", "copies", "name", shards.alias("shards"), "start", "stretch",
                F.pmod(F.xxhash64("text_key"), shards).cast("int").alias("shard"))
        .repartition("name", "shard")
        .sortWithinPartitions("name", "shard")
        .mapInArrow(_sharder(window), _FOUND),
        "repeated-windows",
    )
    merged = (
        found.where("name IS NOT NULL")
        .groupBy("name", "part")
        .applyInPandas(_merger(window), "text_key binary, start int, end int")
        .select("text_key", F.array("start").alias("starts"), F.array("end").alias("ends"))
    )
    spans = (
        found.where("text_key IS NOT NULL").select("text_key", "starts", "ends").union(merged)
        .groupBy("text_key")
        .agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))
    )
    return (
        holders.select("text_key", "text").join(spans, "text_key")
        .mapInArrow(_cutter(whole_characters), "text_key binary, kept binary, n_removed bigint, n_spans bigint")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere in the corpus, and a digest of what is left."""
    docs = read_table(spark, folder, "documents")
    left = repeats_removed(docs).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("digest"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", text_key("text").alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("whole"),
    )
    return rows.join(left, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("digest", "whole").alias("kept_sha256"),
    )
