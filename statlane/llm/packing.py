"""Pack tokenised documents into training sequences of a fixed length with hardly a gap.

Pieces of documents are packed by length alone.  For the longest piece left,
the packer looks up which lengths fill the rest of the sequence exactly, and
uses that combination as often as it has pieces.  Each task first joins the
pairs of its own documents that fill a sequence, which never costs one more
than needed.  The pieces without such a partner are gathered from all tasks.
There, two or three lengths may fill a rest, and what remains goes where it
fits best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.storage import stored
from statlane.llm.tokens import encoder, tokenizer_file
from statlane.session import read_table

#: Token ids that a task gathers before it packs them.
POOL = 1 << 23

#: Pieces without an exact complement that one task packs at the end.
REST = 200_000


def _pair(left: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Two lengths that are available and fill ``gap``, the longest possible first."""
    small = np.arange(1, gap // 2 + 1)
    fits = (left[small] > 0) & (left[gap - small] > 0)
    if gap % 2 == 0 and len(fits) and left[gap // 2] < 2:
        fits[-1] = False
    found = np.flatnonzero(fits)
    return (gap - int(small[found[0]]), int(small[found[0]])) if len(found) else None


def _filling(left: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """Up to ``most`` (one or three) available lengths that fill ``gap`` exactly."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)
    if most == 1:
        return None
    if pair := _pair(left, gap):
        return pair
    for first in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        left[first] -= 1
        pair = _pair(left, gap - first)
        left[first] += 1
        if pair:
            return first, *pair
    return None


def _exact(left: np.ndarray, most: int) -> list[tuple[tuple[int, ...], int]]:
    """Use up lengths that fill sequences exactly, the longest first."""
    size, chosen = len(left) - 1, []
    for longest in range(size, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = _filling(left, size - longest, most)
            left[longest] += 1
            if rest is None:
                break
            lengths, uses = np.unique([longest, *rest], return_counts=True)
            times = int((left[lengths] // uses).min())
            left[lengths] -= times * uses
            chosen.append(((longest, *rest), times))
    return chosen


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Use up all lengths: each gap takes the longest piece that fits."""
    chosen = []
    while left.any():
        lengths, gap = [], len(left) - 1
        while gap and left[: gap + 1].any():
            lengths.append(int(np.flatnonzero(left[: gap + 1])[-1]))
            left[lengths[-1]] -= 1
            gap -= lengths[-1]
        chosen.append((tuple(lengths), 1))
    return chosen


def combinations(counts: np.ndarray, to_the_end: bool) -> list[tuple[tuple[int, ...], int]]:
    """Choose which lengths share a sequence: (lengths, number of such sequences).

    ``counts`` holds the number of pieces of each length, from 0 to the length
    of a sequence.  Without ``to_the_end`` only pairs that fill a sequence are
    chosen.  With it all pieces are, by exact fillings and then best fit or by
    best fit alone, whichever takes fewer sequences.
    """
    left = counts.copy()
    pairs = _exact(left, 1)
    if not to_the_end:
        return pairs
    rest = left.copy()
    plans = [_best_fit(left.copy()), _exact(rest, 3) + _best_fit(rest)]
    return pairs + min(plans, key=lambda plan: sum(times for _, times in plan))


def place(lengths: np.ndarray, size: int, to_the_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; -1 for pieces that are left out."""
    by_length = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=size + 1)
    following = np.cumsum(counts) - counts
    sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64)
    used = 0
    for chosen, times in combinations(counts, to_the_end):
        at = 0
        for length in chosen:
            pieces = by_length[following[length] : following[length] + times]
            following[length] += times
            sequence[pieces], offset[pieces] = used + np.arange(times), at
            at += length
        used += times
    return sequence, offset


def _table(rows: list[tuple], sequence: np.ndarray, offset: np.ndarray, stage: int, base: int, kind) -> Iterator[pa.RecordBatch]:
    """Placed pieces; sequence numbers are unique over all tasks."""
    base += (stage << 60) + (TaskContext.get().partitionId() << 32)
    for k in range(0, len(rows), 2000):
        names, pieces, starts, ids = zip(*rows[k : k + 2000])
        here = sequence[k : k + 2000]
        yield pa.record_batch({
            "id": pa.array(names, kind),
            "piece": pa.array(pieces, pa.int32()),
            "start": pa.array(starts, pa.int64()),
            "ids": pa.array(ids, pa.binary()),
            "sequence_id": pa.array(here + base, pa.int64(), mask=here < 0),
            "offset": pa.array(offset[k : k + 2000], pa.int64()),
        })


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, size: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise all texts and place them in as few sequences of ``size`` ids as possible.

    ``end_id`` follows each document.  Only documents longer than a sequence
    are cut, into pieces of ``size`` ids, the first of which may be shorter.
    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``ids`` (little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place there).  A null or empty text is
    a piece of the end id alone.  Every row of ``docs`` is packed, also where
    ids repeat or are null; no other column is looked at.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, ids binary, sequence_id bigint, offset bigint"
    end = np.array([end_id], "<u4").tobytes()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = used = 0
        kind = None

        def packed() -> Iterator[pa.RecordBatch]:
            sequence, offset = place(np.array([len(ids) // 4 for *_, ids in rows]), size, False)
            yield from _table(rows, sequence, offset, 0, used, kind)

        for batch in batches:
            kind = batch.column(0).type
            for k in range(0, len(batch), 512):
                ids, at = encoder(vocabulary).encode(batch.column(1)[k : k + 512].to_pylist())
                ids = ids.astype("<u4")
                for name, a, b in zip(batch.column(0)[k : k + 512].to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                    own, n = ids[a:b].tobytes() + end, b - a + 1
                    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                    rows += [(name, j, x, own[4 * x : 4 * y]) for j, (x, y) in enumerate(zip(cuts[:-1], cuts[1:]))]
                    held += n
                if held >= POOL:
                    yield from packed()
                    used += len(rows)
                    rows, held = [], 0
        if rows:
            yield from packed()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, kind = [], None
        for batch in batches:
            kind = batch.column(0).type
            rows += zip(*(batch.column(k).to_pylist() for k in range(4)))
        if rows:
            sequence, offset = place(np.array([len(ids) // 4 for *_, ids in rows]), size, True)
            yield from _table(rows, sequence, offset, 1, 0, kind)

    pieces = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(fill, schema), "packed-pieces"
    )
    rest = pieces.where("sequence_id IS NULL")
    tasks = -(-rest.count() // REST) or 1
    return pieces.where("sequence_id IS NOT NULL").union(rest.repartition(tasks).mapInArrow(finish, schema)).withColumnRenamed(
        "id", id_col
    )


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the corpus lies in sequences of 1,024 token ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return pieces.select(
        "doc_id", "piece", "start", F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset",
    )
