"""Fingerprints of texts from locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on.
Where a cut falls depends only on a few symbols around it: deterministic coin
tossing gives each symbol a small label from the lowest bit in which it
differs from the symbol before it, and a phrase starts where a label is
smaller than its neighbours.  A phrase is named by its content.  Equal
passages therefore hold the same phrase names, except at their edges, wherever
they stand in a text.  The fingerprint is a MinHash signature of the names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlane.llm.bytetext import slices, span_hashes

#: Components of a fingerprint; each takes two hexadecimal digits.
COMPONENTS = 128

#: Levels of the hierarchy whose phrase names count: about 10 and 30 bytes long.
LEVELS = (2, 3)


def _toss(bits: int) -> np.ndarray:
    """Labels for all pairs of neighbouring symbols of ``bits`` bits."""
    here, before = np.meshgrid(np.arange(1 << bits), np.arange(1 << bits), indexing="ij")
    differ = here ^ before
    lowest = np.frexp((differ & -differ).astype(float))[1] - 1
    return np.where(differ, 2 * lowest + (here >> np.maximum(lowest, 0) & 1), 2 * bits - 1).astype(np.uint8).ravel()


_TOSS = {bits: _toss(bits) for bits in (8, 7, 4, 3)}


def _phrases(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases start, and the first phrase of each text; texts don't influence one another."""
    heads = offsets[:-1][np.diff(offsets) > 0]
    if symbols.dtype == np.uint8:
        labels, sizes = symbols, (8, 4, 3)
    else:
        before = np.empty_like(symbols)
        before[1:] = symbols[:-1]
        before[heads] = ~symbols[heads]
        differ = symbols ^ before
        lowest = differ & (~differ + np.uint64(1))
        place = np.maximum(np.frexp(lowest.astype(np.float64))[1] - 1, 0)
        labels, sizes = (2 * place + ((symbols & lowest) > 0)).astype(np.uint8), (7, 4, 3)
    for bits in sizes:
        pair = labels.astype(np.uint16) << bits
        pair[1:] |= labels[:-1]
        pair[heads] = (labels[heads].astype(np.uint16) << bits) | (labels[heads] ^ 1)
        labels = _TOSS[bits][pair]
    first = np.zeros(len(symbols), bool)
    first[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    first[offsets[1:][np.diff(offsets) > 0] - 1] = False  # a label at the end has no neighbour after it
    first[heads] = True
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def signatures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``COMPONENTS`` bytes for each text."""
    rng = np.random.default_rng(17)
    flips, factors = rng.integers(0, 2**32, (2, COMPONENTS), dtype=np.uint32)
    least = np.full((COMPONENTS, len(offsets) - 1), 2**32 - 1, np.uint32)
    filled = np.diff(offsets) > 0
    names = data
    for level in range(1, max(LEVELS) + 1):
        if not len(names):
            break
        starts, following = _phrases(names, offsets)
        names = span_hashes(names, starts, np.append(starts[1:], len(names)))
        offsets = following
        if level in LEVELS:
            short = (names >> np.uint64(32)).astype(np.uint32)
            for row, flip, factor in zip(least, flips, factors):
                found = np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), offsets[:-1][filled])
                row[filled] = np.minimum(row[filled], found)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).T


def with_fingerprints(docs: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and a fingerprint for each text column in ``columns``.

    ``columns`` maps new names to text columns.  A null counts as an empty
    text.  Equal texts have equal fingerprints, on any machine.  All rows are
    kept, repeated ones too.
    """
    wanted = docs.select(*keep, *(F.col(text).alias(name) for name, text in columns.items()))
    schema = ", ".join(
        [f"`{name}` {wanted.schema[name].dataType.simpleString()}" for name in keep] + [f"`{name}` string" for name in columns]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [
                pa.array([row.tobytes().hex() for _, _, data, offsets in slices(column) for row in signatures(data, offsets)], pa.string())
                for column in batch.columns[len(keep) :]
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *prints], [*keep, *columns])

    return wanted.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two texts have in common, estimated from their fingerprints (0 to 1)."""
    same = F.aggregate(
        F.sequence(F.lit(1), F.lit(2 * COMPONENTS - 1), F.lit(2)),
        F.lit(0),
        lambda n, k: n + (F.substring(a, k, 2) == F.substring(b, k, 2)).cast("int"),
    )
    # Two different phrases have the same byte once in 256 cases.
    return F.greatest(F.lit(0.0), (same / COMPONENTS - 1 / 256) / (1 - 1 / 256))
