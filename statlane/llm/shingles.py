"""Word shingles of texts and MinHash band keys over them."""

from __future__ import annotations

import numpy as np

from statlane.llm.bytetext import LOWER, mixed, span_hashes, words

#: Bytes of words: all but blank and the controls from tab to carriage return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

WIDTH = 5
_rng = np.random.default_rng(11)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, A-Z lower-cased, and each text's first hash.

    A text of fewer words, but not none, has one hash: that of all its words.
    Repeats within a text are kept.
    """
    data = LOWER[data]
    starts, ends, first = words(data, offsets, NOT_BLANK)
    named = span_hashes(data, starts, ends)
    n = np.diff(first)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    at = np.zeros(len(n) + 1, np.int64)
    np.cumsum(counts, out=at[1:])
    text = np.repeat(np.arange(len(n)), counts)
    begin = first[text] + np.arange(at[-1]) - at[text]
    length = np.minimum(n, width)[text]
    out = length.astype(np.uint64)
    padded = np.concatenate([named, np.zeros(width, np.uint64)])
    for k in range(width):
        out += np.where(k < length, padded[begin + k] * _PLACE[k], np.uint64(0))
    return mixed(out), at


def band_keys(hashes: np.ndarray, at: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band keys, one row for each text that has shingles, ``bands`` columns.

    Two sets of likeness s agree in a given key with probability s ** rows.
    """
    heads = at[:-1][np.diff(at) > 0]
    rng = np.random.default_rng(13)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((bands, len(heads)), np.uint64)
    for band in range(bands):
        for row in range(rows):
            flip, times = rng.integers(0, 2**32, 2, dtype=np.uint32)
            least = np.minimum.reduceat((small ^ flip) * (times | np.uint32(1)), heads)
            keys[band] = keys[band] + least * _PLACE[row]
        keys[band] = mixed(keys[band] + np.uint64(band))
    return keys.T.astype(np.int64)
