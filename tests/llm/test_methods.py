"""The methods behind the operators, each against a plain version of the same thing."""

from __future__ import annotations

import numpy as np
import pytest

from statlane.llm import fingerprints, jaccard_join, packing, quality, suffix_dedup, token_store, toxicity


def _shared(a: bytes, b: bytes) -> int:
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


@pytest.mark.parametrize("text", [b"a", b"aaaaaaaaaaaaaaaaaaaa", b"abcabcabcabd\x00\x00abc", bytes(range(256)) * 2])
def test_suffix_array_and_common_prefixes(text):
    order, wide = suffix_dedup.suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
    found = suffix_dedup.common_prefixes(order, wide, 1000, lane=7)
    assert found.tolist() == [0] + [_shared(text[a:], text[b:]) for a, b in zip(order[:-1], order[1:])]


def test_occurrence_search_finds_all_groups():
    rng = np.random.default_rng(1)
    base = [rng.choice(10_000, rng.integers(1, 80), replace=False) for _ in range(40)]
    sets = []
    for k in range(300):
        own = base[k % 40].copy()
        own[rng.random(len(own)) < 0.08] = rng.integers(10_000, 20_000)
        sets.append(np.unique(own).astype(np.uint64))
    sets.append(np.zeros(0, np.uint64))

    def labels(links):
        parent = list(range(len(sets)))
        for a, b in links:
            a, b = jaccard_join._root(parent, a), jaccard_join._root(parent, b)
            parent[max(a, b)] = min(a, b)
        return [jaccard_join._root(parent, k) for k in range(len(sets))]

    plain = [set(s.tolist()) for s in sets]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if plain[a] and 100 * len(plain[a] & plain[b]) >= 80 * len(plain[a] | plain[b])]
    assert labels(jaccard_join.search(sets, 80)) == labels(pairs)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_store.pack(ids, bits)
    assert len(packed) == 16 * 8 * bits
    for start, stop in ((0, 1000), (0, 0), (63, 65), (700, 999)):
        assert token_store.unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_packing_fills_sequences():
    lengths = np.random.default_rng(2).integers(1, 1025, 3000)
    sequence, offset = packing.place(lengths, 1024, True)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 1024 and len(used) <= -(-lengths.sum() // 1024) * 1.01
    for k in range(len(used)):
        own = np.argsort(offset[sequence == k])
        assert (np.cumsum(lengths[sequence == k][own])[:-1] == offset[sequence == k][own][1:]).all()


def test_equal_passages_share_phrases():
    rng = np.random.default_rng(3)
    a, b = (bytes(rng.integers(97, 123, 4000).astype(np.uint8)) for _ in range(2))
    texts = [a, a[:2000] + b[:2000], b"xyz" + a, b, b"", a]
    data = np.frombuffer(b"".join(texts), np.uint8)
    prints = fingerprints.signatures(data, np.cumsum([0, *map(len, texts)]))
    near = [(row == prints[0]).mean() for row in prints]
    assert near[5] == 1 and near[2] > 0.9 and 0.2 < near[1] < 0.5 and near[3] < 0.05 and near[4] < 0.05


def test_trees_learn_a_step_and_survive_one_label():
    x = np.random.default_rng(4).random((2000, 3))
    y = (x[:, 1] > 0.3).astype(float)
    assert ((quality.fit_trees(x[:1000], y[:1000]).predict(x[1000:]) > 0.5) == y[1000:]).mean() > 0.98
    assert (quality.fit_trees(x, np.ones(2000)).predict(x) > 0.9).all()
    assert len(quality.fit_trees(x[:0], y[:0]).predict(x)) == 2000


def test_ordinal_thresholds_are_ordered():
    rng = np.random.default_rng(5)
    grades = rng.integers(0, 3, 600)
    rows, columns = np.repeat(np.arange(600), 1), grades
    weights, thresholds = toxicity.fit_ordinal(rows, columns, grades, 3)
    assert thresholds[0] < thresholds[1] and weights[0] < weights[1] < weights[2]
