"""Whole queries over the small tables against plain versions that look at one document after another."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from statlane.llm import decontaminate, jaccard_join, packing, quality, suffix_dedup, token_store, toxicity


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(folder):
    """(doc_id, text) of every row; a missing text is empty."""
    rows = pd.read_parquet(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"])
    return [(int(a), b if isinstance(b, str) else "") for a, b in rows.itertuples(index=False)]


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def tokens(texts, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoded = tokenizer.encode_batch([text for _, text in texts], add_special_tokens=False)
    return [(doc, np.array([*e.ids, end], "<u4")) for (doc, _), e in zip(texts, encoded)]


def test_repeated_passages(spark, folder, texts):
    window, places = 400, defaultdict(list)
    data = [text.encode() for _, text in texts]
    for k, text in enumerate(data):
        for at in range(len(text) - window + 1):
            places[hashlib.md5(text[at : at + window]).digest()].append((k, at))
    removed = [np.zeros(len(text), bool) for text in data]
    for where in places.values():
        if len(where) > 1:
            for k, at in where:
                removed[k][at : at + window] = True
    wanted = []
    for (doc, _), text, gone in zip(texts, data, removed):
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        wanted.append((doc, len(text), int(gone.sum()), spans, digest(kept)))
    assert sum(n for _, _, n, _, _ in wanted)
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert found(suffix_dedup.repeated_passages(spark, folder), *columns) == sorted(wanted)


def test_stored_tokens(spark, folder, texts):
    """The stored ids are those of the tokenizers library, for every text."""
    rows = sorted(tokens(texts, "word_bpe_49k.json", 1), key=lambda r: r[0])
    got = found(token_store.stored_token_digests(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted((d, n, c) for d, _, n, c in got) == sorted((d, len(ids), zlib.crc32(ids.tobytes())) for d, ids in rows)
    starts = sorted((start, n) for _, start, n, _ in got)
    assert [s for s, _ in starts] == np.cumsum([0, *(n for _, n in starts)])[:-1].tolist()
    assert [d for d, *_ in sorted(got, key=lambda r: r[1])] == [d for d, _ in rows]


@pytest.mark.parametrize("sent", [decontaminate.SENT, 150])
def test_benchmark_hits(spark, folder, texts, sent, monkeypatch):
    """Results are the same whether the benchmark is sent at once or in several passes."""
    monkeypatch.setattr(decontaminate, "SENT", sent)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in pd.read_parquet(os.path.join(folder, "benchmark.parquet"))[["item_id", "text"]].itertuples(index=False):
        own = words(text)
        for k in range(max(len(own) - 9, min(len(own), 1))):
            windows[tuple(own[k : k + 10])].add(str(item))
    wanted = []
    for doc, text in texts:
        own, hit, items = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[tuple(own[k : k + n])]
        wanted.append((doc, len(own), len(hit), len(items), digest(",".join(sorted(items)).encode()), bool(hit)))
    assert any(w[-1] for w in wanted) and not all(w[-1] for w in wanted) and len(windows) > 150
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found(decontaminate.benchmark_hits(spark, folder), *columns) == sorted(wanted)


def test_packed_sequences(spark, folder, texts):
    """Every id of every text is packed once, in pieces that fill their sequences without gaps."""
    got = packing.packed_corpus(spark, folder).toPandas()
    by_start = {}
    for doc, ids in tokens(texts, "byte_bpe_50k.json", 2):
        by_start.setdefault(doc, []).append(ids)
    seen = Counter()
    for r in got.itertuples():
        options = {zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for ids in by_start[r.doc_id]}
        assert r.ids_crc32 in options and 0 < r.length <= 1024
        seen[r.doc_id] += r.length
    assert seen == Counter({doc: sum(map(len, own)) for doc, own in by_start.items()})
    assert (got[got["piece"] > 0]["start"] > 0).all() and (got[got["piece"] == 0]["start"] == 0).all()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist() and own["length"].sum() <= 1024
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 1024) * 1.02 + 1


def test_near_duplicate_groups(spark, folder, texts):
    shingles = []
    for _, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles.append({tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set())
    holders = defaultdict(list)
    for k, own in enumerate(shingles):
        for shingle in own:
            holders[shingle].append(k)
    group = list(range(len(texts)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for k, own in enumerate(shingles):
        common = Counter(other for shingle in own for other in holders[shingle] if other < k)
        for other, n in common.items():
            if 100 * n >= 80 * (len(own) + len(shingles[other]) - n):
                group[top(k)] = top(other)
    first = {}  # rows that repeat an id belong together by it
    for k, (doc, _) in enumerate(texts):
        group[top(k)] = top(first.setdefault(doc, k))
    smallest = defaultdict(lambda: 1 << 62)
    for k, (doc, _) in enumerate(texts):
        smallest[top(k)] = min(smallest[top(k)], doc)
    wanted = {(doc, len(shingles[k]), smallest[top(k)]) for k, (doc, _) in enumerate(texts)}
    assert set(found(jaccard_join.near_duplicate_groups(spark, folder), "doc_id", "n_shingles", "component_id")) == wanted


def labels_of(folder, column):
    rows = pd.read_parquet(os.path.join(folder, "labels.parquet")).dropna(subset=["doc_id", column])
    return rows.drop_duplicates("doc_id").set_index("doc_id")[column].astype(int)


def test_quality_of_held_out_documents(spark, folder, texts):
    got = quality.document_quality(spark, folder).toPandas()
    assert sorted(got["doc_id"]) == sorted(doc for doc, _ in texts) and got["score"].between(0, 1).all()
    assert (got["held_out"] == got["doc_id"].map(lambda d: zlib.crc32(str(d).encode()) % 4 == 2)).all()
    assert (got["predicted"] == (got["score"] >= 0.7)).all()
    held = got[got["held_out"]].drop_duplicates("doc_id").set_index("doc_id")["score"]
    y = labels_of(folder, "quality").reindex(held.index).dropna()
    good, bad = held[y.index[y == 1]].to_numpy(), held[y.index[y == 0]].to_numpy()
    assert len(good) and len(bad) and (good[:, None] > bad[None]).mean() > 0.9


def test_toxicity_finds_labelled_documents(spark, folder, texts):
    got = toxicity.document_toxicity(spark, folder).toPandas()
    assert sorted(got["doc_id"]) == sorted(doc for doc, _ in texts)
    score = got.drop_duplicates("doc_id").set_index("doc_id")["severity"]
    y = labels_of(folder, "toxic")
    y = y[y.index.isin(score.index)]
    toxic, clean = score[y.index[y == 1]].to_numpy(), score[y.index[y == 0]].to_numpy()
    assert len(toxic) and len(clean) and (toxic[:, None] > clean[None]).mean() > 0.9
