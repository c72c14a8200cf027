"""Token ids in files: each id takes as few bits as the vocabulary allows.

A store is a folder of Parquet files.  A row is a block of whole documents
in ascending order of their ids:

=========== ============================================================
``shard``    number of the file run; shards follow one another in id order
``block``    number of the block within its shard
``before``   token ids in the shard's earlier blocks
``first_id`` id of the block's first document
``last_id``  id of its last document
``doc_ids``  ids of the block's documents
``offsets``  place of each document's first token id in the block, and the end
``bits``     width of a token id
``payload``  the token ids, packed without gaps
=========== ============================================================

Parquet keeps the smallest and largest ``first_id`` and ``last_id`` of each row
group, so :func:`read_documents` finds a document's block without reading the
row groups that cannot hold it, and the offsets lead to its bits without
unpacking what stands before them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlane.llm.storage import new_folder
from statlane.llm.tokens import encoder, tokenizer_file
from statlane.session import read_table

#: Token ids after which a block is closed.
BLOCK = 1 << 18

#: Ranges of ids that a search for documents compares with the files' statistics.
RANGES = 32


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id with ``bits`` bits, lowest bit first: 64 ids take ``bits`` little-endian words of 64 bits."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.ravel()[: len(ids)] = ids
    lanes = np.ascontiguousarray(lanes.T)
    words = np.zeros((bits, lanes.shape[1]), np.uint64)
    for k, lane in enumerate(lanes):
        word, shift = divmod(k * bits, 64)
        words[word] |= lane << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lane >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; only the words that hold them are looked at."""
    first, last = start // 64, -(-stop // 64)
    words = np.frombuffer(payload, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits)
    words = np.ascontiguousarray(words.T)
    lanes = np.empty((64, last - first), np.uint32)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        lane = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            lane |= words[word + 1] << np.uint64(64 - shift)
        lanes[k] = lane & np.uint64((1 << bits) - 1)
    return lanes.T.ravel()[start - first * 64 : stop - first * 64]


def write_store(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to each, and write the store to ``folder``, which must be new.

    A null or empty text has the end id alone.  Rows without an id come
    first; rows that repeat an id are all kept, next to one another.  No
    other column is looked at.
    """
    from tokenizers import Tokenizer

    bits = int(max(end_id, Tokenizer.from_file(vocabulary).get_vocab_size() - 1)).bit_length()
    kind = docs.schema[id_col].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before, n, held, names, sizes = TaskContext.get().partitionId(), 0, 0, 0, [], [], []
        id_type = None

        def row() -> pa.RecordBatch:
            return pa.record_batch({
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([block], pa.int32()),
                "before": pa.array([before], pa.int64()),
                "first_id": pa.array(names[:1], id_type),
                "last_id": pa.array(names[-1:], id_type),
                "doc_ids": pa.array([names], pa.list_(id_type)),
                "offsets": pa.array([np.concatenate([[0], np.cumsum(sizes)])], pa.list_(pa.int64())),
                "bits": pa.array([bits], pa.int32()),
                "payload": pa.array([pack(np.concatenate(held), bits)], pa.binary()),
            })

        for batch in batches:
            id_type = batch.column(0).type
            for k in range(0, len(batch), 512):
                ids, at = encoder(vocabulary).encode(batch.column(1)[k : k + 512].to_pylist())
                for name, a, b in zip(batch.column(0)[k : k + 512].to_pylist(), at[:-1], at[1:]):
                    held += [ids[a:b], np.array([end_id], np.uint32)]
                    names.append(name)
                    sizes.append(int(b - a) + 1)
                    n += sizes[-1]
                    if n >= BLOCK:
                        yield row()
                        block, before, n, held, names, sizes = block + 1, before + n, 0, [], [], []
        if names:
            yield row()

    (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(
            blocks,
            f"shard int, block int, before bigint, first_id {kind}, last_id {kind}, doc_ids array<{kind}>, "
            "offsets array<bigint>, bits int, payload binary",
        )
        .write.option("compression", "uncompressed")
        .parquet(folder)
    )


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a store: ``doc_id, start, ids``; ``start`` counts the ids of all documents before it."""
    blocks = spark.read.parquet(folder)
    sizes = blocks.groupBy("shard").agg(F.max(F.col("before") + F.element_at("offsets", -1)).alias("ids"))
    # One row for each shard, however many documents there are.
    earlier = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("earlier"))
    kind = blocks.schema["first_id"].dataType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, before, names, offsets, bits, payload in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack(payload, bits, 0, offsets[-1])
                n = len(names)
                yield pa.record_batch({
                    "shard": pa.array([shard] * n, pa.int32()),
                    "doc_id": pa.array(names, batch.column(2).type.value_type),
                    "before": pa.array([before + k for k in offsets[:-1]], pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))),
                })

    unpacked = blocks.select("shard", "before", "doc_ids", "offsets", "bits", "payload").mapInArrow(
        documents, f"shard int, doc_id {kind}, before bigint, ids array<int>"
    )
    return unpacked.join(F.broadcast(earlier), "shard").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "ids"
    )


def read_documents(spark: SparkSession, folder: str, ids: Iterable) -> DataFrame:
    """The documents of a store that have one of ``ids``: ``doc_id, ids``.

    Only blocks that hold such a document are unpacked, and of these only its
    token ids.  All rows that repeat an id are found; unknown ids and nulls
    find nothing.
    """
    blocks = spark.read.parquet(folder)
    kind = blocks.schema["first_id"].dataType
    wanted = sorted({x for x in ids if x is not None})
    if not wanted:
        return spark.createDataFrame([], f"doc_id {kind.simpleString()}, ids array<int>")
    step = -(-len(wanted) // RANGES)
    ranges = [(wanted[k], wanted[min(k + step, len(wanted)) - 1]) for k in range(0, len(wanted), step)]
    # Rows without an id stand first, so a block that begins with them may hold any small id.
    near = [
        (F.col("first_id").isNull() | (F.col("first_id") <= F.lit(high).cast(kind))) & (F.col("last_id") >= F.lit(low).cast(kind))
        for low, high in ranges
    ]
    holding = F.arrays_overlap("doc_ids", F.lit(wanted).cast(f"array<{kind.simpleString()}>"))
    known = set(wanted)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, offsets, bits, payload in zip(*(c.to_pylist() for c in batch.columns)):
                at = [k for k, name in enumerate(names) if name in known]
                found = [unpack(payload, bits, offsets[k], offsets[k + 1]).astype(np.int32) for k in at]
                yield pa.record_batch({
                    "doc_id": pa.array([names[k] for k in at], batch.column(0).type.value_type),
                    "ids": pa.array(found, pa.list_(pa.int32())),
                })

    return (
        blocks.where(reduce(or_, near)).where(F.coalesce(holding, F.lit(False)))
        .select("doc_ids", "offsets", "bits", "payload")
        .mapInArrow(documents, f"doc_id {kind.simpleString()}, ids array<int>")
    )


def _crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(2).flatten().to_numpy(), batch.column(2).offsets.to_numpy()
        at = at - at[0]
        yield pa.record_batch({
            "doc_id": batch.column(0),
            "start": batch.column(1),
            "n_tokens": pa.array(np.diff(at), pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:])], pa.int64()),
        })


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token ids and report every document as it is read back."""
    store = new_folder(spark, "token-store")
    write_store(read_table(spark, folder, "documents"), store, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_store(spark, store).mapInArrow(_crc32, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
