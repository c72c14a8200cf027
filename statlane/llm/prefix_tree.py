"""The tree of turns that conversations share from their start, and what storing shared turns once saves.

Conversations are ordered by their turns, so that all that begin alike stand
together, and cut into shards.  Each shard writes its part of the tree as
balanced parentheses: a turn opens a node, and the node closes where the last
conversation with the same beginning ends.  A node's subtree is then what lies
between its parentheses, and running totals over them give its numbers.

Only the turns of a shard's first and last conversation can also belong to the
shards beside it.  These spines are merged by the hash of all turns so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlane.llm.storage import stored

#: Turns and conversations in one shard, about.
SHARD = 1 << 19

#: Parentheses in one block of the search for closing ones.
BLOCK = 64

NOTHING = hashlib.sha256(b"").hexdigest()

_NUMBERS = ["depth", "conv", "n_convs", "n_children", "n_leaves", "saved"]
_SCHEMA = (
    "part int, kind string, key binary, parent binary, depth bigint, conv bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved bigint, parent_conv bigint, ends string, path binary, words array<bigint>"
)
_TYPES = {
    "part": pa.int32(), "kind": pa.string(), "key": pa.binary(), "parent": pa.binary(), **{c: pa.int64() for c in _NUMBERS},
    "parent_conv": pa.int64(), "ends": pa.string(), "path": pa.binary(), "words": pa.list_(pa.int64()),
}


def _rows(n: int, part: int, kind: str, **columns) -> pa.RecordBatch:
    """A batch of the shards' common schema; columns that are not given are null."""
    columns |= {"part": [part] * n, "kind": [kind] * n}
    return pa.record_batch({c: pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in _TYPES.items()})


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each of those at ``opens``.

    ``excess`` counts the open parentheses after each position.  The closing
    one is the first where the count falls below that at the opening one; a
    tree of the blocks' minima leads to its block.
    """
    blocks = np.full((-(-len(excess) // BLOCK), BLOCK), len(excess), np.int32)
    blocks.ravel()[: len(excess)] = excess
    least = [blocks.min(axis=1)]
    while len(least[-1]) > 1:
        row = least[-1] if len(least[-1]) % 2 == 0 else np.append(least[-1], np.int32(len(excess)))
        least.append(row.reshape(-1, 2).min(axis=1))
    out = np.empty(len(opens), np.int64)
    for start in range(0, len(opens), 1 << 16):
        here = opens[start : start + (1 << 16)]
        want, at = excess[here] - 1, here // BLOCK
        inside = (blocks[at] <= want[:, None]) & (np.arange(BLOCK) > (here % BLOCK)[:, None])
        far = np.flatnonzero(~inside.any(axis=1))
        level = np.zeros(len(far), np.int64)
        node, looking = at[far] + 1, np.ones(len(far), bool)
        for k, row in enumerate(least):  # up, until a block to the right falls low enough
            right = looking & (node % 2 == 1)
            found = right.copy()
            found[right] = row[node[right]] <= want[far[right]]
            level[found], looking[found] = k, False
            node[looking] = (node[looking] + 1) // 2
        for k in range(len(least) - 1, 0, -1):  # and down to the first such block below it
            lower = level >= k
            node[lower] *= 2
            node[lower] += least[k - 1][node[lower]] > want[far[lower]]
        at[far] = node
        inside[far] = blocks[node] <= want[far, None]
        out[start : start + len(here)] = at * BLOCK + inside.argmax(axis=1)
    return out


def _shared(path: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of turns that each conversation has in common with the one before it; 0 for the first."""
    length = np.diff(at)
    both = np.minimum(length[:-1], length[1:])
    row = np.repeat(np.arange(len(both)), both)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    differ = np.flatnonzero((path[at[row] + turn] != path[at[row + 1] + turn]).any(axis=1))
    some, first = np.unique(row[differ], return_index=True)
    both[some] = turn[differ[first]]
    return np.concatenate([[0], both])


def _keys(path: np.ndarray) -> list[bytes]:
    """Name of each beginning of a path, from none of its turns to all."""
    so_far = hashlib.blake2b(digest_size=16)
    keys = [so_far.digest()]
    for turn in path:
        so_far.update(turn.tobytes())
        keys.append(so_far.copy().digest())
    return keys


def _shard(part: int, convs: np.ndarray, path: np.ndarray, words: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted conversations: ``path`` and ``words`` hold all turns, ``at`` where each conversation's begin."""
    n, length, shared = len(convs), np.diff(at), _shared(path, at)
    opened = length - shared
    runs = np.zeros((n + 1, 2), np.int64)  # how many parentheses close, then open, with each conversation
    runs[1:n, 0], runs[:n, 1], runs[n, 0] = length[:-1] - shared[1:], opened, length[-1] + 1
    runs[0, 1] += 1  # the root
    opens = np.repeat(np.tile([False, True], n + 1), runs.ravel())
    excess = np.cumsum(np.where(opens, 1, -1))

    start = np.flatnonzero(opens)
    close = find_close(excess, start)
    row = np.concatenate([[0], np.repeat(np.arange(n), opened)])
    depth = excess[start] - 1
    arrived = np.cumsum(runs.ravel())[1 : 2 * n : 2]
    last = np.searchsorted(arrived, close, "right")  # the node's conversations are row to last - 1
    members = last - row
    bounds = np.column_stack([row, last]).ravel()
    smallest = np.minimum.reduceat(np.append(convs, np.iinfo(np.int64).max), bounds)[::2]

    pairs = np.cumsum(opens & ~np.append(opens[1:], False))
    leaves = pairs[close] - pairs[start] + (~opens[start + 1])
    own = np.where(depth > 0, (members - 1) * np.append(words, 0)[at[row] + depth - 1], 0)
    saving, number = np.concatenate([[0], np.cumsum(own)]), np.cumsum(opens)
    saved = saving[number[close]] - saving[number[start] - 1]

    # A node's parent is the last node before it that lies one turn higher.
    order = depth * len(start) + np.arange(len(start))
    by_depth = np.argsort(order)
    parent = by_depth[np.searchsorted(order[by_depth], order[1:] - len(start)) - 1]
    parent = np.concatenate([[-1], parent])
    children = np.bincount(parent[1:], minlength=len(start))

    same = np.concatenate([[False], (shared[1:] == length[1:]) & (shared[1:] == length[:-1])])
    heads = np.flatnonzero(~same)
    ends = np.full(len(start), None, object)
    node_of = np.cumsum(opened)  # the node where a conversation that opens any, or the first, ends
    for head, stop in zip(heads, [*heads[1:], n]):
        ends[node_of[head]] = ",".join(map(str, convs[head:stop].tolist()))

    spine = np.zeros(len(start), bool)
    keys = np.full(len(start), None, object)
    for k, first in ((0, np.arange(length[0] + 1)), (n - 1, None)):
        if first is None:  # the last node of each depth down to the end of the last conversation
            first = by_depth[np.searchsorted(order[by_depth], (np.arange(length[k] + 1) + 1) * len(start)) - 1]
        spine[first] = True
        keys[first] = _keys(path[at[k] : at[k + 1]])
    numbers = dict(zip(_NUMBERS, (depth, smallest, members, children, leaves, saved)))
    above = np.where(parent >= 0, keys[parent], None)

    inner, outer = np.flatnonzero(~spine), np.flatnonzero(spine)
    digests = [NOTHING if text is None else hashlib.sha256(text.encode()).hexdigest() for text in ends[inner]]
    yield _rows(
        len(inner), part, "node", parent=above[inner], parent_conv=smallest[parent[inner]], ends=digests,
        **{c: x[inner] for c, x in numbers.items()},
    )
    yield _rows(len(outer), part, "spine", key=keys[outer], parent=above[outer], **{c: x[outer] for c, x in numbers.items()})
    some = [k for k in outer if ends[k] is not None]
    first = [int(ends[k].split(",", 1)[0]) for k in some]
    yield _rows(len(some), part, "ends", key=keys[some], conv=first, ends=ends[some])


def _joint(part: int, before: tuple, after: tuple) -> pa.RecordBatch:
    """Corrections for the nodes that two neighbouring shards both counted: those their edges (path, words) share."""
    both = min(len(before[0]), len(after[0]))
    differ = np.flatnonzero((before[0][:both] != after[0][:both]).any(axis=1))
    both = int(differ[0]) if len(differ) else both
    depth = np.arange(both + 1)
    words = np.concatenate([[0], before[1][:both]])
    return _rows(
        both + 1, part, "spine", key=_keys(before[0][:both]), depth=depth, n_convs=0 * depth, n_children=-(depth < both).astype(int),
        n_leaves=np.full(both + 1, -int(len(before[0]) == both)), saved=np.cumsum(words[::-1])[::-1],
    )


def _tree(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a task's conversations (``conv, path, words``, sorted), shard by shard, and the task's two edges."""
    part = TaskContext.get().partitionId()
    step = min(most, 4096)
    held: list[pa.RecordBatch] = []
    edge = None

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal edge
        table = pa.Table.from_batches(held).combine_chunks()
        turns, words = table["path"].combine_chunks(), table["words"].combine_chunks().flatten().to_numpy()
        at = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy())])
        path = np.column_stack([turns.flatten().field(k).to_numpy() for k in range(2)])
        first, last = ((path[at[k] : at[k + 1]], words[at[k] : at[k + 1]]) for k in (0, len(at) - 2))
        yield _edge(part, first) if edge is None else _joint(part, edge, first)
        edge = last
        yield from _shard(part, table["conv"].to_numpy(), path, words, at)

    size = 0
    for batch in batches:
        for start in range(0, len(batch), step):
            held.append(batch[start : start + step])
            size += len(held[-1]) + len(held[-1].column(2).flatten())
            if size >= most:
                yield from flush()
                held, size = [], 0
    if held:
        yield from flush()
    if edge is not None:
        yield _edge(part, edge)


def _edge(part: int, edge: tuple) -> pa.RecordBatch:
    return _rows(1, part, "edge", path=[edge[0].tobytes()], words=[edge[1]])


def _joints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections between neighbouring tasks, from their edges in order: each task's first, then its last."""
    before = None
    for batch in batches:
        for part, path, words in zip(*(batch.column(c).to_pylist() for c in ("part", "path", "words"))):
            edge = part, np.frombuffer(path, np.int64).reshape(-1, 2), np.array(words, np.int64)
            if before and before[0] != part:
                yield _joint(part, before[1:], edge[1:])
            before = edge


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node of the pieces (``key, ends``) of its list, which come in order."""
    last, digest = None, None
    for batch in batches:
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != last:
                if last is not None:
                    yield pa.record_batch({"key": pa.array([last], pa.binary()), "ends": [digest.hexdigest()]})
                last, digest = key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if last is not None:
        yield pa.record_batch({"key": pa.array([last], pa.binary()), "ends": [digest.hexdigest()]})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``; ``conversations`` may list further ids, of conversations without
    turns.  A node is named by its depth (turns so far) and ``conv_id``, its
    smallest conversation, and has ``parent_conv_id`` (null for the root),
    ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (nodes without children in its subtree, itself included),
    ``saved_tokens`` (words not stored again if each node of the subtree is
    stored once) and ``ends_sha256`` (digest of the ids of conversations that
    end here, ascending, with commas).

    Turns are ordered by number, null first, and equal numbers in a fixed
    order; a null role or text counts as empty.  Rows without a conversation
    are left out, and no rows give no tree.  Turns travel as hashes of 16
    bytes; those of one conversation meet in one task, without their texts.
    A task holds about ``shard`` turns at a time.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    named = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"),
        F.struct(
            "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        ).alias("turn"),
    )
    if conversations is not None:
        others = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv"))
        named = named.unionByName(others, allowMissingColumns=True)
    listed = named.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))  # leaves out nulls
    paths = stored(listed.select(
        "conv", F.transform("turns", lambda t: F.struct(t["a"], t["b"])).alias("path"), F.col("turns.words").alias("words")
    ), "conversation-paths")
    found = stored(
        paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv").mapInArrow(partial(_tree, most=shard), _SCHEMA), "tree-shards"
    )

    edges = found.where("kind = 'edge'").select("part", "path", "words")  # two short rows for each task
    joints = edges.coalesce(1).sortWithinPartitions("part").mapInArrow(_joints, _SCHEMA)
    spines = found.where("kind = 'spine'").unionByName(joints).groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv").alias("conv"),
        *(F.sum(c).alias(c) for c in _NUMBERS[2:]),
    )
    pieces = found.where("kind = 'ends'").repartition("key").sortWithinPartitions("key", "conv").select("key", "ends")
    spines = stored(spines.join(pieces.mapInArrow(_digests, "key binary, ends string"), "key", "left"), "tree-spines")

    nodes = found.where("kind = 'node'").select("parent", "parent_conv", "ends", *_NUMBERS)
    nodes = nodes.unionByName(spines.drop("key"), allowMissingColumns=True)
    above = spines.select(F.col("key").alias("parent"), F.col("conv").alias("above"))
    return nodes.join(above, "parent", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.coalesce("above", "parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"),
    )
