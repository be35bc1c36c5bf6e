"""Trie of conversation beginnings: which first turns are shared, and what sharing them saves.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it. Serving or training on a shared beginning
once instead of per conversation saves the work of all members but one.

1. Each turn becomes a digest, so texts don't travel. A conversation is the
   string of its turns' digests, its path; equal conversations become one row.
2. Paths are sorted and cut into shards of nearly equal size. A beginning thus
   lies in one shard, or reaches over the ends of neighbouring ones.
3. Each shard numbers its turns densely and packs its trie into two arrays:
   the child of node s by turn t stands at BASE[s] + t, where CHECK names s.
   Walking the paths through them gives every node's figures.
4. Only the nodes on the paths at a shard's ends can go on in other shards.
   Their figures are sums and minima, and are merged over all shards.

The longest conversation (16 bytes a turn) and one shard have to fit in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.session import work_root

#: Turns of distinct conversations that one shard holds.
SHARD_TURNS = 1_000_000
#: Ids of equal conversations travel in chunks of this range of ids.
CHUNK_IDS = 4096
#: Bytes of a turn's digest.
WIDTH = 16


class DoubleArray:
    """A trie over dense turn numbers in two arrays, ``base`` and ``check``.

    Built from sequences of turn numbers that lie end to end in ``turns``, each
    beginning at one of ``starts``. State 0 is the root. ``steps`` has the state
    that a sequence reaches with each of its turns.
    """

    #: Places looked through for a node with several children before it goes to the end.
    WINDOW = 256

    def __init__(self, turns: np.ndarray, starts: np.ndarray):
        lengths = np.diff(starts)
        self.base, self.check, self.depth = np.zeros(1, np.int64), np.full(1, -1, np.int64), np.zeros(1, np.int64)
        self.end = self.low = 1
        self.steps = np.zeros(len(turns), np.int64)
        state = np.zeros(len(lengths), np.int64)
        for d in range(int(lengths.max(initial=0))):
            rows = np.flatnonzero(lengths > d)
            turn = turns[starts[rows] + d]
            self._add_children(state[rows], turn, d + 1)
            state[rows] = self.steps[starts[rows] + d] = self.base[state[rows]] + turn
        self.base, self.check, self.depth = (x[: self.end] for x in (self.base, self.check, self.depth))

    def _reach(self, end: int) -> None:
        """Make room up to ``end``; the arrays at least double when they grow."""
        more = max(end, 2 * len(self.check)) - len(self.check) if end > len(self.check) else 0
        self.base, self.depth = (np.append(x, np.zeros(more, np.int64)) if more else x for x in (self.base, self.depth))
        self.check = np.append(self.check, np.full(more, -1, np.int64)) if more else self.check
        self.end = max(self.end, end)

    def _room(self, children: np.ndarray) -> int:
        """A base at which the places of all children are free."""
        free = np.flatnonzero(self.check[self.low : min(self.low + self.WINDOW, self.end)] < 0) + self.low
        places = free[:, None] + (children - children[0])
        taken = (places < self.end) & (self.check[np.minimum(places, len(self.check) - 1)] >= 0)
        fits = np.flatnonzero(~taken.any(axis=1))
        if len(fits):
            return int(free[fits[0]] - children[0])
        self.low = min(self.low + self.WINDOW // 2, self.end)
        return int(self.end - children[0])

    def _add_children(self, parents: np.ndarray, turns: np.ndarray, depth: int) -> None:
        """Give all children of one depth their places; only children take whatever is free."""
        pairs = np.unique(np.column_stack([parents, turns]), axis=0)
        heads = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
        sizes = np.diff(heads, append=len(pairs))
        for at, n in zip(heads[sizes > 1], sizes[sizes > 1]):
            parent, children = pairs[at, 0], pairs[at : at + n, 1]
            base = self._room(children)
            self._reach(base + int(children[-1]) + 1)
            self.base[parent], self.check[base + children], self.depth[base + children] = base, parent, depth
        only = pairs[heads[sizes == 1]]
        free = np.flatnonzero(self.check[1 : self.end] < 0)[: len(only)] + 1
        free = np.append(free, self.end + np.arange(len(only) - len(free)))
        self._reach(int(free.max(initial=0)) + 1)
        self.base[only[:, 0]], self.check[free], self.depth[free] = free - only[:, 1], only[:, 0], depth


def _dense(digests: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Turn numbers from 0 on by first occurrence, depth by depth, so that siblings get neighbouring ones."""
    depth = np.arange(len(digests)) - np.repeat(starts[:-1], np.diff(starts))
    order = np.argsort(depth, kind="stable")
    _, first, code = np.unique(digests[order], axis=0, return_index=True, return_inverse=True)
    numbers = np.empty(len(digests), np.int64)
    numbers[order] = np.argsort(np.argsort(first))[code.ravel()]
    return numbers


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """One row per conversation: id, path (digests end to end) and the size of each turn's text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").withColumn("t", F.lit(None).cast(rows.schema["t"].dataType)))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))


def _shared(path: bytes, other: bytes | None) -> int:
    """Turns that two paths begin with alike; -1 without another path, as not even the root is shared."""
    if other is None:
        return -1
    n = min(len(path), len(other)) // WIDTH
    differ = np.frombuffer(path, "S1", n * WIDTH) != np.frombuffer(other, "S1", n * WIDTH)
    return int(np.argmax(differ)) // WIDTH if differ.any() else n


def _shard_nodes(rows: list[tuple], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Figures of all nodes of one shard; ``rows`` (path, sizes, members, least id, digest of ids) by path.

    ``before`` and ``after`` are the nearest paths of the neighbouring shards.
    """
    paths = [r[0] for r in rows]
    starts = np.concatenate([[0], np.cumsum([len(p) // WIDTH for p in paths])]).astype(np.int64)
    turns = _dense(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, WIDTH // 8), starts)
    trie = DoubleArray(turns, starts)
    n, depth = len(trie.check), trie.depth
    path = np.repeat(np.arange(len(rows)), np.diff(starts))
    count, least = np.array([r[2] for r in rows], np.int64), np.array([r[3] for r in rows], np.int64)
    members, smallest, size = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    members[0], smallest[0] = count.sum(), least.min()
    np.add.at(members, trie.steps, count[path])
    np.minimum.at(smallest, trie.steps, least[path])
    size[trie.steps] = np.array([s for r in rows for s in r[1]], np.int64)

    last = np.where(np.diff(starts) > 0, trie.steps[np.maximum(starts[1:] - 1, 0)] if len(turns) else 0, 0)
    # A node that an earlier shard has already is counted there; one that a later shard goes on from is no leaf.
    fresh = trie.check >= 0
    fresh[0] = True
    head, tail = _shared(paths[0], before), _shared(paths[-1], after)
    fresh[np.append(0, trie.steps[: starts[1]])[: head + 1]] = False
    joined = np.zeros(n, bool)
    joined[np.append(0, trie.steps[: starts[1]])[: head + 1]] = True
    joined[np.append(0, trie.steps[starts[-2] :])[: tail + 1]] = True

    used = np.flatnonzero((trie.check >= 0) | (np.arange(n) == 0))
    below = used[np.argsort(-depth[used], kind="stable")]
    below = below[below > 0]
    children = np.bincount(trie.check[below], weights=fresh[below], minlength=n).astype(np.int64)
    has_child = np.bincount(trie.check[below], minlength=n) > 0
    leaves = (~has_child).astype(np.int64)
    if after is not None and tail * WIDTH == len(paths[-1]):
        leaves[last[-1]] = 0
    saved = (members - fresh) * size
    for level in np.split(below, np.flatnonzero(np.diff(depth[below])) + 1):
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    ends = np.full(n, None, object)
    ends[last] = [r[4] for r in rows]
    # Only joined nodes are looked up again, by their whole beginning.
    keys = np.full(n, None, object)
    for row, shared in ((0, head), (len(rows) - 1, tail)):
        for d in range(shared + 1):
            state = trie.steps[starts[row] + d - 1] if d else 0
            keys[state] = hashlib.md5(paths[row][: d * WIDTH]).digest()
    parent = np.where(used > 0, trie.check[used], 0)
    known = (used > 0) & ~joined[parent]
    return pa.record_batch(
        {
            "key": pa.array(keys[used], pa.binary()),
            "parent_key": pa.array(np.where(used > 0, keys[parent], None), pa.binary()),
            "depth": depth[used],
            "conv_id": smallest[used],
            "parent_conv_id": pa.array(smallest[parent], mask=~known),
            "n_convs": members[used],
            "n_children": children[used],
            "n_leaves": leaves[used],
            "saved_tokens": saved[used],
            "ends_sha256": pa.array(ends[used], pa.string()),
        }
    )


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; ``ids`` may name conversations
    (conv_id) that have no turns. Turns count in the order of ``turn``, null
    first; ties go by a digest of the turn. Null roles and texts are empty, null
    conversation ids take no part, other columns are not read. Without
    conversations there is no row.

    Columns: ``conv_id``, the smallest member; ``depth`` in turns, 0 for the
    root; ``parent_conv_id``, the conv_id of the node one turn shorter;
    ``n_convs`` members; ``n_children``; ``n_leaves``, the nodes without
    children in its subtree; ``saved_tokens``, the bytes of turns that its
    subtree saves when each node is stored once; ``ends_sha256``, the digest of
    the ascending ids of the members that end here, joined by commas.
    """
    spark = turns.sparkSession
    work_root(spark)
    turns = turns.filter(F.col("conv_id").isNotNull())
    paths = _paths(turns, None if ids is None else ids.filter(F.col("conv_id").isNotNull()))
    alike = paths.groupBy("path", F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk")).agg(
        F.first("sizes").alias("sizes"),
        F.count(F.lit(1)).alias("n"),
        F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    alike = alike.checkpoint()
    total = alike.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_turns))
    ordered = alike.repartitionByRange(shards, "path").sortWithinPartitions("path", "chunk")
    ordered = ordered.withColumn("shard", F.spark_partition_id()).checkpoint()
    # Two paths per shard; their number is bounded by that of the shards.
    bounds = sorted((r["shard"], bytes(r["a"]), bytes(r["z"])) for r in ordered.groupBy("shard").agg(F.min("path").alias("a"), F.max("path").alias("z")).toLocalIterator())
    before = {s: z for (s, _, _), (_, _, z) in zip(bounds[1:], bounds)}
    after = {s: a for (s, _, _), (_, a, _) in zip(bounds, bounds[1:])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = []
        shard = None
        for b in batches:
            for r in b.to_pylist():
                shard = r["shard"]
                if rows and rows[-1][0] == r["path"]:
                    rows[-1][2] += r["n"]
                    rows[-1][3] = min(rows[-1][3], r["least"])
                    rows[-1][4].update(b"," + r["ids"].encode())
                else:
                    rows.append([r["path"], r["sizes"], r["n"], r["least"], hashlib.sha256(r["ids"].encode())])
        if rows:
            yield _shard_nodes([(*r[:4], r[4].hexdigest()) for r in rows], before.get(shard), after.get(shard))

    figures = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    nodes = ordered.mapInArrow(run, f"key binary, parent_key binary, {figures}, ends_sha256 string").checkpoint()
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = nodes.filter("key is not null").groupBy("key").agg(
        F.first("parent_key", True).alias("parent_key"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *sums,
        F.max("ends_sha256").alias("ends_sha256"),
    )
    upper = upper.checkpoint()
    merged = nodes.filter("key is null").unionByName(upper)
    # The merged nodes lie on two paths per shard, so their table stays small.
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_id"))
    none = hashlib.sha256(b"").hexdigest()
    return merged.join(F.broadcast(parents), "parent_key", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "upper_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
