"""A trie of conversations that begin alike.

Every distinct sequence of first turns is a node.  Conversations become rows
of turn ids, sorted by range over the cluster, so those that begin alike lie
side by side.  A task lays its rows out as padded matrices of turn ids and
sorts them; where a row differs from the one before it in some column, new
nodes start at that depth and at all deeper ones, and sums over the rows of a
node give what is known of it.  A node that reaches the first or last row of a
task may go on in the neighbouring ones: its parts are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.storage import stored

#: Turns and conversations, together, that one task sorts, about.
TASK_ROWS = 1_000_000
#: Turns of a conversation that lie in one matrix; longer ones go on in further matrices.
MATRIX_TURNS = 16
_ID_BYTES = 16

_NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    # Only on nodes at the edge of a task, and on their direct children:
    ("edge", pa.bool_()), ("node", pa.binary()), ("parent", pa.binary()),
    ("words", pa.int64()), ("task", pa.int64()), ("ends", pa.string()),
])
_FIELDS = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, edge boolean, node binary, parent binary, words bigint, task bigint, "
    "ends string"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: its turn ids, joined, and the words of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct(
            F.col("turn").alias("turn"),
            F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ).alias("turn"),
    )
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))  # leaves out the rows without a turn
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("ids"), F.col("turns.words").alias("words")
    )


def _turn_numbers(ids: np.ndarray) -> np.ndarray:
    """Whole numbers from 1 on that are equal and in order as the turn ids are."""
    halves = ids.view(">u8").astype(np.uint64).reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    changed = (halves[order[1:]] != halves[order[:-1]]).any(axis=1)
    numbers = np.empty(len(ids), np.int32)
    numbers[order] = np.cumsum(np.r_[1, changed])[:len(ids)]
    return numbers


class _Rows:
    """The conversations of one task, sorted by their turns and then by their ids."""

    def __init__(self, conv_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, words: np.ndarray):
        self.numbers, self.ids, self.words = _turn_numbers(ids), ids, words
        self.conv_ids, self.lengths = conv_ids, lengths
        self.starts = np.cumsum(lengths) - lengths
        order = self._sorted()
        self.conv_ids, self.lengths, self.starts = conv_ids[order], lengths[order], self.starts[order]
        self.shared = self._shared()

    def _matrix(self, rows: np.ndarray, at: int) -> np.ndarray:
        """Turn numbers of some rows from one depth on; 0 stands after the last turn."""
        columns = at + np.arange(MATRIX_TURNS)
        inside = columns < self.lengths[rows, None]
        places = np.where(inside, self.starts[rows, None] + columns, 0)
        return np.where(inside, self.numbers[places], 0)

    def _sorted(self) -> np.ndarray:
        """Places of the rows in order, sorted by the last matrix first."""
        by_id = np.argsort(self.conv_ids, kind="stable")
        lengths = self.lengths[by_id]
        order = by_id[:0]
        deepest = int(lengths.max())
        for at in reversed(range(0, deepest, MATRIX_TURNS)):
            ending = by_id[(lengths > at) & (lengths <= at + MATRIX_TURNS)]
            order = np.r_[ending, order]
            order = order[np.lexsort(self._matrix(order, at).T[::-1])]
        return np.r_[by_id[lengths == 0], order]

    def _shared(self) -> np.ndarray:
        """Number of first turns that each row has in common with the one before it."""
        shared = np.zeros(len(self.lengths), np.int64)
        rows = np.arange(1, len(self.lengths))
        at = 0
        while len(rows):
            changed = self._matrix(rows, at) != self._matrix(rows - 1, at)
            changed = np.logical_or.accumulate(changed, axis=1)
            shared[rows] += (~changed).sum(axis=1)
            at += MATRIX_TURNS
            rows = rows[~changed[:, -1] & (self.lengths[rows] > at)]
        return np.minimum(shared, np.minimum(self.lengths, np.r_[0, self.lengths[:-1]]))

    def path(self, row: int) -> list[bytes]:
        """A digest of the first 0, 1, 2 ... turns of a row."""
        digest = hashlib.blake2b(digest_size=_ID_BYTES)
        found = [digest.digest()]
        for turn in self.ids[self.starts[row]:self.starts[row] + self.lengths[row]]:
            digest.update(turn.tobytes())
            found.append(digest.digest())
        return found

    def nodes(self, task: int) -> Iterator[pa.RecordBatch]:
        """All nodes, deepest first; sums of nodes at the edge leave out their edge children."""
        count = len(self.lengths)
        members = [np.arange(count)]
        while len(members[-1]):
            rows = members[-1]
            members.append(rows[self.lengths[rows] >= len(members)])
        members.pop()
        edges = {0: self.path(0), count - 1: self.path(count - 1)}
        saved, leaves, children = (np.zeros(count, np.int64) for _ in range(3))
        below = None
        for depth in reversed(range(len(members))):
            rows = members[depth]
            starts = np.flatnonzero((self.shared[rows] < depth) | (rows == 0))
            first, last = rows[starts], rows[np.r_[starts[1:], len(rows)] - 1]
            sizes = np.diff(np.r_[starts, len(rows)])
            smallest = np.minimum.reduceat(self.conv_ids[rows], starts)
            n_children, n_leaves, n_saved = (np.add.reduceat(x[rows], starts) for x in (children, leaves, saved))
            ends = np.add.reduceat((self.lengths[rows] == depth).astype(np.int64), starts)
            words = self.words[self.starts[first] + depth - 1] if depth else np.zeros(len(first), np.int64)
            edge = (first == 0) | (last == count - 1)
            n_leaves = np.where(~edge & (n_children == 0), 1, n_leaves)
            n_saved = n_saved + np.where(edge, 0, (sizes - 1) * words)
            if below is not None:
                yield self._batch(below, first, smallest, edge, edges, depth)
            for total, own in ((saved, n_saved), (leaves, n_leaves), (children, 1)):
                total[rows] = 0
                total[first] = np.where(edge, 0, own)
            listed = [
                ",".join(map(str, self.conv_ids[at:at + n].tolist())) if n else "" for at, n in zip(first, ends)
            ]
            below = {
                "conv_id": smallest, "depth": np.full(len(first), depth), "n_convs": sizes, "n_children": n_children,
                "n_leaves": n_leaves, "saved_tokens": n_saved, "edge": edge, "words": words,
                "task": np.full(len(first), task), "first": first, "last": last, "ends": listed,
            }
        yield self._batch(below, np.array([0]), np.array([0]), np.array([False]), edges, 0)

    def _batch(
        self, nodes: dict, first: np.ndarray, smallest: np.ndarray, edge: np.ndarray, edges: dict, depth: int
    ) -> pa.RecordBatch:
        """Nodes of one depth, with what is known of their parents one level up."""
        own = nodes["edge"]
        above = np.searchsorted(first, nodes["first"], "right") - 1
        root = nodes["depth"][0] == 0
        open_parent = edge[above] & ~root
        key = lambda row, at: edges[0][at] if row == 0 else edges[len(self.lengths) - 1][at]
        level = int(nodes["depth"][0])
        return pa.RecordBatch.from_pydict({
            **{k: nodes[k] for k in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "edge")},
            "parent_conv_id": pa.array(smallest[above], pa.int64(), mask=open_parent | root),
            "ends_sha256": [None if e else hashlib.sha256(t.encode()).hexdigest() for e, t in zip(own, nodes["ends"])],
            "node": [key(r, level) if e else None for e, r in zip(own, nodes["first"])],
            "parent": [key(r, depth) if e else None for e, r in zip(open_parent, first[above])],
            "words": nodes["words"], "task": nodes["task"],
            "ends": [t if e else None for e, t in zip(own, nodes["ends"])],
        }, schema=_NODES)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's conversations."""
    conv_ids, lengths, ids, words = [], [], [], []
    for batch in batches:
        conv_ids.append(batch.column("conv_id").to_numpy())
        lengths.append(batch.column("words").value_lengths().to_numpy().astype(np.int64))
        words.append(batch.column("words").flatten().to_numpy().astype(np.int64))
        ids.append(b"".join(batch.column("ids").to_pylist()))
    if sum(map(len, conv_ids)):
        flat = np.frombuffer(b"".join(ids), f"V{_ID_BYTES}")
        rows = _Rows(np.concatenate(conv_ids), np.concatenate(lengths), flat, np.concatenate(words))
        yield from rows.nodes(TaskContext.get().partitionId())


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the parts that tasks found at their edges, deepest first."""
    found: dict[bytes, dict] = {}
    digests = {}
    for batch in batches:
        for part in batch.to_pylist():
            node = found.setdefault(part["node"], {**part, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0})
            for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[total] += part[total]
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            if part["ends"]:
                digest = digests.get(part["node"])
                if digest is None:
                    digest = digests[part["node"]] = hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(part["ends"].encode())
            node["ends"] = None
    for key, node in found.items():  # children come before their parents
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["ends_sha256"] = (digests.get(key) or hashlib.sha256()).hexdigest()
        parent = found.get(node["parent"])
        if parent is not None:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    for node in found.values():
        parent = found.get(node["parent"])
        node["parent_conv_id"] = parent and parent["conv_id"]
    if found:
        yield pa.RecordBatch.from_pylist(list(found.values()), _NODES)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of conversations, one row each.

    ``turns`` has columns ``conv_id`` (a whole number), ``turn``, ``role`` and
    ``text``.  A conversation's turns are ordered by ``turn``, NULL first; ties
    keep an order that depends on their role and text alone.  A NULL role or
    text is empty, repeated rows are turns of their own, and rows without a
    conversation id are left out.  ``conversations`` may name further
    conversations by ``conv_id``; those without turns belong to the root only.
    Without any conversation there are no nodes.  Other columns are ignored.

    A node is a sequence of first turns, the root has none.  Its members are the
    conversations that start with it.  Columns: ``conv_id``, the smallest member
    (with ``depth`` it names the node); ``depth``, its number of turns;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``,
    nodes without children in its subtree, itself included; ``saved_tokens``,
    the words that need no second look when shared turns are worked on once, in
    its whole subtree; ``ends_sha256``, a digest of the ascending, comma-joined
    ids of members that have no further turns, as these can be too many to list.
    """
    rows = stored(_sequences(turns, conversations), "turn-sequences")
    size = rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranged = rows.repartitionByRange(1 + size // TASK_ROWS, "ids", "conv_id")
    parts = stored(ranged.mapInArrow(_tries, _FIELDS), "trie-parts")
    in_order = [F.desc("depth"), "node", "task"]
    # Two conversations of each task at most, so one task can put them together.
    edges = stored(
        parts.where("edge").repartition(1).sortWithinPartitions(*in_order).mapInArrow(_joined, _FIELDS), "trie-edges"
    )
    inner = parts.where(~F.col("edge"))
    names = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("edge_conv_id"))
    attached = inner.where("parent IS NOT NULL").join(names, "parent").withColumn("parent_conv_id", F.col("edge_conv_id"))
    return (
        inner.where("parent IS NULL").select(RESULT).unionByName(attached.select(RESULT)).unionByName(edges.select(RESULT))
    )
