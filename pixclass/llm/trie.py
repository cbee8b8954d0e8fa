"""The trie of conversation beginnings: which turns many conversations share, and what sharing them saves.

Every conversation becomes the sequence of its turns' hashes. Sorted, conversations that
begin alike are neighbours, and the turns that two neighbours share say how deep the trie
joins them. Within a sorted range, a union-find takes these joins from the deepest to the
shallowest: each joins two groups of neighbours at a branching node, and the unbranched way
below it is then complete. Only nodes on the way to a range's first or last sequence may go
on in another range. These few are added up across ranges, less what both sides of a border
have counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixclass.llm.storage import materialize

HASH = 16
#: Ids of one such range are joined at once.
ID_RANGE = 1 << 16
NOBODY = hashlib.sha256().hexdigest()
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string, id binary, parent_id binary, part int, words long, first boolean, last boolean, whole boolean"
)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, key, words)``: the hashes of a conversation's turns in a row, and each turn's number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("hash"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        without = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(without, allowMissingColumns=True)
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("key"), F.col("turns.words").alias("words"))


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """``(key, words, n, conv_id, ends)``: each sequence once, with a digest of all conversations that consist of it."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    ranges = sequences.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = words = n = conv = digest = None
        for batch in batches:
            rows = []
            for next_key, next_words, more, first, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if next_key != key:
                    if key is not None:
                        rows.append((key, words, n, conv, digest.hexdigest()))
                    key, words, n, conv, digest = next_key, next_words, 0, first, hashlib.sha256()
                elif n:
                    digest.update(b",")
                n += more
                digest.update(ids.encode())
            yield _batch(rows, [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()], ["key", "words", "n", "conv_id", "ends"])
        if key is not None:
            yield _batch(
                [(key, words, n, conv, digest.hexdigest())],
                [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()],
                ["key", "words", "n", "conv_id", "ends"],
            )

    in_order = ranges.repartition("key").sortWithinPartitions("key", "range")
    return in_order.select("key", "words", "n", "conv_id", "ids").mapInArrow(
        digest, "key binary, words array<int>, n long, conv_id long, ends string"
    )


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two sequences begin."""
    low, high = 0, min(len(a), len(b)) // HASH
    while low < high:
        middle = (low + high + 1) // 2
        same = a[low * HASH : middle * HASH] == b[low * HASH : middle * HASH]
        low, high = (middle, high) if same else (low, middle - 1)
    return low


class Node:
    """A place where sequences end or part: how many pass it, from ``low`` to ``high``, and what lies below it."""

    __slots__ = ("depth", "first", "n", "children", "leaves", "saved", "ends", "low", "high")

    def __init__(self, depth, first, n, leaves, ends, low, high):
        self.depth, self.first, self.n, self.leaves, self.ends = depth, first, n, leaves, ends
        self.low, self.high, self.children, self.saved = low, high, 0, 0


def grow(keys: list[bytes], words: list[list[int]], n: list[int], first: list[int], ends: list[str]) -> list[tuple]:
    """All nodes of the trie over sorted, distinct sequences.

    A row holds ``(depth, first, above, n, children, leaves, saved, ends, low, high)``; ``above``
    is the branching node that the way leads up to, and None where the parent has the same members.
    """
    leader = list(range(len(keys)))
    top = [Node(len(k) // HASH, f, c, 1, e, i, i) for i, (k, f, c, e) in enumerate(zip(keys, first, n, ends))]
    rows = []

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    def hang(node: Node, above: Node) -> None:
        saved, children, end = node.saved, node.children, node.ends
        for depth in range(node.depth, above.depth, -1):
            saved += (node.n - 1) * words[node.low][depth - 1]
            parent = above if depth == above.depth + 1 else None
            rows.append((depth, node.first, parent, node.n, children, node.leaves, saved, end, node.low, node.high))
            children, end = 1, NOBODY
        above.leaves = node.leaves + (above.leaves if above.children else 0)
        above.children += 1
        above.n += node.n
        above.saved += saved
        above.first = min(above.first, node.first)
        above.low, above.high = min(above.low, node.low), max(above.high, node.high)

    shared = [shared_turns(a, b) for a, b in zip(keys, keys[1:])]
    for border in sorted(range(len(shared)), key=lambda i: -shared[i]):
        left, right = find(border), find(border + 1)
        if top[left].depth > shared[border]:
            branching = Node(shared[border], top[left].first, 0, 0, NOBODY, top[left].low, top[left].high)
            hang(top[left], branching)
            top[left] = branching
        hang(top[right], top[left])
        leader[right] = left
    root = top[find(0)]
    if root.depth:
        root, below = Node(0, root.first, 0, 0, NOBODY, root.low, root.high), root
        hang(below, root)
    rows.append((0, root.first, None, root.n, root.children, root.leaves, root.saved, root.ends, root.low, root.high))
    return rows


def _prefix_ids(key: bytes) -> list[bytes]:
    """An id for each beginning of ``key``, from the empty one on."""
    running = hashlib.md5()
    ids = [running.digest()]
    for at in range(0, len(key), HASH):
        running.update(key[at : at + HASH])
        ids.append(running.copy().digest())
    return ids


def _forests(sequences: DataFrame) -> DataFrame:
    """The nodes of each sorted range; those that may go on in another range have an ``id``."""

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c for c in batch.to_pydict().values()] for batch in batches if batch.num_rows]
        if not parts:
            return
        keys, words, n, first, ends = ([x for part in parts for x in part[i]] for i in range(5))
        final, part = len(keys) - 1, TaskContext.get().partitionId()
        from_first, from_last = _prefix_ids(keys[0]), _prefix_ids(keys[-1])

        def open_id(depth: int, low: int, high: int) -> bytes | None:
            return from_first[depth] if low == 0 else from_last[depth] if high == final else None

        names, kinds = zip(*(c.split() for c in NODE.split(", ") if c.strip()))
        arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "boolean": pa.bool_()}
        kinds = [arrow[k] for k in kinds]
        rows = []
        for depth, conv, above, count, children, leaves, saved, end, low, high in grow(keys, words, n, first, ends):
            id_ = open_id(depth, low, high)
            around = (above.low, above.high) if above else (low, high)
            parent_id = open_id(depth - 1, *around) if depth else None
            parent = None if parent_id or not depth else above.first if above else conv
            whole = id_ is not None and high == final and depth == len(from_last) - 1
            spent = words[low][depth - 1] if depth else 0
            rows.append(
                (conv, depth, parent, count, children, leaves, saved, end, id_, parent_id, part, spent, low == 0, high == final, whole)
            )
            if len(rows) == 1 << 16:
                yield _batch(rows, kinds, names)
                rows = []
        yield _batch(rows, kinds, names)

    in_order = sequences.repartitionByRange("key").sortWithinPartitions("key")
    return in_order.mapInArrow(forest, NODE)


def _counted_twice(open_nodes: DataFrame) -> DataFrame:
    """What to add to the nodes that the last sequence of a range shares with the first one of the next."""
    follows = F.lead("part").over(Window.orderBy("part")).alias("next")  # one row a range
    parts = open_nodes.select("part").distinct().select("part", follows)
    before = open_nodes.where("last").join(parts, "part").select("id", "next", "depth", "words", "whole")
    both = before.join(open_nodes.where("first").select("id", F.col("part").alias("next")), ["id", "next"])
    upwards = Window.partitionBy("next").orderBy(F.desc("depth"))
    deepest = F.first("depth").over(upwards)
    return both.select(
        "id",
        F.lit(0).cast("long").alias("n_convs"),
        (-(F.col("depth") < deepest).cast("long")).alias("n_children"),
        (-F.first("whole").over(upwards).cast("long")).alias("n_leaves"),
        F.sum("words").over(upwards).alias("saved_tokens"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (the root) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ones, by ``conv_id``, that have no turns. A node's members are the conversations
    that begin with its turns. Columns: ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words that the subtree
    stores once instead of once per member) and ``ends_sha256`` (digest of the members that
    end here, in order, with commas between).

    A missing turn number comes first and equal ones follow in a fixed order; missing roles and
    texts are empty. Rows without ``conv_id`` take no part, repeated rows are turns of their own,
    and no rows give no nodes. Of each turn only a hash and a word count are kept, so long texts
    cost nothing further on; one conversation's hashes must fit into a row. Other columns are ignored.
    """
    sequences = materialize(_distinct_sequences(_sequences(turns, conversations)), "sequences")
    nodes = materialize(_forests(sequences), "forests")
    open_nodes = nodes.where("id is not null")
    sums: list[Column] = [F.sum(c).alias(c) for c in COUNTS]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NOBODY, F.col("ends_sha256"))), F.lit(NOBODY)).alias("ends_sha256")
    merged = open_nodes.unionByName(_counted_twice(open_nodes), allowMissingColumns=True).groupBy("id")
    merged = merged.agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, ends, F.max("parent_id").alias("parent_id"))
    merged = materialize(merged, "open-nodes")
    found = ["conv_id", "depth", *COUNTS, "ends_sha256"]
    parents = merged.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("id is null and parent_id is not null").select(*found, "parent_id").unionByName(merged.select(*found, "parent_id"))
    joined = below.join(parents, "parent_id", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    return nodes.where("id is null and parent_id is null").select(*columns).unionByName(joined.select(*columns))
