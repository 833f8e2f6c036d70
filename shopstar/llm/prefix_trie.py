"""The trie of all beginnings that conversations share.

Conversations are sorted by their turns and cut into shards.  A shard writes
its part of the trie as balanced parentheses (see ``balanced``) and reads sizes,
leaves and savings of all its subtrees from it.  Only the nodes on a shard's
first and last conversation can continue in its neighbours: these spines, two
paths a shard, are merged in a last small step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.balanced import Parentheses, RangeMinimum
from shopstar.llm.columns import word_count
from shopstar.session import materialize

#: A shard ends once it has so many nodes, which bounds a task's memory.
SHARD_NODES = 1 << 18
#: Ids of equal conversations are joined in pieces of up to 2**ID_BITS.
ID_BITS = 10
ROWS_AT_ONCE = 256
NO_ENDS = hashlib.sha256().hexdigest()

RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NODE = "shard long, node long, parent long, key binary, words long, " + ", ".join(
    f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in RESULT
)
SPINE = "key binary, " + NODE[NODE.index("conv_id") :]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            yield from zip(*(column.to_pylist() for column in part.columns))


def _batch(columns: dict, schema: str) -> pa.RecordBatch:
    types = [field.rsplit(" ", 1) for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kinds[kind]) for name, kind in types], [name for name, _ in types])


class _Shard:
    """Nodes of consecutive conversations, in the order in which they are entered."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.depths, self.words, self.parents = [0], [0], [-1]
        self.path: list[bytes] = []
        self.trail = [0]
        self.first: tuple[list[bytes], list[int]] | None = None
        self.ends: list[tuple[int, int, int, str]] = []

    def add(self, path: list[bytes], words: list[int], convs: int, least: int, ids: str) -> None:
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(self.path, path)))
        del self.trail[shared + 1 :]
        for depth in range(shared + 1, len(path) + 1):
            self.parents.append(self.trail[-1])
            self.trail.append(len(self.depths))
            self.depths.append(depth)
            self.words.append(words[depth - 1])
        self.path = path
        self.first = self.first or (path, list(self.trail))
        self.ends.append((self.trail[-1], convs, least, ids))

    def nodes(self) -> pa.RecordBatch:
        tree, n = Parentheses(np.array(self.depths)), len(self.depths)
        number, after = np.arange(n), tree.subtree_ends()
        at, convs, least, ids = zip(*self.ends)

        def below(values: np.ndarray) -> np.ndarray:
            """Sums over subtrees."""
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[after] - sums[number]

        own, smallest = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        own[list(at)], smallest[list(at)] = convs, least
        convs, smallest = below(own), RangeMinimum(smallest)(number, after)
        parents, words, leaves = np.array(self.parents), np.array(self.words), tree.leaves()
        saved, children = below((convs - 1) * words), np.bincount(parents[1:], minlength=n)

        # What may go on in another shard counts only its own side branches here.
        keys: list[bytes | None] = [None] * n
        for path, trail in (self.first, (self.path, self.trail)):
            known = hashlib.md5()
            for node, mark in zip(trail, [b"", *path]):
                known.update(mark)
                keys[node] = known.digest()
        spine = np.array([key is not None for key in keys])
        side = np.flatnonzero(~spine & spine[parents])
        for values, each in ((children, np.ones(n, np.int64)), (leaves, leaves.copy()), (saved, saved.copy())):
            values[spine] = 0
            np.add.at(values, parents[side], each[side])
        ended = dict(zip(at, ids))
        return _batch(
            {
                "shard": np.full(n, self.number),
                "node": number,
                "parent": parents,
                "key": keys,
                "words": words,
                "conv_id": smallest,
                "depth": self.depths,
                "parent_conv_id": pa.array(smallest[parents], mask=spine[parents] | spine),
                "n_convs": convs,
                "n_children": children,
                "n_leaves": leaves,
                "saved_tokens": saved,
                "ends_sha256": [ended.get(node) for node in range(n)],
            },
            NODE,
        )


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted conversations into shards.  The ids of equal conversations
    come in pieces, one after another, and go through one digest."""
    shard = _Shard(TaskContext.get().partitionId() << 32)
    path = None
    for new, new_words, number, smallest, ids in _rows(batches):
        if new == path:
            digest.update(b"," + ids.encode())
            convs, least = convs + number, min(least, smallest)
            continue
        if path is not None:
            shard.add(path, words, convs, least, digest.hexdigest())
            if len(shard.depths) >= SHARD_NODES:
                yield shard.nodes()
                shard = _Shard(shard.number + 1)
        path, words, convs, least, digest = new, new_words, number, smallest, hashlib.sha256(ids.encode())
    if path is not None:
        shard.add(path, words, convs, least, digest.hexdigest())
        yield shard.nodes()


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of spine nodes, which come in the order of
    entering them.  Holds one path at a time."""
    names = [field.split(" ")[0] for field in SPINE.split(", ")]
    path: list[dict] = []
    done: list[dict] = []

    def leave() -> None:
        node = path.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if path:
            above = path[-1]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
        done.append(node)

    def table() -> pa.RecordBatch:
        found = _batch({name: [node[name] for node in done] for name in names}, SPINE)
        done.clear()
        return found

    for row in _rows(batches):
        node = dict(zip([*names, "words"], row))
        while path and path[-1]["depth"] >= node["depth"]:
            leave()
        path.append(node)
        if len(done) >= 10_000:
            yield table()
    while path:
        leave()
    yield table()


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (a sequence of first turns) of the
    conversations in ``turns`` (conv_id, turn, role, text).

    A beginning is named by the smallest conversation that has it and its depth
    in turns; the root has depth 0.  ``n_convs`` have it, ``n_children``
    continue it by one more turn, ``n_leaves`` of its continuations end there.
    ``saved_tokens`` are the words that need not be processed again if each
    shared beginning is processed once.  ``ends_sha256`` is a digest of the ids
    of the conversations that end there (ascending, comma-joined).

    Turns are ordered by ``turn``, nulls first, ties by a hash of their content.
    Null roles and texts count as empty ones; rows without ``conv_id`` belong to
    no conversation.  ``conversations`` may list ids that have no turns.  A
    text of any length is read whole; a conversation's turns, 24 bytes each,
    are held by one task.  Other columns are ignored.  Without conversations
    there are no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    marked = turns.select("conv_id", F.struct("turn", mark.alias("mark"), word_count(text).alias("words")).alias("turn"))
    if conversations is not None:
        marked = marked.unionByName(conversations.select("conv_id", F.lit(None).cast(marked.schema["turn"].dataType).alias("turn")))
    in_order = F.sort_array(F.collect_list("turn"))
    whole = marked.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(in_order.alias("turns"))
    equal = (
        whole.select("conv_id", F.col("turns.mark").alias("path"), F.col("turns.words").alias("words"))
        .groupBy("path", F.shiftright("conv_id", ID_BITS).alias("piece"))
        .agg(
            F.first("words").alias("words"),
            F.count(F.lit(1)).alias("convs"),
            F.min("conv_id").alias("least"),
            F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        )
    )
    in_shards = equal.repartitionByRange("path").sortWithinPartitions("path", "piece")
    nodes = materialize(in_shards.select("path", "words", "convs", "least", "ids").mapInArrow(_encode, NODE), "trie")

    spines = nodes.filter("key IS NOT NULL")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = spines.groupBy("key").agg(
        F.min(F.struct("shard", "node")).alias("place"),
        F.min("conv_id").alias("conv_id"),
        *[F.first(c).alias(c) for c in ("depth", "words")],
        *[F.sum(c).alias(c) for c in sums],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    # Two paths for each shard of SHARD_NODES nodes, in one task.
    ordered = merged.repartition(1).sortWithinPartitions("place")
    names = [field.split(" ")[0] for field in SPINE.split(", ")]
    columns = [F.lit(None).cast("long").alias(c) if c == "parent_conv_id" else F.col(c) for c in names]
    spine = materialize(ordered.select(*columns, "words").mapInArrow(_merge_spines, SPINE), "trie-spines")

    inner = nodes.filter("key IS NULL")
    above = spines.select("shard", F.col("node").alias("parent"), "key").join(
        spine.select("key", F.col("conv_id").alias("parent_conv_id")), "key"
    )
    beside = inner.filter("parent_conv_id IS NULL").drop("parent_conv_id").join(above.drop("key"), ["shard", "parent"])
    found = [spine, inner.filter("parent_conv_id IS NOT NULL"), beside]
    every = found[0].select(*RESULT).unionByName(found[1].select(*RESULT)).unionByName(found[2].select(*RESULT))
    return every.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
