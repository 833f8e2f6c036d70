"""N-gram Jaccard join by chosen paths: finds near copies among documents.

A text is the set of its runs of five words.  Documents with equal sets are
copies and count as one from then on.  Each set has a sketch, a list of
tokens such that two sets share each token with a chance equal to their
similarity.  Starting from one bucket, the join picks one or two tokens per
bucket at random and splits the bucket by them, again and again, so that
similar sets stay together on some path.  Buckets that have become small are
compared pair by pair.  In a large one, all sets are compared with one of
them; those close to it need no further splitting, because whatever is
similar to them is near that one too.  The whole is repeated until a pair at
the threshold is missed with a chance below the target.

Sketches only propose: within each group that they connect, the similarity of
the sets themselves decides, and every link there is counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.rolling import RangeHashes
from shopstar.operators.components import connected_components
from shopstar.session import materialize

WORDS = 5
#: Tokens in a sketch.
TOKENS = 64
#: Similarity of near copies, and the chance at least with which a pair that has just that is found.
SIMILAR, RECALL = 0.8, 0.9999
#: So many of four buckets split by two tokens, the others by one.  Two sets then stay
#: together at any depth if they share more than 4/7 of their sketches.
TWICE_OF_4 = 3
#: Buckets up to this size are compared pair by pair.
SMALL = 250
#: Shared part of the sketches from which a pair is proposed; it leaves room for a sketch's error.
PROPOSED = 0.55
#: The same for pairs with the one set that a large bucket is compared with, and
#: the part from which a set is done: what is 0.8 similar to it is then proposed too.
NEAR_ONE, DONE = 0.3, 0.75
#: Sets that meet in one task for the final comparison.
BLOCK = 600


def run_recall(shared: float) -> float:
    """The least chance, over all depths, that one run keeps two sets together
    that share this part of their sketches.

    A pair in one bucket shares ``shared`` of the buckets below it.  The chance
    ``r`` that it never parts solves r = 1 - (1 - t) (1 - shared r) - t (1 - shared r)^2,
    where t is the part of buckets with two tokens.
    """
    twice = TWICE_OF_4 / 4
    return max(0.0, ((1 + twice) * shared - 1) / (twice * shared**2)) if shared else 0.0


def missed(runs: int) -> float:
    """The chance that ``runs`` runs miss a pair at the threshold, over all
    sketches that it can have."""
    total = 0.0
    for same in range(TOKENS + 1):
        chance = math.comb(TOKENS, same) * SIMILAR**same * (1 - SIMILAR) ** (TOKENS - same)
        total += chance * ((1 - run_recall(same / TOKENS)) ** runs if same >= PROPOSED * TOKENS else 1)
    return total


RUNS = next(runs for runs in range(1, 100) if missed(runs) <= 1 - RECALL)

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_FACTORS = np.random.default_rng(6).integers(1, 1 << 63, (2, TOKENS), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the runs of five words in ``text``; a shorter text is one run."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    word = np.concatenate([[False], ~_SPACE[raw], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    if not len(edges):
        return np.empty(0, np.uint32)
    words = RangeHashes(raw)(edges[::2], edges[1::2])
    width = min(WORDS, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for at in range(width):
        runs = (runs ^ words[at : at + len(runs)]) * np.uint64(0x100000001B3) + np.uint64(at + 1)
    return np.unique((runs ^ runs >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def sketch_of(members: np.ndarray) -> np.ndarray:
    """The last two bytes of the smallest hash of ``members`` under each of
    ``TOKENS`` functions.  Different hashes hardly ever share them."""
    smallest = np.full(TOKENS, np.iinfo(np.uint64).max)
    for start in range(0, len(members), 4096):
        part = members[start : start + 4096].astype(np.uint64)[:, None]
        hashed = (part * _FACTORS[0] + _FACTORS[1]) >> np.uint64(32)
        smallest = np.minimum(smallest, hashed.min(axis=0))
    return smallest.astype(np.uint16).view(np.int16)


def first_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    linked = linked | np.eye(len(linked), dtype=bool)
    labels = np.arange(len(linked))
    while True:
        found = np.where(linked, labels, len(labels)).min(axis=1)
        found = found[found]
        if (found == labels).all():
            return labels
        labels = found


def _groups(*keys: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each group of equal keys."""
    if len(keys[0]):
        order = np.lexsort(keys)
        changes = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
        yield from np.split(order, np.flatnonzero(changes) + 1)


def _stars(table: pa.Table) -> pa.Table:
    """Proposed links within the buckets of ``table`` (``path``, ``node``,
    ``label``, ``sketch``) between sets that no label connects yet."""
    nodes, paths, labels = (table[c].to_numpy() for c in ("node", "path", "label"))
    sketches = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
    ones, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for rows in _groups(paths):
        own = sketches[rows]
        shared = (own[:, None] == own[None]).sum(axis=2)
        first = first_connected((shared >= PROPOSED * TOKENS) | (labels[rows][:, None] == labels[rows]))
        tied = labels[rows] != labels[rows[first]]
        ones.append(nodes[rows[tied]])
        others.append(nodes[rows[first[tied]]])
    return pa.table({"a": np.concatenate(ones), "b": np.concatenate(others)})


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of ``sets`` share."""
    found, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = counts[at] > 1
    place = np.cumsum(counts > 1)[at[often]] - 1
    owner, width = owner[often], int((counts > 1).sum())
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, width, 4096):
        low, high = np.searchsorted(place, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[low:high], place[low:high] - start] = 1
        shared += part @ part.T
    return shared.astype(np.int64)


def _compare(table: pa.Table) -> pa.Table:
    """Count the links of the sets in ``table`` exactly, within each component:
    those between the blocks ``low`` and ``high``, or all if these are the same."""
    nodes, copies, blocks, owners = (table[c].to_numpy() for c in ("node", "copies", "block", "component"))
    members = [np.frombuffer(m.as_py(), np.uint32) for m in table["members"]]
    across = table["low"][0] != table["high"][0]
    links, roots = np.zeros(len(nodes), np.int64), nodes.copy()
    for rows in _groups(owners):
        sizes = np.array([len(members[i]) for i in rows])
        shared = _shared([members[i] for i in rows])
        # Shared over united members is 0.8 or more.
        linked = 9 * shared >= 4 * (sizes[:, None] + sizes)
        np.fill_diagonal(linked, False)
        if across:
            linked &= blocks[rows][:, None] != blocks[rows]
        links[rows] = linked @ copies[rows]
        roots[rows] = nodes[rows[first_connected(linked)]]
    return pa.table({"node": nodes, "root": roots, "links": links})


def _children(path: Column, sketch: Column) -> Column:
    """The buckets below ``path`` that a set with ``sketch`` falls into: one,
    and in three of four buckets a second one."""

    def child(nth: int) -> Column:
        at = F.pmod(F.xxhash64(path, F.lit(nth)), F.lit(TOKENS)).cast("int") + 1
        return F.xxhash64(path, at, F.element_at(sketch, at))

    return F.when(F.pmod(path, F.lit(4)) < TWICE_OF_4, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def _packs(key: str, rows: int) -> Column:
    """A number that keeps rows with one ``key`` together, for groups of some thousand rows."""
    return F.pmod(F.xxhash64(key), F.lit(rows // 4000 + 1)).cast("int")


def propose_links(sketches: DataFrame, runs: int = RUNS) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar ``node`` of ``sketches``
    through chosen paths.

    Sets that links have connected get a common label.  A bucket whose sets all
    have one label has nothing left to connect and is dropped, and a large
    bucket's one set is compared only with sets of other labels.  So a group of
    near copies takes few links a set, however large it is.  The first run
    starts alone, since it connects most of such a group for the others.
    """

    def below(members: DataFrame) -> DataFrame:
        return members.select("node", F.explode(_children(F.col("path"), F.col("sketch"))).alias("path"))

    def start(*numbers: int) -> DataFrame:
        roots = F.array(*(F.xxhash64(F.lit("run"), F.lit(run)) for run in numbers))
        return below(sketches.select("node", "sketch", F.explode(roots).alias("path")))

    labels = sketches.select("node", F.col("node").alias("label"))
    members, waiting = materialize(start(0), "paths"), list(range(1, runs))
    proposed = None
    while True:
        labelled = members.distinct().join(labels, "node")
        buckets = labelled.groupBy("path").agg(
            F.count("*").alias("size"),
            F.min(F.struct("node", "label")).alias("one"),
            (F.min("label") < F.max("label")).alias("open"),
        )
        split = materialize(labelled.join(buckets.filter("open").drop("open"), "path").join(sketches, "node"), "buckets")
        small = split.filter(F.col("size") <= SMALL).select("path", "node", "label", "sketch")
        packed = small.withColumn("pack", _packs("path", small.count()))
        found = packed.groupBy("pack").applyInArrow(_stars, "a bigint, b bigint")

        large = split.filter(F.col("size") > SMALL).select("path", "node", "label", "sketch", F.col("one.node").alias("one"), F.col("one.label").alias("one_label"))
        ones = sketches.select(F.col("node").alias("one"), F.col("sketch").alias("one_sketch"))
        ones = ones.join(large.select("one").distinct(), "one")
        same = F.size(F.filter(F.zip_with("sketch", "one_sketch", lambda x, y: x == y), lambda x: x)) / TOKENS
        # A set meets the same one in many buckets; once is enough.
        pairs = large.filter("label <> one_label").select("node", "one", "sketch").distinct().join(ones, "one")
        compared = materialize(pairs.select("node", "one", same.alias("same")), "large-buckets")
        near = compared.filter(F.col("same") >= NEAR_ONE)
        found = found.unionByName(near.select(F.col("node").alias("a"), F.col("one").alias("b")))
        found = materialize(found.distinct(), "proposed")
        proposed = found if proposed is None else proposed.unionByName(found)

        done = compared.filter(F.col("same") >= DONE).select("node", "one")
        left = below(large.filter("node <> one").join(done, ["node", "one"], "left_anti"))
        members = materialize(left.unionByName(start(*waiting)) if waiting else left, "paths")
        waiting = []
        if members.isEmpty():
            return proposed
        labels = materialize(_common_labels(labels, found), "labels")


def _common_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Each node's label after its links: the smallest one beside it.  Nodes with
    one label are connected; connected ones may still differ."""
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    beside = ends.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
    return labels.join(beside, "node", "left").select("node", F.least("label", "near").alias("label"))


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near copies among ``docs``: Jaccard similarity of 0.8 or more over runs
    of five words.

    Returns for every row the id, ``class_id`` (the smallest id among all
    documents that links connect it to) and ``n_links`` (how many other rows
    are similar to it).

    A text of fewer than five words is one run.  A null text, or one without
    words, is similar to nothing and a class of its own.  Repeated rows are
    copies of each other.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingle_set(text.as_py() or "") for text in batch.column(1)]
                keys = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                sketches = pa.array(np.concatenate([sketch_of(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(keys, pa.binary()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * TOKENS, sketches),
                    ],
                    ["id", "key", "members", "sketch"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    described = texts.mapInArrow(describe, f"id {id_type}, key binary, members binary, sketch array<smallint>")
    rows = materialize(described.withColumn("row", F.monotonically_increasing_id()), "word-runs")
    known = rows.filter("key is not null")
    sets = materialize(known.groupBy("key").agg(F.min("row").alias("node"), F.count("*").alias("copies")), "distinct-sets")
    sketches = materialize(rows.select(F.col("row").alias("node"), "sketch").join(sets.select("node"), "node"), "sketches")

    groups = materialize(connected_components(propose_links(sketches)), "proposed-groups")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocked = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # A group of many blocks is compared block against block, each pair in a task of its own.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = blocked.withColumn("other", other).select(
        "node",
        "component",
        "block",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.when(F.col("blocks") > 1, F.col("component")).alias("alone"),
    )
    full = met.join(sets.select("node", "copies"), "node").join(rows.select(F.col("row").alias("node"), "members"), "node")
    packed = full.withColumn("pack", _packs("component", groups.count()))
    compared = packed.groupBy("pack", "alone", "low", "high").applyInArrow(_compare, "node bigint, root bigint, links bigint")
    compared = materialize(compared, "compared")

    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node")
    placed = materialize(
        rows.select("id", "key")
        .join(sets, "key", "left")
        .join(links, "node", "left")
        .select("id", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "placed",
    )
    names = placed.filter("component is not null").groupBy("component").agg(F.min("id").alias("class_id"))
    return placed.join(names, "component", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links")
    )


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are copies or near copies of each other."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"))
