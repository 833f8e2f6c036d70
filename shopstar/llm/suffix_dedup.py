"""Suffix-array dedup: removes long byte strings that occur more than once.

A suffix array shows every repeat of a text, but one over a whole corpus fits
no machine.  So the corpus is cut into shards such that equal strings of the
sought length always share one:

1. Each string of that length is tied to an anchor, the place in it whose next
   bytes hash lowest.  Neighbouring strings mostly share an anchor and form a
   region.  Equal strings have the same anchor at the same distance.
2. Regions whose anchor bytes occur once in the corpus hold no repeat and go.
   Equal regions count as one, with their number as weight.
3. What is left is cut into pieces.  The bytes that all strings of a piece
   share name its shard.  An anchor with very many different regions, such as
   one at the end of a popular passage, gets pieces of one string each, so
   that equal ones are merged before they meet.

Each shard's suffix array is built by induced sorting.  Common prefixes of
neighbours in it then show which strings occur twice or more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.rolling import RangeHashes
from shopstar.session import materialize, remove_scratch, scratch_tables

#: Length in bytes of the strings that are sought.
LENGTH = 200
#: An anchor is one of the first so many places of a string, by the hash of so many bytes.
PLACES, GRAM = 150, 8
#: Strings in a piece; at most 63, as they are the bits of a number.
PIECE = 50
#: Different regions at one anchor from which on its pieces have one string each.
CROWD = 2000
#: Bytes in a shard, about.
SHARD = 4_000_000

_u64 = np.uint64
_REGION = ("core", "region", "times", "crowd", "first", "count", "lead")


def anchors(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """The regions of a text: first string, number of strings, distance from the
    first string to the anchor, hash at the anchor, hash of the region."""
    n = len(raw) - LENGTH + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 5
    hashes = RangeHashes(raw)
    at = np.arange(n + PLACES - 1)
    lowest = hashes(at, at + GRAM) & _u64(0xFFFFFFFF00000000) | at.astype(_u64)
    width = 1
    while 2 * width <= PLACES:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    anchor = (np.minimum(lowest[:n], lowest[PLACES - width :][:n]) & _u64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(np.append(first, n))
    lead = anchor[first] - first
    core = hashes(anchor[first], anchor[first] + LENGTH + 1 - PLACES)
    region = hashes(first, first + count + LENGTH - 1) * _u64(31) + (lead * 1009 + count).astype(_u64)
    return first, count, lead, core.view(np.int64), region.view(np.int64)


def pieces(first: int, count: int, lead: int, width: int) -> Iterator[tuple[int, int, int]]:
    """Cuts a region into (first string, number of strings, start of the bytes
    that they share), at fixed distances from the anchor."""
    anchor, last = first + lead, first + count - 1
    for nth in range((anchor - last) // width, lead // width + 1):
        high = anchor - width * nth
        low = max(first, high - width + 1)
        yield low, min(last, high) - low + 1, high


def suffix_array(text: np.ndarray, size: int, depth: int = LENGTH) -> np.ndarray:
    """Starts of the suffixes of ``text`` in the order of their first ``depth``
    symbols.  Symbols are below ``size``; the last one is 0 and the only 0.

    Suffixes smaller than the next one and after a larger one ("leftmost
    smaller") are sorted first; the place of all others follows from theirs.
    """
    n = len(text)
    # Smaller than the next suffix: decided by the next symbol that differs.
    change = np.where(np.append(text[1:] != text[:-1], True), np.arange(n), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = text[change] < text[np.minimum(change + 1, n - 1)]
    smaller[-1] = True
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text, minlength=size))
    starts = ends - np.bincount(text, minlength=size)

    def placed(rows: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes into the next free places of their first symbol's range."""
        symbols = text[rows]
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=size)
        rank = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        found[free[symbols[order]] + step * rank] = rows[order]
        free += step * counts

    def induced(sorted_leftmost: np.ndarray) -> np.ndarray:
        found.fill(-1)
        tail = ends - 1
        placed(sorted_leftmost[::-1], tail, -1)
        head = starts.copy()
        for symbol in range(size):
            at = starts[symbol]
            while at < head[symbol]:
                now, at = found[at : head[symbol]], head[symbol]
                before = now[now > 0] - 1
                placed(before[~smaller[before]], head, 1)
            now = found[tail[symbol] + 1 : ends[symbol]]
            before = now[now > 0] - 1
            placed(before[~smaller[before]], head, 1)
        tail = ends - 1
        for symbol in range(size - 1, -1, -1):
            at = ends[symbol]
            while at > tail[symbol] + 1:
                now, at = found[tail[symbol] + 1 : at][::-1], tail[symbol] + 1
                before = now[now > 0] - 1
                placed(before[smaller[before]], tail, -1)
            now = found[starts[symbol] : head[symbol]][::-1]
            before = now[now > 0] - 1
            placed(before[smaller[before]], tail, -1)
        found[0] = n - 1
        return found

    found = np.empty(n, np.int64)
    # The first pass sorts the strings from one leftmost-smaller suffix to the next.
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = induced(leftmost)
    order = order[is_leftmost[order]]
    span = np.zeros(n, np.int64)
    span[leftmost] = np.diff(np.append(leftmost, n - 1)) + 1
    one, other = order[:-1], order[1:]
    same = span[one] == span[other]
    left, offset = np.flatnonzero(same), 0
    while len(left):
        equal = text[one[left] + offset] == text[other[left] + offset]
        same[left[~equal]] = False
        offset += 1
        left = left[equal]
        left = left[span[one[left]] > offset]
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(np.append(1, ~same))[: len(order)]
    ranks = _ranks(names[leftmost], depth // 2 + 1)
    return induced(leftmost[np.argsort(ranks, kind="stable")])


def _ranks(names: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of ``names`` how many are smaller in their first ``depth``
    names.  Suffixes that tie are told apart by the ranks of what follows, twice
    as far on in each step."""
    n = len(names)
    counts = np.bincount(names)
    ranks = (np.cumsum(counts) - counts)[names]
    tied, width = np.flatnonzero(counts[names] > 1), 1
    ranks = np.append(ranks, -1)
    while len(tied) and width < depth:
        keys = ranks[tied] * (n + 1) + ranks[np.minimum(tied + width, n)] + 1
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        before = ranks[tied]
        group, start = (np.flatnonzero(np.append(True, k[1:] != k[:-1])) for k in (before, keys))
        sizes = np.diff(np.append(start, len(tied)))
        ranks[tied] = before + np.repeat(start, sizes) - np.repeat(group, np.diff(np.append(group, len(tied))))
        tied = tied[np.repeat(sizes > 1, sizes)]
        width *= 2
    return ranks[:n]


def common_prefixes(raw: bytes, order: np.ndarray) -> np.ndarray:
    """For each place in ``raw`` how many bytes, up to ``LENGTH``, the suffix there
    shares with the one before it in ``order``, whose suffixes all are that long."""
    eights = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,)).copy()
    common = np.zeros(len(raw), np.int64)
    one, other = order[:-1], order[1:]
    for done in range(0, LENGTH, 8):
        differ = eights[one + done] ^ eights[other + done]
        # Equal bytes are the zero bits below the lowest one that is set.
        common[other] += np.bitwise_count(~differ & (differ - _u64(1))) // 8
        one, other = one[differ == 0], other[differ == 0]
    return common


def repeated_strings(parts: list[bytes], weights: np.ndarray) -> list[int]:
    """For each part a number whose bit i says whether the string of ``LENGTH``
    bytes at i also starts anywhere else among the parts, taken ``weights`` times."""
    raw = b"\0".join([*parts, b""])
    text = np.frombuffer(raw, np.uint8).astype(np.int16) + 2
    sizes = np.array([len(part) for part in parts])
    first = np.cumsum(sizes + 1) - sizes - 1
    text[first + sizes] = 1
    order = suffix_array(np.append(text, np.int16(0)), 258)
    owner = np.repeat(np.arange(len(parts)), sizes + 1)
    order = order[order < len(text)]
    order = order[order - first[owner[order]] <= sizes[owner[order]] - LENGTH]
    common = common_prefixes(raw, order)
    changes = np.flatnonzero(np.append(True, common[order[1:]] < LENGTH))
    times = np.add.reduceat(weights[owner[order]], changes) if len(order) else np.empty(0, int)
    again = order[np.repeat(times, np.diff(np.append(changes, len(order)))) > 1]
    masks = np.zeros(len(parts), np.int64)
    np.bitwise_or.at(masks, owner[again], np.int64(1) << (again - first[owner[again]]))
    return masks.tolist()


def _search(table: pa.Table) -> pa.Table:
    """Find the repeated strings of one shard."""
    names, weights = table["shared"].to_numpy(), table["times"].to_numpy()
    _, at = np.unique(names, return_inverse=True)
    # A piece whose shared bytes occur once can't repeat.
    rows = np.flatnonzero(np.bincount(at, weights)[at] > 1) if len(at) else np.empty(0, int)
    masks = repeated_strings(table["bytes"].take(rows).to_pylist(), weights[rows]) if len(rows) else []
    return pa.table({"piece": table["piece"].take(rows), "mask": pa.array(masks, pa.int64())})


def covered_bytes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, int]:
    """Which bytes the strings at ``starts`` cover, and in how many runs."""
    begins = np.zeros(len(raw), bool)
    begins[starts] = True
    upto = np.cumsum(begins)
    covered = upto > 0
    covered[LENGTH:] = upto[LENGTH:] > upto[:-LENGTH]
    return covered, int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum())


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["first", "count", "lead", "core", "region"]
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            found = [anchors(_bytes(text)) for text in batch.column(1)]
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            columns = [np.concatenate(column) for column in zip(*found)]
            arrays = [*(pa.array(c.astype(np.int32)) for c in columns[:3]), *map(pa.array, columns[3:])]
            yield pa.RecordBatch.from_arrays([keys, *arrays], ["key", *names])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"core": pa.int64(), "region": pa.int64(), "skip": pa.int32(), "shared": pa.int64(), "times": pa.int64(), "bytes": pa.binary()})
    for batch in batches:
        for text, regions in zip(batch.column(0), batch.column(1)):
            raw = _bytes(text)
            whole, hashes, rows = raw.tobytes(), RangeHashes(raw), []
            fields = (regions.values.field(name).to_pylist() for name in _REGION)
            for core, region, times, crowd, first, strings, lead in zip(*fields):
                width = 1 if crowd > CROWD else PIECE
                for low, count, high in pieces(first, strings, lead, width):
                    rows.append((core, region, low - first, high, times, whole[low : low + count + LENGTH - 1], width))
            columns = list(zip(*rows))
            shared, width = np.array(columns[3]), np.array(columns[6])
            columns[3] = hashes(shared, shared + LENGTH + 1 - width).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "others"]
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch, rows = whole.slice(start, 500), []
            for text, found in zip(batch.column(1), batch.column(2)):
                raw, kept, removed, spans = _bytes(text), None, 0, 0
                if found.is_valid:
                    at, masks = (found.values.field(name).to_numpy() for name in ("at", "mask"))
                    piece, nth = np.nonzero(np.unpackbits(masks.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                    covered, spans = covered_bytes(raw, at[piece] + nth)
                    removed, kept = int(covered.sum()), raw[~covered].tobytes()
                kept = raw.tobytes() if kept is None else kept
                rows.append((len(raw), removed, spans, sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types)), batch.column(3)], names)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """Remove each byte of ``docs`` that lies in a string of 200 bytes which
    also starts anywhere else, in the same or another text.

    Returns for every row the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken runs of removed bytes), ``kept_sha256``, ``kept`` (the text
    left, without remains of characters that were cut apart) and ``others``, a struct of the columns asked for.  Every copy of a string is removed, the first one too.

    A null text counts as an empty one.  Texts under 200 bytes stay whole.
    Repeated rows are copies and lose everything from 200 bytes on.  An empty
    table gives no rows.
    """
    before = scratch_tables()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    schema = "key binary, first int, count int, lead int, core bigint, region bigint"
    regions = materialize(texts.select("key", "text").mapInArrow(_anchor_rows, schema), "regions")

    one_of = F.min(F.struct("key", "first", "count", "lead")).alias("one")
    distinct = regions.groupBy("core", "region").agg(F.count("*").alias("times"), one_of)
    cores = distinct.groupBy("core").agg(F.sum("times").alias("all_times"), F.count("*").alias("crowd")).filter("all_times > 1")
    wanted = materialize(distinct.join(cores, "core").select("core", "region", "times", "crowd", "one.*"), "repeated-regions")

    # As many as the text has regions.
    by_text = wanted.groupBy("key").agg(F.collect_list(F.struct(*_REGION)).alias("regions"))
    schema = "core bigint, region bigint, skip int, shared bigint, times bigint, bytes binary"
    cut = texts.join(by_text, "key").dropDuplicates(["key"]).select("text", "regions").mapInArrow(_cut, schema)
    cut = materialize(cut.withColumn("piece", F.xxhash64("shared", "bytes")), "pieces")
    distinct_pieces = cut.groupBy("shared", "piece", "bytes").agg(F.sum("times").alias("times"))
    shards = (cut.agg(F.sum(F.length("bytes"))).first()[0] or 0) // SHARD + 1
    sharded = distinct_pieces.withColumn("shard", F.pmod("shared", F.lit(shards)))
    found = sharded.groupBy("shard").applyInArrow(_search, "piece bigint, mask bigint").filter("mask != 0")
    masks = materialize(cut.select("core", "region", "skip", "piece").join(found, "piece").drop("piece"), "repeats")

    again = regions.join(masks, ["core", "region"]).select("key", (F.col("first") + F.col("skip")).alias("at"), "mask")
    # As many as the text has pieces; copies of a text agree on them.
    spans = again.distinct().groupBy("key").agg(F.collect_list(F.struct("at", "mask")).alias("found"))
    spans = materialize(spans, "spans")
    remove_scratch(docs.sparkSession, [t for t in scratch_tables()[:-1] if t not in before])
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string"
    whole = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.struct(F.lit(0).alias("_"), *others).alias("others"))
    schema += f", others {whole.schema['others'].dataType.simpleString()}"
    found = whole.withColumn("key", F.unhex(F.md5("text"))).join(spans, "key", "left").select("id", "text", "found", "others")
    return found.mapInArrow(_remove, schema).withColumnRenamed("id", id_col)


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated strings from all documents; returns what was removed where."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept", "others")
