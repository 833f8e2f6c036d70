"""Words that stand together more often than they would by chance.

The suffixes of a text are its words, each with the words that follow it, cut
to the longest phrase of interest.  Sorted, they form a suffix tree whose leaves
know how often they occur; a phrase's count is the total of the leaves below it.
Neighbouring prefixes are grouped so that each group's tree fits in memory, and
the trees are built on their own.

A suffix is cut early where two neighbouring words are too rare together to be
part of a result, which leaves out most of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.rolling import RangeHashes
from shopstar.operators.keys import top_k_per_group
from shopstar.session import materialize

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
#: Texts are read in stretches of about so many bytes, cut where a piece ends.
STRETCH = 1 << 20
#: Hashes that a task sorts at once.
HELD_HASHES = 1 << 19
#: Leaves of one tree.
TREE_LEAVES = 1 << 18
#: Frequent words and pairs are kept as bits of a table of fixed size (8 MB).  Where
#: different ones share a bit, more suffixes are kept than needed; none is lost.
FILTER_BITS = 26

_KIND = np.zeros(256, np.uint8)
_KIND[list(SPACES)], _KIND[list(BREAKS)] = 1, 2
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[ord("\t")] = ord(" ")


class Words(NamedTuple):
    """The words of a stretch of text; one space stands between those of a piece."""

    data: np.ndarray
    hashes: RangeHashes
    starts: np.ndarray
    ends: np.ndarray
    #: Whether the next word stands in the same piece.
    followed: np.ndarray
    #: Number of each word's language, and what to add to its hashes.
    lang: np.ndarray
    salt: np.ndarray


def _stretches(raw: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(raw):
        size = STRETCH
        while first + size < len(raw) and not (breaks := np.flatnonzero(_KIND[raw[first : first + size]] == 2)).size:
            size *= 2
        end = len(raw) if first + size >= len(raw) else first + int(breaks[-1]) + 1
        yield first, end
        first = end


def _words(batch: pa.RecordBatch) -> Iterator[tuple[list[str], Words]]:
    """Words of the batch's texts, each of which ends with a line break."""
    langs = batch.column(0).dictionary_encode()
    names = langs.dictionary.to_pylist()
    salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names], np.uint64)
    texts = batch.column(1)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
    codes = np.asarray(langs.indices)
    for first, end in _stretches(raw):
        part = raw[first:end]
        kind = _KIND[part]
        kept = np.flatnonzero((kind != 1) | (np.concatenate([[2], kind[:-1]]) == 0))
        kind, data = kind[kept], _PLAIN[part[kept]]
        edges = np.diff(kind == 0, prepend=False, append=False).nonzero()[0]
        starts, ends = edges[::2], edges[1::2]
        followed = np.zeros(len(starts), bool)
        followed[:-1] = (kind[ends[:-1]] == 1) & (starts[1:] == ends[:-1] + 1)
        lang = codes[np.searchsorted(offsets, kept[starts] + first, "right") - 1]
        yield names, Words(data, RangeHashes(data), starts, ends, followed, lang, salts[lang])


def _singles(words: Words) -> np.ndarray:
    return words.hashes(words.starts, words.ends) + words.salt


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words with a next one in their piece, and the hashes of both together."""
    at = np.flatnonzero(words.followed)
    return at, words.hashes(words.starts[at], words.ends[at + 1]) + words.salt[at]


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts words and pairs by their hashes."""
    held: list[np.ndarray] = []

    def counts() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    for batch in batches:
        for _, words in _words(batch):
            held += [_singles(words), _pairs(words)[1]]
            if sum(map(len, held)) > HELD_HASHES:
                yield counts()
    if held:
        yield counts()


def _frequent_bits(counted: DataFrame, least: int) -> np.ndarray:
    """The table of bits: at most 2**(FILTER_BITS - 6) rows come to the driver."""
    place = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    rows = materialize(
        counted.groupBy("hash")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= least)
        .select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("at"))
        .agg(F.bit_or(bit).alias("bits")),
        "frequent",
    ).toArrow()
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint64)


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The stretches ``[start, end)``, each with a space behind it."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts + 1, out=offsets[1:])
    source = np.arange(offsets[-1], dtype=np.int32) + np.repeat((starts - offsets[:-1]).astype(np.int32), np.diff(offsets))
    found = data[np.minimum(source, len(data) - 1)]
    found[offsets[1:] - 1] = ord(" ")
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(found))


def _suffix_counter(table, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts equal suffixes; an empty one stands for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            for names, words in _words(batch):
                at, pairs = _pairs(words)
                goes_on = np.zeros(len(words.starts) + longest, bool)
                goes_on[at] = _known(bits, pairs)
                last, whole = np.arange(len(words.starts)), np.ones(len(words.starts), bool)
                for more in range(longest - 1):
                    whole &= goes_on[more : more + len(whole)]
                    last += whole
                kept = np.flatnonzero(_known(bits, _singles(words)))
                starts, ends = words.starts[kept], words.ends[last[kept]]
                _, first, n = np.unique(words.hashes(starts, ends) + words.salt[kept], return_index=True, return_counts=True)
                total = np.bincount(words.lang, minlength=len(names))
                lang = pa.array(np.concatenate([words.lang[kept[first]], np.arange(len(names))]), pa.int32())
                suffixes = pa.concat_arrays([_texts(words.data, starts[first], ends[first]), pa.array([""] * len(names))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names).take(lang), suffixes, pa.array(np.concatenate([n, total]))], ["lang", "phrase", "n"]
                )

    return count


def _tree_counter(least: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the counts of phrases from trees of sorted suffixes.

    The first and last branch of a tree can go on in its neighbours; their
    counts are given however small they are, to be added up.
    """

    def tree(leaves: pa.Table) -> Iterator[pa.RecordBatch]:
        leaves = leaves.combine_chunks()
        names, texts = leaves["lang"].combine_chunks().dictionary_encode(), leaves["phrase"].combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
        hashes, n = RangeHashes(data), leaves["n"].to_numpy()
        lang = np.asarray(names.indices)
        spaces = np.flatnonzero(data == ord(" "))
        before = np.searchsorted(spaces, offsets)
        for depth in range(1, longest + 1):
            deep = np.flatnonzero(np.diff(before) >= depth)
            if not len(deep):
                return
            ends = spaces[before[deep] + depth - 1]
            prefix = hashes(offsets[deep], ends)
            new = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (lang[deep][1:] != lang[deep][:-1])]))
            totals = np.add.reduceat(n[deep], new)
            given = totals >= least
            given[[0, -1]] = True
            first = new[given]
            yield pa.RecordBatch.from_arrays(
                [
                    names.dictionary.take(pa.array(lang[deep[first]])),
                    _texts(data, offsets[deep[first]], ends[first]),
                    pa.array(totals[given]),
                ],
                ["lang", "phrase", "n"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TREE_LEAVES:
                yield from tree(pa.Table.from_batches(held))
                held = []
        if sum(b.num_rows for b in held):
            yield from tree(pa.Table.from_batches(held))

    return count


def count_phrases(docs: DataFrame, least: int = 30, longest: int = 4, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs, per language,
    from ``least`` times on: ``lang``, ``phrase`` and ``n``.  The row with an
    empty phrase counts all words."""
    spark = docs.sparkSession
    ended = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.concat(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit("\n")).alias("text"),
    )
    table = spark.sparkContext.broadcast(_frequent_bits(ended.mapInArrow(_count_short, "hash long, n long"), least))
    schema = "lang string, phrase string, n long"
    found = ended.mapInArrow(_suffix_counter(table, longest), schema)
    suffixes = materialize(found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "suffixes")
    trees = 1 + suffixes.count() // TREE_LEAVES
    leaves = suffixes.filter("phrase != ''").repartitionByRange(trees, "lang", "phrase").sortWithinPartitions("lang", "phrase")
    counted = leaves.mapInArrow(_tree_counter(least, longest), schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    frequent = counted.filter(F.col("n") >= least).withColumn("phrase", F.rtrim("phrase"))
    return frequent.unionByName(suffixes.filter("phrase = '' AND n > 0"))


def mine_phrases(
    docs: DataFrame,
    least: int = 30,
    longest: int = 4,
    top: int = 2000,
    covered_percent: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language whose
    words belong together most.

    Words are separated by spaces and tabs, after lower-casing A-Z; a phrase
    doesn't cross ``. , ; : ! ?`` or a line end.  A phrase that occurs ``a``
    times scores ``floor(2000000 a / (l + r))`` at its weakest cut into a first
    part with ``l`` and a rest with ``r`` occurrences; of equal cuts the
    earliest counts.  Phrases under ``least`` occurrences are left out, and so
    are those that stand inside a longer phrase at least ``covered_percent`` of
    the time.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``, ranked by score, ``a`` and phrase.  A null
    language is ``und``; a null text has no words; texts of any length are read
    whole.  Repeated rows count each time.  Other columns are ignored.  An empty
    table gives no rows.
    """
    counts = materialize(count_phrases(docs, least, longest, text_col, lang_col), "phrases")
    split = F.split("phrase", " ")
    phrases = counts.filter("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), split.alias("words"))

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    cut = F.col("cut")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("first"), part(cut + 1, F.size("words") - cut).alias("rest")
    )
    known = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]
    )
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    weakest = known.select("*", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inside = phrases.filter(F.size("words") > 2).select("*", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inside = inside.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    covered = inside.groupBy("lang", part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = weakest.join(covered, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True))
    )
    rows = own.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    best = top_k_per_group(rows, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    words = counts.filter("phrase = ''").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of two to four words in each language."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
