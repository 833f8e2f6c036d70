"""Sharding: put documents into shards of near-equal bytes, equal texts together.

The texts are laid out in one line, ordered by a hash, and the line is cut
into contiguous shards.  The cuts come from the smallest shard capacity that
still fits all texts: a binary search over capacities, each tried by filling
shard after shard greedily.  A text whose copies exceed an even share gets a
shard of its own first, so that it doesn't set the capacity of the others.

The line is made of atoms that a cut never splits.  An atom is a range of the
hash, so it holds whole groups of equal texts, and there are at most
``ATOMS`` of them at any table size: the search works on that summary, and
documents are never sorted or moved to be assigned.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.session import materialize

#: Hash ranges that the cuts choose from; bounds what the search reads.
ATOMS = 1 << 16
#: Parts in which the rows of a shard are numbered, so that no task sees a whole shard.
NUMBERED_PARTS = 512


def cuts_for(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """Where greedy filling up to ``capacity`` starts each shard after the
    first, or None if ``shards`` shards do not hold all of ``sizes``.  No shard
    stays empty if there are enough sizes."""
    upto = [0, *accumulate(sizes)]
    starts, at = [], 0
    for later in reversed(range(shards)):
        full = bisect_right(upto, upto[at] + capacity) - 1
        at = min(full, max(len(sizes) - later, at))
        starts.append(at)
    return starts[:-1] if at == len(sizes) else None


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity at which ``shards`` contiguous shards hold all of ``sizes``."""
    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if cuts_for(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def shards_of(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of ``sizes``.  One above the even share of what is
    left has the shard to itself; the others are cut into the remaining shards."""
    alone: list[int] = []
    left = sum(sizes)
    for at in sorted(range(len(sizes)), key=lambda at: -sizes[at]):
        if sizes[at] * (shards - len(alone)) <= left:
            break
        alone.append(at)
        left -= sizes[at]
    own = set(alone)
    line = [at for at in range(len(sizes)) if at not in own]
    rest = [sizes[at] for at in line]
    cuts = cuts_for(rest, smallest_capacity(rest, shards - len(alone)), shards - len(alone)) or []
    found = [0] * len(sizes)
    for place, at in enumerate(line):
        found[at] = bisect_right(cuts, place)
    for shard, at in enumerate(alone, shards - len(alone)):
        found[at] = shard
    return found


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` shards.

    Returns the id, ``size`` (UTF-8 bytes of the text plus one for a
    separator), ``text_crc32`` (unsigned), ``shard`` (from 0) and ``slot``
    (the row's place in its shard, gapless from 0).

    Equal texts share a shard, so one text that fills more than a shard's
    share makes a large shard.  A null text counts as an empty one.  Repeated
    ids and rows keep one slot each.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
        ),
        "sizes",
    )
    atoms = [(r.atom, r.bytes) for r in sized.groupBy("atom").agg(F.sum("size").alias("bytes")).orderBy("atom").collect()]
    sizes = [size for _, size in atoms]
    placed = shards_of(sizes, shards)
    # Runs of atoms with one shard: at most two for each shard.
    starts = [(atoms[at][0], placed[at]) for at in range(len(atoms)) if not at or placed[at] != placed[at - 1]]
    shard = F.coalesce(*(F.when(F.col("atom") >= first, of) for first, of in reversed(starts)), F.lit(0))

    parted = sized.withColumn("shard", shard.cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(NUMBERED_PARTS)).cast("int")
    )
    # At most shards x NUMBERED_PARTS rows.
    counts = parted.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    return (
        parted.withColumn("place", place)
        .join(F.broadcast(offsets), ["shard", "part"])
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            "shard",
            (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"),
        )
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of near-equal bytes (law ``bytes``)."""
    placed = shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
