from __future__ import annotations

import itertools
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.llm.sharding import cuts_for, shard_by_bytes, shards_of, smallest_capacity


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=8), st.integers(1, 4))
def test_smallest_capacity_equals_trying_all_cuts(sizes, shards):
    best = min(
        max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
        for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    )
    assert smallest_capacity(sizes, shards) == best
    assert cuts_for(sizes, best, shards) is not None


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=30), st.integers(1, 6))
def test_no_shard_stays_empty_where_there_are_enough_sizes(sizes, shards):
    placed = shards_of(sizes, shards)
    assert len(set(placed)) == min(len(sizes), shards)
    assert all(0 <= shard < shards for shard in placed)


def test_a_text_above_the_even_share_leaves_the_others_even(documents):
    rows = [(i, f"note {i} " * 20) for i in range(3000)] + [(5000 + i, "the same long text " * 50) for i in range(300)]
    placed = shard_by_bytes(documents(rows), 16).toPandas()
    held = placed.groupby("shard")["size"].sum()
    hot = placed[placed.doc_id >= 5000].shard.unique()
    assert len(held) == 16 and len(hot) == 1
    others = held.drop(hot)
    assert others.max() < 1.05 * others.min()


def test_equal_texts_share_a_shard_and_slots_are_gapless(documents):
    rows = [(i, f"text {i % 40} " * (1 + i % 7)) for i in range(400)]
    rows += [(500, None), (501, ""), (None, "no id"), (7, "again"), (7, "again"), (900, "ä" * 30_000)]
    placed = shard_by_bytes(documents(rows), 5).toPandas()
    assert len(placed) == len(rows)
    texts = {i: t or "" for i, t in rows if i is not None}
    known = placed[placed.doc_id.notna() & (placed.doc_id != 7)]
    assert all(size == len(texts[i].encode()) + 1 for i, size in zip(known.doc_id, known["size"]))
    assert all(crc == zlib.crc32(texts[i].encode()) for i, crc in zip(known.doc_id, known.text_crc32))
    assert placed.groupby("text_crc32").shard.nunique().max() == 1
    assert placed.shard.between(0, 4).all()
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_empty_table_and_extra_columns(documents):
    assert shard_by_bytes(documents([])).count() == 0
    clashing = documents([(1, "a"), (2, "b")]).withColumns({c: F.lit(0) for c in ("size", "shard", "slot", "part", "id")})
    assert shard_by_bytes(clashing).count() == 2
