from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shopstar.llm import jaccard_join
from shopstar.llm.jaccard_join import join_similar


def runs_of(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def slowly(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Class and number of links of each row by comparing all pairs."""
    sets = [runs_of(text) for _, text in rows]
    links = [
        {j for j in range(len(rows)) if j != i and a and sets[j] and 5 * len(a & sets[j]) >= 4 * len(a | sets[j])}
        for i, a in enumerate(sets)
    ]
    found = {}
    for i, (key, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        found[key] = (min(rows[j][0] for j in seen), len(links[i]))
    return found


@pytest.mark.parametrize(("small", "block"), [(250, 600), (4, 15)])
def test_equals_comparing_all_pairs(documents, monkeypatch, small, block):
    monkeypatch.setattr(jaccard_join, "SMALL", small)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts: list[str | None] = []
    for copies in (1, 1, 1, 2, 3, 5, 9, 70):
        for _ in range(3 if copies < 70 else 1):
            words = draw.choices(vocabulary, k=draw.randint(60, 200))
            for _ in range(copies):
                edited = list(words)
                for _ in range(draw.randint(0, 5)):
                    edited[draw.randrange(len(edited))] = draw.choice(vocabulary)
                texts.append(" ".join(edited))
    texts += [passage + " " + " ".join(draw.choices(vocabulary, k=90)) for _ in range(40)]
    texts += [texts[5]] * 30 + [None, "", " \n", "two words", "two\twords", "two", "one two three four five"]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    docs = documents(rows).withColumns({c: F.lit(0) for c in ("id", "key", "node", "class_id", "sketch", "component")})
    found = {r.doc_id: (r.class_id, r.n_links) for r in join_similar(docs).collect()}
    assert found == slowly(rows)


def test_pairs_at_the_threshold_stay_together_in_deep_trees(spark):
    tokens = jaccard_join.TOKENS
    draw = random.Random(8)
    pairs = []
    for pair in range(1000):
        one = [draw.getrandbits(31) for _ in range(tokens)]
        other = list(one)
        for at in draw.sample(range(tokens), round(0.2 * tokens)):
            other[at] = -1 - one[at]
        pairs.append((pair, pair * 7919, one, other))
    together = spark.createDataFrame(pairs, "pair int, path bigint, one array<int>, other array<int>")
    together = together.withColumn("path", F.xxhash64("path"))
    for _ in range(8):
        below = [jaccard_join._children(F.col("path"), F.col(side)) for side in ("one", "other")]
        together = together.withColumn("path", F.explode(F.array_intersect(*below)))
    kept = together.select("pair").distinct().count() / len(pairs)
    assert (1 - kept) ** jaccard_join.RUNS < 1e-4


def test_repeated_rows_and_empty_table(documents):
    found = join_similar(documents([(3, "a b"), (3, "a b"), (None, "a b"), (None, None)])).collect()
    assert sorted((r.doc_id or -1, r.class_id or -1, r.n_links) for r in found) == [(-1, -1, 0), (-1, 3, 2), (3, 3, 2), (3, 3, 2)]
    assert join_similar(documents([])).count() == 0
