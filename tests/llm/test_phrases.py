from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstar.llm import phrases
from shopstar.llm.phrases import mine_phrases

PLAIN = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, least, top=2000):
    """Counts every phrase of every text in a dictionary."""
    found, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(PLAIN)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            found[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    rows = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            text = f" {' '.join(phrase)} "
            if any(len(p) > len(phrase) and text in f" {' '.join(p)} " and 100 * b >= 80 * a for p, b in frequent.items()):
                continue
            cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize(("stretch", "leaves"), [(1 << 22, 1 << 19), (40, 20)])
def test_equals_counting_every_phrase(spark, monkeypatch, stretch, leaves):
    monkeypatch.setattr(phrases, "STRETCH", stretch)
    monkeypatch.setattr(phrases, "TREE_LEAVES", leaves)
    rng = np.random.default_rng(3)
    parts = ["new york", "New  York\tcity", "the", "the é", "É", "of", ".", ", ", "\n", "a\x01", "a", "?!", " "]
    docs = [(["en", "de", None][i % 3], " ".join(rng.choice(parts, rng.integers(0, 12)))) for i in range(200)]
    table = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    assert sorted(map(tuple, mine_phrases(table, least=3).collect())) == plain(docs, 3)
    assert sorted(map(tuple, mine_phrases(table, least=3, top=4).collect())) == plain(docs, 3, 4)


def test_nulls_repeats_clashing_columns_and_a_very_long_text(spark):
    docs = [("en", None), ("en", ""), (None, "x y"), (None, "x y"), ("en", "one two three, " * 100_000)]
    table = spark.createDataFrame([(*d, 1, "p") for d in docs], "lang string, text string, n int, phrase string")
    assert sorted(map(tuple, mine_phrases(table, least=2).collect())) == plain(docs, 2)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
