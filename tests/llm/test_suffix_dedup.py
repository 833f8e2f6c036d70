from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.llm import suffix_dedup
from shopstar.llm.suffix_dedup import LENGTH, common_prefixes, remove_repeats, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=60))
def test_suffix_array_equals_sorting(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text, np.int16), 5).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_common_prefixes_count_equal_bytes():
    draw = random.Random(4)
    raw = bytes(draw.choices(b"\0\xffa", k=900)) + b"ab" * 300
    order = np.array(sorted(range(len(raw) - LENGTH + 1), key=lambda i: raw[i:]))
    found = common_prefixes(raw, order)
    for before, at in zip(order, order[1:]):
        assert found[at] == next((i for i in range(LENGTH) if raw[before + i] != raw[at + i]), LENGTH)


def slowly(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    raw = [(t or "").encode() for t in texts]
    counts = Counter(r[i : i + LENGTH] for r in raw for i in range(len(r) - LENGTH + 1))
    found = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - LENGTH + 1):
            if counts[r[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        runs = sum(b and not a for a, b in zip([False, *gone], gone))
        found.append((len(r), int(gone.sum()), runs, sha256(bytes(np.frombuffer(r, np.uint8)[~gone])).hexdigest()))
    return found


@pytest.mark.parametrize("crowd", [2000, 3])
def test_equals_comparing_all_strings(documents, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    monkeypatch.setattr(suffix_dedup, "SHARD", 20_000)
    draw = random.Random(9)

    def prose(n: int) -> str:
        return "".join(draw.choices("abcdeé \n", k=n))

    passages = [prose(n) for n in (150, 196, 205, 260, 900)]
    texts: list[str | None] = [prose(draw.randint(0, 300)) + draw.choice(passages) + prose(draw.randint(0, 300)) for _ in range(60)]
    texts += [prose(100) + passages[3] + passages[3][:120] + passages[4] for _ in range(3)]
    texts += ["ab" * 300, "x" * 199, "x" * 200, "y" * 201, "word " * 90 + "end", None, "", texts[0], texts[0], prose(5000)]
    docs = documents(list(enumerate(texts))).withColumns({c: F.lit(0) for c in ("id", "key", "kept", "region", "n_bytes")})
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert found == dict(enumerate(slowly(texts)))


def test_repeated_ids_and_empty_table(documents):
    found = remove_repeats(documents([(None, "z" * 300), (1, "a"), (1, "a")])).collect()
    assert sorted(r.n_removed for r in found) == [0, 0, 300]
    assert remove_repeats(documents([])).count() == 0
