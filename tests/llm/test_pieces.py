from __future__ import annotations

import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.llm.pieces import PieceModel, decode_tokens, default_model, encode_texts

ODD = ["", " ", "  a  b", "hello\nworld\t x", "▁a▁", "日本語 テキスト 😀😀x é", "    def f(x):\n        return  x", "a" * 999, "\0a\0"]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(default_model())


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("  \nthe ingab.,-=é"), st.characters(exclude_categories=["Cs"]))), min_size=1, max_size=4))
def test_equals_the_library(model, library, texts):
    assert [ids.tolist() for ids in model.encode(texts)] == library.encode(texts)
    assert [model.decode(ids) for ids in library.encode(texts)] == library.decode(library.encode(texts))


def test_words_of_random_syllables(model, library):
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("th er on an re tion ß ö eau".split(), k=5)) for _ in range(400)) for _ in range(20)]
    assert [ids.tolist() for ids in model.encode(texts)] == library.encode(texts)


def test_round_trip_of_odd_rows(documents):
    rows = [(i, text) for i, text in enumerate(ODD)] + [(None, "no id"), (90, None), (91, "x y " * 50_000), (3, "again"), (3, "again")]
    docs = documents(rows).withColumns({c: F.lit(1) for c in ("id", "token_ids", "n_tokens")})
    tokens = encode_texts(docs, default_model())
    found = decode_tokens(tokens, default_model()).toPandas()
    assert len(found) == len(rows)
    texts = dict(zip(found.doc_id.fillna(-1), found.text))
    assert all(texts[-1 if i is None else i] == (t or "").replace("▁", " ") for i, t in rows if i != 3)
    assert (found.n_tokens == found.token_ids.map(len)).all()
    assert encode_texts(docs.limit(0), default_model()).count() == 0
