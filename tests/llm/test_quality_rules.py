from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.llm.quality_rules import count_rules, gram_buckets, gram_log_ratios, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted_slowly(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [words[i : i + 3] for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab #é\n\t\x0b\x1c\x85 |", max_size=60))
def test_counts_equal_their_definition(text):
    assert count_rules(text) == counted_slowly(text)


def test_short_texts_have_no_grams():
    assert len(gram_buckets("abc")) == 0
    assert len(gram_buckets("abcd")) == 1


# Invented prose and junk.
GOOD = "the river bends past old mills and quiet farms where people mend nets before winter comes "
JUNK = "BUY%%% NOW### CHEAP*** DEAL$$$ CLICK&&& "


def test_junk_is_rejected_and_clean_text_kept(spark, documents):
    draw = random.Random(5)
    clean = [(i, " ".join(draw.choices(GOOD.split(), k=90))) for i in range(60)]
    junk = [(100 + i, " ".join(w + "%%%#" for w in draw.choices(GOOD.split(), k=90))) for i in range(15)]
    odd = [(200, None), (201, ""), (202, JUNK * 40), (203, "x" * 300_000), (None, clean[0][1]), (3, clean[3][1])]
    trusted = spark.createDataFrame([(i,) for i in range(0, 40)] + [(None,), (999,)], "doc_id bigint")
    docs = documents(clean + junk + odd).withColumns({c: F.lit(1) for c in ("id", "score", "kept", "n_words")})
    judged = judge_quality(docs, trusted).toPandas()
    assert len(judged) == len(clean + junk + odd)
    is_clean = judged.doc_id.isna() | (judged.doc_id < 100)
    assert (judged.kept == is_clean).all()
    assert judged.base_failed[judged.doc_id.isin([200, 201, 202, 203])].all()


def test_every_trusted_document_counts(spark):
    # Each document has one run of four bytes, so each trusted one can be told from the ratios.
    docs = spark.range(45_000).select("id", F.lpad(F.hex("id"), 4, "0").alias("text"))
    ratios = gram_log_ratios(docs, docs.filter("id < 30000").select("id"))
    texts = [f"{i:04X}" for i in range(45_000)]
    buckets = [int(gram_buckets(text)[0]) for text in texts]
    others = set(buckets[30_000:])
    good = [b for b in buckets[:30_000] if b not in others]
    assert min(ratios[good]) > 0 > max(ratios[list(others.difference(buckets[:30_000]))])


def test_without_trusted_documents_only_the_counts_decide(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint")
    text = " ".join(f"w{i}" for i in range(80))
    assert judge_quality(documents([(1, text)]), none).first().kept
    assert judge_quality(documents([]), none).count() == 0
