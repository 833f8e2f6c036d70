from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstar.llm import line_dedup
from shopstar.llm.line_dedup import BLANKS, LOWER, UPPER, drop_shared_lines


def plain(texts, least, min_chars=1):
    """The same rules, one document at a time."""

    def key(line):
        return line.strip(BLANKS).translate(str.maketrans(UPPER, LOWER))

    split = [(text or "").split("\n") for text in texts]
    found = Counter(k for lines in split for k in {key(line) for line in lines})
    kept = [[x for x in lines if len(key(x)) < min_chars or found[key(x)] < least] for lines in split]
    return [("\n".join(k), len(lines), len(lines) - len(k)) for k, lines in zip(kept, split)]


def results(left):
    return [(r.text, r.n_lines, r.n_dropped) for r in left.orderBy("doc_id").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["Menu", " menu\t", "É", "é", "", " ", "one", "ONE\r", "a\x85"]), max_size=6), min_size=1, max_size=9))
def test_equals_the_rules_applied_to_each_document(spark, texts):
    joined = ["\n".join(lines) for lines in texts]
    docs = spark.createDataFrame(list(enumerate(joined)), "doc_id long, text string")
    assert results(drop_shared_lines(docs, 2)) == plain(joined, 2)


def test_nulls_repeats_ties_and_a_very_long_text(spark):
    long_text = "\n".join(f"line {i % 50_000}" for i in range(100_000)) + "\nshared"
    texts = [None, "", "shared\nshared\nown", "Shared \nother", long_text]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert results(drop_shared_lines(docs, 3)) == plain(texts, 3)
    # A row that comes three times is one document.
    again = docs.filter("doc_id = 2")
    repeated = again.unionAll(again).unionAll(again)
    assert results(drop_shared_lines(repeated, 2)) == [("shared\nshared\nown", 3, 0)] * 3


def test_frequent_lines_beyond_the_broadcast_ones(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_LINES", 2)
    texts = ["\n".join(f"part {i}" for i in range(d, 9)) for d in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert results(drop_shared_lines(docs, 4)) == plain(texts, 4)


def test_columns_of_the_same_names_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a\nb", "x", 7, "l")], "doc_id long, text string, row string, N_lines int, `li.nes` string")
    left = drop_shared_lines(docs, 1)
    assert left.columns == ["doc_id", "text", "row", "li.nes", "n_lines", "n_dropped"]
    assert left.first() == (1, "", "x", "l", 2, 2)
    assert drop_shared_lines(docs.filter(F.lit(False))).count() == 0
