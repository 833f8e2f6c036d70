from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopstar.llm.mixing import mix_sources, repeat_by_mix, source_targets


def filled(sizes: list[int], weights: list[float], share: float) -> list[float]:
    """Targets found step by step: cut at twice the size, deal the excess again by weight."""
    target, todo = [0.0] * len(sizes), share * sum(sizes)
    free = set(range(len(sizes)))
    while free and todo > 1e-9:
        total = sum(weights[i] for i in free)
        for i in free:
            target[i] += todo * weights[i] / total
        todo = sum(max(0.0, t - 2 * s) for t, s in zip(target, sizes))
        target = [min(t, 2.0 * s) for t, s in zip(target, sizes)]
        free = {i for i in free if target[i] < 2 * sizes[i]}
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 500, 3, 900, 40], [7], [5, 0, 5, 1000], [0, 0]])
def test_targets_equal_repeated_resharing(spark, sizes):
    rows = [(f"s{i}", n) for i, n in enumerate(sizes)]
    frame = spark.createDataFrame(rows, "source string, source_size bigint")
    found = {r.source: r.target for r in source_targets(frame, (5.0, 2.0, 1.0), 1.5, 2.0).collect()}
    expected = filled(sizes, [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))], 1.5)
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected)


def test_taken_words_come_near_targets(documents):
    rows = [(i, "w " * (1 + i * 7 % 50), f"s{i % 4}" if i % 9 else None) for i in range(2000)]
    rows += [(5000, None, "s0"), (5001, " \t\n", "s1"), (None, "a b", "s2"), (3, "a b c", "s3"), (3, "a b c", "s3")]
    mixed = mix_sources(documents(rows)).toPandas()
    assert len(mixed) == len(rows)
    assert (mixed.taken <= 2 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "max"})
    assert ((by_source.taken - by_source.target).abs() <= by_source["size"]).all()
    assert len(by_source) == 5


def test_reruns_agree_and_longer_documents_are_likelier(documents):
    docs = documents([(i, "w " * (10 if i % 2 else 40), f"s{i % 3}") for i in range(3000)])
    first = mix_sources(docs).toPandas().sort_values("doc_id").reset_index(drop=True)
    again = mix_sources(docs.repartition(7)).toPandas().sort_values("doc_id").reset_index(drop=True)
    assert first.equals(again)
    sampled = first[(first.target % first.source_size) > 0]
    copies = (sampled.taken / sampled["size"]).groupby(sampled["size"]).mean()
    assert copies[40] > copies[10]


def test_empty_table_and_extra_columns(documents):
    assert mix_sources(documents([])).count() == 0
    clashing = documents([(1, "a"), (2, "b b")]).withColumns({c: F.lit("x") for c in ("id", "size", "bin", "target")})
    assert mix_sources(clashing).count() == 2


def test_repeated_rows_keep_columns_of_any_name(spark, documents):
    docs = documents([(i, "some words " * (i + 1), "web") for i in range(20)]).withColumns({c: F.lit(c) for c in ("row", "mix", "size")})
    mixed = repeat_by_mix(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r)[-3:] for r in mixed.collect()} == {("row", "mix", "size")}


def test_null_texts_have_no_words_in_any_mode(spark, documents):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert {r["size"] for r in mix_sources(documents([(1, None), (2, "")])).collect()} == {0}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
