from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm import top_products as search


def by_brute_force(ids, vectors, is_query, k):
    found = []
    for own, query in zip(ids, vectors):
        if is_query(own):
            scored = sorted((-int(v @ query), i) for i, v in zip(ids, vectors) if i != own)[:k]
            found += [(own, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)]
    return found


@pytest.mark.parametrize("spread", [0.0, 1.5])
@pytest.mark.parametrize("noise", [0.05, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread, noise):
    monkeypatch.setattr(search, "BUCKET", 32)
    random = np.random.default_rng(int(10 * (spread + noise)))
    centres = random.normal(size=(6, 12))
    vectors = centres[random.integers(0, 6, 900)] + noise * random.normal(size=(900, 12))
    vectors *= 40 * np.exp(spread * random.normal(size=(900, 1)))
    vectors = np.floor(vectors).astype(np.int64)
    vectors[100:140] = vectors[100]
    vectors[5] = 0
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>")
    found = search.top_products(frame, "id % 20 = 0", 7)
    rows = sorted(map(tuple, found.select("query_id", "rank", "vec_id", "score").collect()))
    assert rows == by_brute_force(range(900), vectors, lambda i: i % 20 == 0, 7)


def test_large_integers_stay_exact(spark):
    vectors = [(0, [3 * 10**9, 1]), (1, [3 * 10**9, 1]), (2, [3 * 10**9, 2])]
    found = search.top_products(spark.createDataFrame(vectors, "vec_id bigint, vector array<bigint>"), "id = 0")
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(2, 9 * 10**18 + 2), (1, 9 * 10**18 + 1)]


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [1, 2]), (1, [1, 2]), (2, None), (3, [1, None]), (None, [9, 9]), (4, [1]), (20, [0, 0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    frame = frame.withColumns({"id": F.lit(7), "dims": F.lit(1), "score": F.lit("x")})
    found = search.top_products(frame, "id % 20 = 0").toPandas().sort_values(["query_id", "rank"])
    assert found[["query_id", "vec_id", "score"]].values.tolist() == [[0, 1, 5], [0, 20, 0], [20, 0, 0], [20, 1, 0]]
    assert search.top_products(frame.limit(0), "id % 20 = 0").count() == 0


def test_embeddings_of_a_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    vectors = np.floor(64 * np.array(table.embedding.tolist(), dtype=float)).astype(np.int64)
    expected = by_brute_force(table.vec_id.tolist(), vectors, lambda i: i % 20 == 0, 20)
    found = search.search_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
