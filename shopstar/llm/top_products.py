"""Exact top-k search by inner product, in buckets of similar length.

Queries and candidates meet in blocks.  Within a block the candidates are
sorted by length and cut into buckets.  The worst score still in a query's
top k, divided by the lengths of the query and of a bucket's longest vector,
is the cosine that a vector of the bucket has to reach.  If that is over 1,
the bucket is skipped.  If it is low, only length can prune, so the bucket is
read down to the length that could still reach the score.  If it is high,
the query's largest coordinates bound those of any match.  What is left is
verified by its inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.session import materialize

#: Vectors in a bucket of similar length.
BUCKET = 1024
#: From this local cosine threshold on, coordinates prune better than lengths.
COORDINATE_COSINE = 0.3
#: Coordinates of a query that are compared before the inner product.
FOCUS = 3
#: Queries and candidates that meet in one task.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 16384


def _could_match(query: np.ndarray, units: np.ndarray, lengths: np.ndarray, worst: float) -> np.ndarray:
    """Rows of a bucket, longest first, whose score with ``query`` may reach ``worst``."""
    size = float(np.linalg.norm(query))
    if worst <= 0 or not size:
        return np.arange(len(units))
    cosine = worst / (size * max(lengths[0], 1e-300)) * (1 - 1e-9)
    if cosine > 1:
        return np.arange(0)
    if cosine < COORDINATE_COSINE:
        return np.arange(np.searchsorted(-lengths, -worst / size * (1 - 1e-9), side="right"))
    rows = np.arange(len(units))
    unit = query / size
    for at in np.argsort(-np.abs(unit))[:FOCUS]:
        # Two unit vectors with this cosine differ in one coordinate by at most so much.
        middle, reach = unit[at] * cosine, np.sqrt((1 - cosine**2) * (1 - unit[at] ** 2)) + 1e-9
        low = middle - reach if -unit[at] < cosine else -1.0
        high = middle + reach if unit[at] < cosine else 1.0
        own = units[rows, at]
        rows = rows[(own >= low - 1e-9) & (own <= high + 1e-9)]
    return rows


def best_products(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id and the ids and scores of its ``k`` best vectors,
    ties to the smaller id; vectors with the query's id don't count."""
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    # Products are exact in floating point while they stay below 2**53.
    longest = max([0.0, *np.linalg.norm(queries.astype(float), axis=1)]) * max([0.0, *lengths[:1]])
    if longest < 2**52:
        vectors, queries = vectors.astype(float), queries.astype(float)
    for own_id, query in zip(query_ids, queries):
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(ids), BUCKET):
            bucket = slice(start, start + BUCKET)
            worst = float(best[-1]) if len(best) == k else -np.inf
            rows = start + _could_match(query.astype(float), units[bucket], lengths[bucket], worst)
            scores = (vectors[rows] @ query).astype(np.int64)
            keep = (ids[rows] != own_id) & (scores >= worst)
            best_ids, best = np.append(best_ids, ids[rows][keep]), np.append(best, scores[keep])
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
        yield own_id, best_ids, best


def top_products(
    vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each
    row for which the SQL condition ``is_query`` on ``id`` holds.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, exact for
    integer vectors.  Vectors are arrays of bigint.  Rows without an id, with a
    null vector or a null in it take no part, and vectors of different lengths
    never match.  Repeated rows count once.  An empty table gives no rows.
    """
    rows = materialize(
        vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
        .filter("id is not null and vector is not null and not exists(vector, x -> x is null)")
        .distinct()
        .withColumn("dims", F.size("vector")),
        "vectors",
    )
    queries = rows.filter(is_query)
    blocks = queries.count() // QUERY_BLOCK + 1
    parts = rows.count() // CANDIDATE_BLOCK + 1

    def spread(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Deal rows into ``own`` blocks and send each to every ``other`` block."""
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        found = list(
            best_products(*_columns(own), *_columns(others), k) if own.num_rows and others.num_rows else ()
        )
        return pa.table(
            {
                "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                "id": pa.array(np.concatenate([i for _, i, _ in found] or [[]]), pa.int64()),
                "score": pa.array(np.concatenate([s for _, _, s in found] or [[]]), pa.int64()),
            }
        )

    keys = ["block", "part", "dims"]
    asked = spread(queries, "block", blocks, "part", parts).groupBy(*keys)
    offered = spread(rows, "part", parts, "block", blocks).groupBy(*keys)
    found = asked.cogroup(offered).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    # Each task has sent at most k rows for a query.
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, id)"))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column("id").to_numpy(), vectors.reshape(table.num_rows, -1)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on
    components scaled by 64 and rounded down."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_products(embeddings.filter(finite).select("vec_id", scaled.alias("vector")), "id % 20 = 0", 20)
