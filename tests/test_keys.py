"""Distributed numbering helpers against brute force, with rows spread over
many partitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstar.operators.keys import assign_surrogate_keys, previous_in_order, running_sum, top_k_by_count, top_k_per_group


def _data(spark, n=500, groups=4, seed=7):
    rnd = random.Random(seed)
    # One group holds most rows, as a hot shop would.
    rows = [(("g0" if rnd.random() < 0.6 else f"g{rnd.randrange(1, groups)}"), i, rnd.randrange(-50, 100)) for i in range(n)]
    rows.append((None, n, 5))
    return spark.createDataFrame(rows, "g string, id long, v long").repartition(7)


def test_surrogate_keys_equal_global_row_number(spark):
    df = _data(spark)
    keyed = assign_surrogate_keys(df, [F.col("g"), F.col("id")], "k")
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("g", "id")))
    got = {(r["g"], r["id"]): r["k"] for r in keyed.collect()}
    want = {(r["g"], r["id"]): r["k"] for r in expected.collect()}
    assert got == want


def test_running_sum_equals_brute_force(spark):
    df = _data(spark)
    out = running_sum(df, ["g"], [F.col("v").desc(), F.col("id")], "v", "cum")
    rows = df.collect()
    want = {}
    for g in {r["g"] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r["g"] == g), key=lambda r: (-r["v"], r["id"])):
            total += r["v"]
            want[r["id"]] = total
    assert {r["id"]: r["cum"] for r in out.collect()} == want


def test_previous_in_order_crosses_partitions(spark):
    df = _data(spark)
    out = previous_in_order(df, ["g"], [F.col("id")], ["v"])
    rows = sorted(df.collect(), key=lambda r: ((r["g"] is not None, r["g"]), r["id"]))
    want, last = {}, {}
    for r in rows:
        want[r["id"]] = last.get(r["g"], None)
        last[r["g"]] = r["v"]
    assert {r["id"]: r["prev_v"] for r in out.collect()} == want


def test_top_k_per_group_equals_sorting(spark):
    df = _data(spark)
    out = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5, salt_buckets=8)
    rows = df.collect()
    want = set()
    for g in {r["g"] for r in rows}:
        ranked = sorted((r for r in rows if r["g"] == g), key=lambda r: (-r["v"], r["id"]))[:5]
        want |= {(g, i + 1, r["id"]) for i, r in enumerate(ranked)}
    assert {(r["g"], r["rank"], r["id"]) for r in out.collect()} == want


def test_top_k_by_count_takes_per_group_k(spark):
    df = _data(spark).filter(F.col("g").isNotNull())
    sizes = df.groupBy("g").agg(F.ceil(F.count(F.lit(1)) * 0.1).cast("long").alias("k"))
    out = top_k_by_count(df, ["g"], [F.col("id")], sizes, "k")
    got = {r["g"]: r["n"] for r in out.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = {r["g"]: r["k"] for r in sizes.collect()}
    assert got == want
