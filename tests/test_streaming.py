"""Streaming jobs: the drained stream equals the batch job, also across a
restart and a re-run epoch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shopstar.operators import dimensions
from shopstar.plans import staging
from shopstar.streaming import csv_stream, staging_stream, watermark_stream
from tests import golden as g


def _extracts_with_versions():
    later = dt.datetime(2021, 3, 1, 3, 0, 0)
    orders = g.orders()
    re_sent = list(orders[2])
    re_sent[2], re_sent[6], re_sent[7] = later, "wc-completed", D("39.00")
    conflict_a, conflict_b = list(orders[3]), list(orders[3])
    conflict_a[2] = conflict_b[2] = later
    conflict_b[7] = D("21.00")
    return orders + [tuple(re_sent), tuple(conflict_a), tuple(conflict_b), orders[0]]


def _keyed(rows):
    return sorted(tuple((v is not None, v) for v in r) for r in rows)


def test_stream_staging_survives_restart(spark, tmp_dir):
    g.write_extracts(spark, f"{tmp_dir}/x", g.stores(), _extracts_with_versions(), g.items())
    orders = spark.read.parquet(f"{tmp_dir}/x/order_extract.parquet")
    first, second = orders.filter(F.col("loaded_at") == g.LOADED), orders.filter(F.col("loaded_at") > g.LOADED)
    first.coalesce(1).write.parquet(f"{tmp_dir}/in/a")
    codes = dimensions.upsert_dim_store(spark.read.parquet(f"{tmp_dir}/x/store_feed.parquet")).dim_store.select("store_code")
    stream = spark.readStream.schema(orders.schema).parquet(f"{tmp_dir}/in/*")
    args = (codes, f"{tmp_dir}/state", f"{tmp_dir}/checkpoint", True)
    staging_stream.start_order_staging(stream, *args).awaitTermination()
    second.coalesce(1).write.parquet(f"{tmp_dir}/in/b")
    stream = spark.readStream.schema(orders.schema).parquet(f"{tmp_dir}/in/*")
    staging_stream.start_order_staging(stream, *args).awaitTermination()
    got = staging_stream.current_staged_orders(spark, f"{tmp_dir}/state", codes, orders).accepted
    want = staging.stage_orders(spark, f"{tmp_dir}/x")
    assert _keyed(got.collect()) == _keyed(want.select(*got.columns).collect())
    daily = staging_stream.current_daily(spark, f"{tmp_dir}/state")
    want_daily = want.groupBy("store_code", (F.date_format("order_created_utc", "yyyyMMdd").cast("int")).alias("date_key")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue")
    )
    assert _keyed(daily.collect()) == _keyed(want_daily.select(*daily.columns).collect())
    assert daily.filter("store_code = 'BB'").collect()[0]["net_revenue"] == D("39.00")


def test_rerun_epoch_changes_nothing(spark, tmp_dir):
    g.write_extracts(spark, f"{tmp_dir}/x", g.stores(), _extracts_with_versions(), g.items())
    orders = spark.read.parquet(f"{tmp_dir}/x/order_extract.parquet")
    codes = spark.createDataFrame([(c,) for c in ("AA", "BB", "CC", "DD", "EE")], "store_code string")
    handle = staging_stream.make_batch_handler(spark, codes, f"{tmp_dir}/state", with_daily=True)
    handle(orders.filter(F.col("loaded_at") == g.LOADED), 0)
    handle(orders.filter(F.col("loaded_at") > g.LOADED), 1)
    once = staging_stream.current_daily(spark, f"{tmp_dir}/state").collect()
    handle(orders.filter(F.col("loaded_at") > g.LOADED), 1)
    assert _keyed(staging_stream.current_daily(spark, f"{tmp_dir}/state").collect()) == _keyed(once)


def test_watermark_drops_rows_behind_earlier_batches(spark, tmp_dir):
    l1, l2, l3 = (dt.datetime(2024, m, 1, 3, 0) for m in (1, 2, 3))
    t = dt.datetime(2023, 12, 20, 12, 0)
    rows = [
        ("AA", 1, t, l1),
        ("AA", 2, t - dt.timedelta(days=60), l1),  # first batch: no watermark, kept
        ("aa ", 3, t - dt.timedelta(days=36), l2),  # behind max(t) - 35 days: dropped
        ("AA", 4, t - dt.timedelta(days=34), l2),  # kept
        ("AA", 1, t + dt.timedelta(days=1), l2),  # key seen before: not counted again
        ("BB", 5, None, l2),  # no creation time: ignored
        ("BB", 6, t + dt.timedelta(days=40), l2),
        ("BB", 7, t, l3),  # behind (t + 40) - 35 days: dropped
    ]
    df = spark.createDataFrame(rows, "store_code string, order_id bigint, order_created_utc timestamp_ntz, loaded_at timestamp")
    handle = watermark_stream.make_batch_handler(spark, f"{tmp_dir}/state")
    handle(df.filter(F.col("loaded_at") < l3), 0)
    handle(df.filter(F.col("loaded_at") == l3), 1)
    got = sorted((r["store_code"], r["day"], r["orders"], r["late_dropped_rows"]) for r in watermark_stream.current_counts(spark, f"{tmp_dir}/state").collect())
    assert got == [
        ("AA", dt.date(2023, 10, 21), 1, 1),
        ("AA", dt.date(2023, 11, 16), 1, 1),
        ("AA", dt.date(2023, 12, 20), 1, 1),
        ("BB", dt.date(2024, 1, 29), 1, 1),
    ]


def test_idle_batches_and_split_loads_keep_the_watermark(spark, tmp_dir):
    l1, l2 = dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 2, 1, 3)
    t = dt.datetime(2023, 12, 20, 12)
    schema = "store_code string, order_id bigint, order_created_utc timestamp_ntz, loaded_at timestamp"
    first = spark.createDataFrame([("AA", 1, t, l1)], schema)
    # The same extract batch goes on in a later step, behind its own latest row.
    rest = spark.createDataFrame([("AA", 2, t - dt.timedelta(days=60), l1)], schema)
    idle = spark.createDataFrame([("AA", 9, None, l1)], schema)
    last = spark.createDataFrame([("AA", 1, t, l2), ("AA", 3, t - dt.timedelta(days=36), l2)], schema)
    handle = watermark_stream.make_batch_handler(spark, f"{tmp_dir}/state")
    for epoch, batch in enumerate([first, idle, rest, idle, last, idle]):
        handle(batch, epoch)
    got = sorted(map(tuple, watermark_stream.current_counts(spark, f"{tmp_dir}/state").collect()))
    assert got == [("AA", dt.date(2023, 10, 21), 1, 1), ("AA", dt.date(2023, 12, 20), 1, 1)]


def test_order_of_arrival_does_not_change_what_is_late(spark, tmp_dir):
    l1, l2, l3 = (dt.datetime(2024, m, 1, 3) for m in (1, 2, 3))
    t = dt.datetime(2023, 12, 20, 12)
    rows = [("AA", 1, t, l1), ("AA", 2, t + dt.timedelta(days=40), l2), ("AA", 3, t, l3), ("AA", 3, t, l3)]
    df = spark.createDataFrame(rows, "store_code string, order_id bigint, order_created_utc timestamp_ntz, loaded_at timestamp")
    handle = watermark_stream.make_batch_handler(spark, f"{tmp_dir}/state")
    for epoch, load in enumerate([l3, l1, l2]):
        handle(df.filter(F.col("loaded_at") == load), epoch)
    got = sorted(map(tuple, watermark_stream.current_counts(spark, f"{tmp_dir}/state").collect()))
    assert got == [("AA", dt.date(2023, 12, 20), 1, 2), ("AA", dt.date(2024, 1, 29), 1, 2)]


def test_state_holds_no_personal_data(spark, golden, tmp_dir):
    orders = spark.read.parquet(f"{golden}/order_extract.parquet").withColumn("billing_email", F.lit("made-up@shop.example"))
    codes = orders.select("store_code").distinct()
    staging_stream.make_batch_handler(spark, codes, f"{tmp_dir}/state", with_daily=True)(orders, 0)
    lines = [("orders_AA_1.csv", 1, "order_id,billing_email,order_created_utc,net_revenue"), ("orders_BB_1.csv", 1, "order_id")]
    lines += [("orders_AA_1.csv", 2, "1,made-up@shop.example,2025-01-02 00:00:00,1.00")]
    frame = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    csv_stream.make_batch_handler(spark, f"{tmp_dir}/csv")(frame, 0)
    stored = spark.read.option("recursiveFileLookup", True).format("binaryFile")
    for root in ("state", "csv"):
        files = stored.load(f"{tmp_dir}/{root}")
        assert files.count() > 0
        assert files.filter(F.col("content").cast("string").contains("made-up@")).count() == 0
    per_file = sorted(map(tuple, csv_stream.ingested(spark, f"{tmp_dir}/csv")[2].collect()))
    assert per_file == [("orders_AA_1.csv", 1, 0), ("orders_BB_1.csv", 0, 0)]


def test_summaries_hold_a_second_row_only_where_rows_differ(spark, tmp_dir):
    g.write_extracts(spark, f"{tmp_dir}/x", g.stores(), _extracts_with_versions(), g.items())
    orders = spark.read.parquet(f"{tmp_dir}/x/order_extract.parquet")
    assert staging_stream.version_summary(orders).filter("lo IS NOT NULL").count() == 1
    # The differing rows of one load may also arrive in separate micro-batches.
    parts = [staging_stream.version_summary(orders.filter(c)) for c in ("net_revenue = 21", "net_revenue <> 21 OR net_revenue IS NULL")]
    codes = spark.createDataFrame([(c,) for c in ("AA", "BB", "CC", "DD", "EE")], "store_code string")
    rejected = staging_stream.staged_from_versions(parts[0].unionByName(parts[1]), codes).rejected
    assert rejected.filter("array_contains(reasons, 'duplicate_key')").count() == 1
