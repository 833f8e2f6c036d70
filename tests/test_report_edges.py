from __future__ import annotations

from decimal import Decimal

from shopstar.operators import dimensions, facts, products, profiling, reports


def test_long_chain_of_variants_is_one_group(spark):
    # Variant i shares its product with i + 1 or its sku with i - 1, in turn.
    rows = [(i, "A", (i + 1) // 2, f"s{i // 2}") for i in range(200)]
    dim = spark.createDataFrame(rows, "product_key bigint, store_code string, product_id bigint, sku string")
    assert products.cross_store_sku_groups(dim).select("group_id", "group_size").distinct().collect() == [(0, 200)]


def test_variant_after_exactly_80_percent_is_b(spark):
    rows = [("A", i, 0, "", Decimal(1), Decimal(v)) for i, v in enumerate((70, 10, 9, 6, 5))]
    schema = "store_code string, product_id bigint, variation_id bigint, sku string, units decimal(22,3), item_revenue decimal(22,2)"
    found = products.abc_product_classes(spark.createDataFrame(rows, schema)).collect()
    assert {r.product_id: r.abc_class for r in found} == {0: "A", 1: "A", 2: "B", 3: "B", 4: "C"}


def test_grand_total_without_orders(spark):
    orders = spark.createDataFrame([], "store_code string, order_created_utc timestamp_ntz, net_revenue decimal(12,2)")
    assert [(r.level, r.orders) for r in reports.kpi_rollup_month(orders).collect()] == [("all", 0)]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_stock_codes_are_matched_once_per_spelling(spark):
    spellings = ["Ab ", "aB", "\u00c1b", None]
    rows = [("A", i, i % 4, 7, None, spellings[i % 4]) for i in range(40)]
    schema = "store_code string, order_item_id bigint, order_id bigint, product_id bigint, variation_id bigint, sku string"
    items = spark.createDataFrame(rows, schema).selectExpr(
        "*", "1.000BD quantity", "2.00BD line_total", "'db' src_db", "timestamp'2024-01-01' loaded_at"
    )
    assert dimensions.spelled_variants(items).count() == 4
    stores = spark.createDataFrame([("A", 1)], "store_code string, store_key int")
    dim = dimensions.build_dim_product(items, stores)
    orders = spark.range(4).selectExpr(
        "'A' store_code", "id order_id", "1 store_key", "timestamp_ntz'2024-01-01' order_created_utc", "20240101 date_key"
    )
    lines = facts.build_fact_order_items(items, orders, dim).groupBy("product_key", "sku").count().collect()
    assert sorted(map(tuple, lines)) == [(1, "", 10), (2, "Ab ", 30)]


def test_monthly_sums_of_variants_are_taken_once(spark):
    rows = [("A", 1, "2024-01-05", 3), ("A", 1, "2024-02-05", 4), ("A", 2, "2024-02-01", 5), ("A", 2, "2024-02-09", 6)]
    lines = spark.createDataFrame(rows, "store_code string, product_key bigint, at string, line_total int").selectExpr(
        "*", "CAST(at AS timestamp_ntz) order_created_utc"
    )
    found = products.new_products_per_month(lines)
    assert sorted(map(tuple, found.collect())) == [("A", 2024, 1, 1, Decimal(3)), ("A", 2024, 2, 1, Decimal(11))]
    assert "Join" not in _plan(found)


def test_profile_holds_one_value_a_row(spark):
    rows = [(1, " ", 0.0), (2, "x", -0.0), (2, None, None)]
    table = spark.createDataFrame(rows, "id bigint, name string, share double").selectExpr("*", "timestamp_micros(id) at")
    found = profiling.extract_null_profile(table, "t")
    expected = [("t", "id", 3, 0, 2, 0), ("t", "name", 3, 1, 2, 1), ("t", "share", 3, 1, 1, 0), ("t", "at", 3, 0, 2, 0)]
    assert [tuple(r) for r in found.collect()] == expected
    assert "Expand" not in _plan(found)
    empty = profiling.extract_null_profile(table.limit(0), "t").collect()
    assert [tuple(r)[1:] for r in empty] == [(c, 0, 0, 0, 0) for c in table.columns]
