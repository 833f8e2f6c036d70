"""Which lines staging ties to an order, and what it moves for that."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shopstar.operators.staging import stage_order_items
from shopstar.session import materialize

ITEMS = """store_code string, src_db string, loaded_at timestamp, order_item_id bigint, order_id bigint, product_id bigint,
variation_id bigint, sku string, quantity decimal(12,3), line_total decimal(12,2)"""


def _items(spark, orders):
    """One line for each shop and order."""
    day = dt.datetime(2021, 1, 1)
    rows = [(shop, None, day, line, order, 1, None, None, D(1), D(1)) for line, (shop, order) in enumerate(orders)]
    return spark.createDataFrame(rows, ITEMS)


def test_lines_without_a_staged_order_are_refused(spark):
    items = _items(spark, [("A", 1), (" a", 1), ("A", 2), ("B", 1), ("A", None), (None, 1)])
    orders = spark.createDataFrame([("A", 1), ("B", 2)], "store_code string, order_id bigint")
    for keep in (None, materialize):
        staged = stage_order_items(items, orders, keep)
        assert sorted(r.order_item_id for r in staged.accepted.collect()) == [0, 1]
        refused = {r.order_item_id: r.reasons for r in staged.rejected.collect()}
        assert refused == {line: ["orphan_order"] for line in (2, 3, 4, 5)}


def test_lines_are_not_shuffled_to_find_their_orders(spark):
    kept = []

    def keep(df):
        kept.append(df)
        return materialize(df)

    many_orders = spark.range(2_000_000).selectExpr("'A' AS store_code", "id AS order_id")
    stage_order_items(_items(spark, [("A", 1), ("A", -1)]), many_orders, keep)
    plan = kept[-1]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
