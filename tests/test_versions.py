"""Which version of an order or line counts, and when a load contradicts itself."""

from __future__ import annotations

from shopstar.operators.staging import resolve_versions

KEY = ("store_code", "order_id")


def _resolved(spark, rows):
    table = spark.createDataFrame(rows, "store_code string, order_id bigint, load bigint, status string, note string")
    found = resolve_versions(table.selectExpr("* EXCEPT (load)", "timestamp_micros(load) loaded_at"), KEY, ("order_id", "status"))
    return found, {r.order_id: None if r.conflict else tuple(r.latest) for r in found.collect()}


def test_latest_version_counts_unless_its_rows_differ(spark):
    rows = [
        ("A", 1, 5, "old", "x"), ("A", 1, 7, "new", "y"), ("A", 1, 7, "new", "y"),
        ("A", 2, 7, "same", "x"), ("A", 2, 7, "same", "y"),
        ("A", 3, 7, None, "x"), ("A", 3, 7, "x", None),
        ("A", 4, None, "undated", None), ("A", 4, 1, "dated", None),
        ("A", 5, None, "a", None), ("A", 5, None, "b", None),
    ]
    assert _resolved(spark, rows)[1] == {1: (1, "new"), 2: None, 3: None, 4: (4, "dated"), 5: None}


def test_columns_that_are_only_compared_are_not_shuffled(spark):
    found, _ = _resolved(spark, [("A", 1, 5, "s", "n")])
    plan = found._jdf.queryExecution().optimizedPlan()
    aggregate = next(line for line in plan.toString().splitlines() if "Aggregate" in line)
    assert "note" not in aggregate
