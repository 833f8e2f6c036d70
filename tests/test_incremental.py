"""Batch-by-batch order staging resumes after the last applied batch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shopstar.plans.incremental import incremental_merge_orders
from tests import golden as g


def test_later_batches_resume(spark, tmp_dir):
    later = list(g.orders()[2])
    later[2], later[7] = dt.datetime(2021, 3, 1, 3), D("39.00")
    refused = list(g.orders()[3])
    refused[2], refused[7] = later[2], None
    g.write_extracts(spark, f"{tmp_dir}/first", g.stores(), g.orders(), g.items())
    g.write_extracts(spark, f"{tmp_dir}/both", g.stores(), [*g.orders(), tuple(later), tuple(refused)], g.items())

    def merged(folder, root):
        rows = incremental_merge_orders(spark, f"{tmp_dir}/{folder}", f"{tmp_dir}/{root}").collect()
        return {(r["store_code"], r["order_id"]): (r["loaded_at"], r["net_revenue"]) for r in rows}

    before = merged("first", "resumed")
    after = merged("both", "resumed")
    changed = {key for key in after if after[key] != before.get(key)}
    assert after == merged("both", "at-once") == merged("both", "resumed")
    # Only the re-sent order changes; the refused one keeps its earlier row.
    assert changed == {("BB", later[3])} and after["BB", later[3]] == (later[2], D("39.00"))
