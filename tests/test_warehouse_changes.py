"""Refreshes applied one after another against refreshes from the start."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.plans import warehouse_changes
from shopstar.plans.warehouse import Warehouse
from shopstar.sources.extracts import Extracts
from shopstar.streaming import state


@dataclass(frozen=True)
class UpTo(Extracts):
    """The extracts as they were at a time."""

    time: dt.datetime
    shops_from: dt.datetime = dt.datetime(1970, 1, 1)

    @property
    def order_extract(self) -> DataFrame:
        return super().order_extract.filter(F.col("loaded_at") <= self.time)

    @property
    def item_extract(self) -> DataFrame:
        return super().item_extract.filter(F.col("loaded_at") <= self.time)

    @property
    def store_feed(self) -> DataFrame:
        return super().store_feed.filter(F.col("batch_at").between(self.shops_from, self.time))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_refresh_leaves_what_a_full_refresh_gives(spark, data_dir, tmp_dir):
    folder = f"{data_dir}/sf0.001"
    first, middle, last = dt.datetime(2020, 6, 1, 12), dt.datetime(2023, 8, 1, 12), dt.datetime(2030, 1, 1)
    at_once = rows(warehouse_changes.incremental_refresh_warehouse(spark, folder, f"{tmp_dir}/once"))
    # Later runs no longer get the shop batches of earlier ones.
    step = f"{tmp_dir}/steps"
    warehouse_changes.apply_refreshes(spark, UpTo(spark, folder, first), step)
    warehouse_changes.apply_refreshes(spark, UpTo(spark, folder, middle, first), step)
    log = warehouse_changes.apply_refreshes(spark, UpTo(spark, folder, last, middle), step)
    assert rows(log) == at_once
    assert rows(warehouse_changes.apply_refreshes(spark, Extracts(spark, folder), step)) == at_once

    for time in (middle, last):
        full = Warehouse(UpTo(spark, folder, time))
        star = warehouse_changes.read_star(spark, step, spark.range(1).select(F.lit(time).alias("loaded_at")))
        counts = {r.table_name: r.row_count for r in log.filter(F.col("loaded_at") <= time).orderBy("loaded_at").collect()}
        for name in ("dim_store", "fact_orders", "fact_order_items"):
            wanted = getattr(full, name)
            assert rows(star[name].select(wanted.columns)) == rows(wanted)
            assert counts[name] == wanted.count()


def test_a_run_cut_short_is_done_again(spark, golden, tmp_dir, monkeypatch):
    write = state.write_changes

    def stop_before_the_log(df, root, name, epoch):
        if name == warehouse_changes.LOG:
            raise InterruptedError
        write(df, root, name, epoch)

    monkeypatch.setattr(state, "write_changes", stop_before_the_log)
    try:
        warehouse_changes.incremental_refresh_warehouse(spark, golden, f"{tmp_dir}/cut")
    except InterruptedError:
        pass
    assert warehouse_changes.read_table(spark, f"{tmp_dir}/cut", "fact_orders").count() == 0
    monkeypatch.setattr(state, "write_changes", write)
    again = rows(warehouse_changes.incremental_refresh_warehouse(spark, golden, f"{tmp_dir}/cut"))
    assert again == rows(warehouse_changes.incremental_refresh_warehouse(spark, golden, f"{tmp_dir}/whole"))
