"""Shop-level reports derived from the star and the KPI views.

Windows here run over per-shop calendar series (one row per shop and day,
week or month), whose length is bounded by the calendar, never over fact
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.numeric import ratio, share
from shopstar.operators.metrics import ratio_kpis, share_of_total


def _count_dec(col: str) -> Column:
    """A row count as an exact decimal, so count/count divides exactly."""
    return F.col(col).cast("decimal(20,0)")


def _period_kpis(daily: DataFrame, period: list[str], extra: list[Column]) -> DataFrame:
    sums = daily.groupBy("store_code", *period).agg(
        *extra,
        F.sum("orders").cast("long").alias("orders"),
        F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        F.sum("units").cast("decimal(22,3)").alias("units"),
    )
    return ratio_kpis(sums)


def kpi_weekly_store(daily: DataFrame) -> DataFrame:
    """ISO-week sums of the daily view, ratios recomputed from the sums."""
    out = _period_kpis(daily, ["iso_yearweek"], [F.min("week_start_date").alias("week_start_date")])
    return out.select(
        "store_code", "iso_yearweek", "week_start_date", "orders", "net_revenue", "units", "aov", "asp", "units_per_order"
    )


def kpi_monthly_store(daily: DataFrame) -> DataFrame:
    """Calendar-month sums of the daily view, ratios recomputed."""
    out = _period_kpis(daily, ["year", "month"], [])
    return out.select("store_code", "year", "month", "orders", "net_revenue", "units", "aov", "asp", "units_per_order")


def status_mix_store(fact_orders: DataFrame) -> DataFrame:
    per_status = fact_orders.groupBy("store_code", "status_canonical").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue")
    )
    with_dec = per_status.withColumn("_orders_dec", _count_dec("orders"))
    return share_of_total(with_dec, {"_orders_dec": "pct_orders"}, ["store_code"], bounded_groups=True).select(
        "store_code", "status_canonical", "orders", "net_revenue", "pct_orders"
    )


def kpi_rollup_month(fact_orders: DataFrame) -> DataFrame:
    """Orders and revenue on the grouping sets (shop, month), (shop),
    (month) and ()."""
    base = fact_orders.select(
        "store_code",
        F.year("order_created_utc").cast("int").alias("year"),
        F.month("order_created_utc").cast("int").alias("month"),
        "net_revenue",
    )
    sets = [["store_code", "year", "month"], ["store_code"], ["year", "month"]]
    agg = base.groupingSets(sets, "store_code", "year", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
    )
    level = F.when(F.col("_gid") == 0, "store_month").when(F.col("_gid") == 3, "store").otherwise("month")
    rows = agg.select(level.alias("level"), "store_code", "year", "month", "orders", "net_revenue")
    # Without groups, so that the total appears even where there are no orders.
    total = base.agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"))
    return rows.unionByName(total.withColumn("level", F.lit("all")), allowMissingColumns=True)


def monthly_order_totals(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.groupBy(
        "store_code",
        F.year("order_created_utc").cast("int").alias("year"),
        F.month("order_created_utc").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"))


def store_rank_by_month(fact_orders: DataFrame) -> DataFrame:
    monthly = monthly_order_totals(fact_orders)
    month = Window.partitionBy("year", "month")
    return monthly.select(
        "year",
        "month",
        "store_code",
        "net_revenue",
        F.rank().over(month.orderBy(F.col("net_revenue").desc())).cast("int").alias("revenue_rank"),
        F.count(F.lit(1)).over(month).alias("store_count"),
    )


def monthly_revenue(daily: DataFrame) -> DataFrame:
    """Net revenue per shop and calendar month, months without orders included."""
    return daily.groupBy("store_code", "year", "month").agg(F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"))


def year_over_year_monthly(monthly: DataFrame) -> DataFrame:
    cur = monthly.select("store_code", "year", "month", "net_revenue")
    prev = monthly.select(
        "store_code", (F.col("year") + 1).alias("year"), "month", F.col("net_revenue").alias("prev_year_revenue")
    )
    joined = cur.join(prev, ["store_code", "year", "month"], "left")
    return joined.select(
        "store_code",
        "year",
        "month",
        "net_revenue",
        "prev_year_revenue",
        ratio(F.col("net_revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue"), 4).alias("yoy_growth"),
    )


def running_revenue_store(daily: DataFrame) -> DataFrame:
    upto = Window.partitionBy("store_code").orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "store_code",
        "date_key",
        "orders",
        "net_revenue",
        F.sum("orders").over(upto).cast("long").alias("cum_orders"),
        F.sum("net_revenue").over(upto).cast("decimal(22,2)").alias("cum_net_revenue"),
    )


def _day_number(col: str = "date") -> Column:
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def seven_day_moving_revenue(daily: DataFrame) -> DataFrame:
    week = Window.partitionBy("store_code").orderBy(_day_number()).rangeBetween(-6, 0)
    out = daily.select(
        "store_code",
        "date_key",
        "net_revenue",
        F.sum("net_revenue").over(week).cast("decimal(22,2)").alias("rev_7d"),
        F.sum("orders").over(week).cast("long").alias("orders_7d"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_in_window"),
    )
    return out.withColumn("avg_rev_7d", ratio("rev_7d", "days_in_window", 2))


def day_of_week_profile(daily: DataFrame) -> DataFrame:
    dow = (F.weekday("date") + 1).cast("int")
    agg = daily.groupBy("store_code", dow.alias("day_of_week_iso")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
    )
    return agg.select(
        "store_code",
        "day_of_week_iso",
        "days",
        "orders",
        "net_revenue",
        ratio(_count_dec("orders"), "days", 2).alias("avg_orders"),
        ratio("net_revenue", "days", 2).alias("avg_net_revenue"),
    )


def hour_of_day_profile(fact_orders: DataFrame) -> DataFrame:
    per_hour = fact_orders.groupBy("store_code", F.hour("order_created_utc").cast("int").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue")
    )
    return share_of_total(
        per_hour.withColumn("_o", _count_dec("orders")), {"_o": "pct_orders"}, ["store_code"], bounded_groups=True
    ).select(
        "store_code", "hour_utc", "orders", "net_revenue", "pct_orders"
    )


def local_day_kpis(fact_orders: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders per shop by the shop's own calendar day (its IANA zone, with
    daylight-saving rules)."""
    zones = F.broadcast(dim_store.select("store_code", "timezone_iana"))
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.col("timezone_iana"), F.col("order_created_utc")))
    return (
        fact_orders.join(zones, "store_code")
        .groupBy("store_code", "timezone_iana", local.alias("local_date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue"))
    )


# Order-value bands: upper bounds (inclusive) and names, after 'negative' and 'zero'.
VALUE_BANDS = ((25, "0-25"), (50, "25-50"), (100, "50-100"), (250, "100-250"), (500, "250-500"), (1000, "500-1000"))


def order_value_band(col: str = "net_revenue") -> Column:
    v = F.col(col)
    expr = F.when(v < 0, "negative").when(v == 0, "zero")
    for upper, name in VALUE_BANDS:
        expr = expr.when(v <= upper, name)
    return expr.otherwise("1000+")


def order_value_bands(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.groupBy("store_code", order_value_band().alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue")
    )


def refund_cancel_rates_monthly(fact_orders: DataFrame) -> DataFrame:
    refunded = F.col("status_canonical") == "refunded"
    cancelled = F.col("status_canonical") == "cancelled"
    agg = fact_orders.groupBy(
        "store_code",
        F.year("order_created_utc").cast("int").alias("year"),
        F.month("order_created_utc").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(refunded, 1).otherwise(0)).cast("long").alias("refunded"),
        F.sum(F.when(cancelled, 1).otherwise(0)).cast("long").alias("cancelled"),
        F.sum(F.when(refunded, F.col("net_revenue"))).alias("_refunded_revenue"),
    )
    return agg.select(
        "store_code",
        "year",
        "month",
        "orders",
        "refunded",
        "cancelled",
        ratio(_count_dec("refunded"), "orders", 4).alias("refund_rate"),
        ratio(_count_dec("cancelled"), "orders", 4).alias("cancel_rate"),
        F.coalesce(F.col("_refunded_revenue"), F.lit(0)).cast("decimal(22,2)").alias("refunded_revenue"),
    )


def store_activity_span(dim_store: DataFrame, fact_orders: DataFrame) -> DataFrame:
    per_store = fact_orders.groupBy("store_code").agg(
        F.min("order_created_utc").alias("first_order"),
        F.max("order_created_utc").alias("last_order"),
        F.count_distinct("date_key").alias("active_days"),
    )
    stores = F.broadcast(dim_store.select("store_code"))
    joined = stores.join(per_store, "store_code", "left")
    span = (F.datediff(F.to_date("last_order"), F.to_date("first_order")) + 1).cast("int")
    return joined.select(
        "store_code",
        "first_order",
        "last_order",
        F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days"),
        span.alias("span_days"),
        (span - F.coalesce(F.col("active_days"), F.lit(0))).cast("long").alias("idle_days"),
    )


def orders_without_items(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    month_cols = [
        "store_code",
        F.year("order_created_utc").cast("int").alias("year"),
        F.month("order_created_utc").cast("int").alias("month"),
    ]
    item_orders = fact_items.select("store_key", "order_id").distinct()
    bare = fact_orders.join(item_orders, ["store_key", "order_id"], "left_anti")
    bare_monthly = bare.groupBy(*month_cols).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue")
    )
    all_monthly = fact_orders.groupBy(*month_cols).agg(F.count(F.lit(1)).alias("_all"))
    return bare_monthly.join(all_monthly, ["store_code", "year", "month"]).select(
        "store_code", "year", "month", "orders", "net_revenue", share(_count_dec("orders"), "_all", 4).alias("share_of_orders")
    )


def order_item_revenue_gap(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Order revenue against line revenue per shop-day, summed separately."""
    o = fact_orders.groupBy("store_code", "date_key").agg(F.sum("net_revenue").alias("net_revenue"))
    i = fact_items.groupBy("store_code", "date_key").agg(F.sum("line_total").alias("item_revenue"))
    both = o.join(i, ["store_code", "date_key"], "full_outer")
    net = F.coalesce(F.col("net_revenue"), F.lit(0)).cast("decimal(22,2)")
    item = F.coalesce(F.col("item_revenue"), F.lit(0)).cast("decimal(22,2)")
    out = both.select("store_code", "date_key", net.alias("net_revenue"), item.alias("item_revenue"))
    out = out.withColumn("gap", (F.col("net_revenue") - F.col("item_revenue")).cast("decimal(23,2)"))
    return out.withColumn("gap_ratio", ratio("gap", "net_revenue", 4))


def basket_size_distribution(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    lines = fact_items.groupBy("store_key", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    orders = fact_orders.select("store_key", "store_code", "order_id", "net_revenue").join(
        lines, ["store_key", "order_id"], "left"
    )
    per_size = orders.groupBy("store_code", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").cast("decimal(22,2)").alias("net_revenue")
    )
    return share_of_total(
        per_size.withColumn("_o", _count_dec("orders")), {"_o": "pct_orders"}, ["store_code"], bounded_groups=True
    ).select(
        "store_code", "lines", "orders", "net_revenue", "pct_orders"
    )


def daily_revenue_anomalies(daily: DataFrame, threshold: float = 3.0, baseline_days: int = 28) -> DataFrame:
    """Shop-days far from the shop's trailing baseline (mean and population
    standard deviation of the previous ``baseline_days`` calendar days)."""
    base = Window.partitionBy("store_code").orderBy(_day_number()).rangeBetween(-baseline_days, -1)
    y = F.col("net_revenue").cast("double")
    scored = daily.select(
        "store_code",
        "date_key",
        "net_revenue",
        F.count(F.lit(1)).over(base).alias("_n"),
        F.avg(y).over(base).alias("baseline_mean"),
        F.stddev_pop(y).over(base).alias("baseline_sd"),
    ).filter(F.col("_n") == baseline_days)
    z = F.when(F.col("baseline_sd") != 0, (F.col("net_revenue").cast("double") - F.col("baseline_mean")) / F.col("baseline_sd"))
    scored = scored.withColumn("z", z)
    flagged = scored.filter(
        (F.abs(F.col("z")) >= threshold)
        | ((F.col("baseline_sd") == 0) & (F.col("net_revenue").cast("double") != F.col("baseline_mean")))
    )
    return flagged.select(
        "store_code",
        "date_key",
        "net_revenue",
        "baseline_mean",
        "baseline_sd",
        "z",
        F.when(F.col("net_revenue").cast("double") > F.col("baseline_mean"), "high").otherwise("low").alias("direction"),
    )


def store_revenue_trend(daily: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Least-squares line of daily net revenue against days since the first
    calendar day, per shop, from sufficient statistics (one aggregation)."""
    first = dim_date.agg(F.min("date").alias("_first"))
    points = daily.crossJoin(F.broadcast(first)).select(
        "store_code",
        F.datediff(F.col("date"), F.col("_first")).cast("double").alias("t"),
        F.col("net_revenue").cast("double").alias("y"),
    )
    stats = points.groupBy("store_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.regr_r2("y", "t").alias("_r2"),
        F.var_pop("y").alias("_var_y"),
    )
    return stats.select(
        "store_code",
        "days",
        "slope",
        "intercept",
        F.when(F.col("_var_y") > 0, F.col("_r2")).alias("r2"),
    )


def full_trading_weeks(daily: DataFrame) -> DataFrame:
    """Revenue of the ISO weeks that the calendar covers whole, from each
    shop's first order on.  A week cut short, or one before the shop opened,
    says nothing about what the shop sells in a week."""
    opened = daily.filter("orders > 0").groupBy("store_code").agg(F.min("date").alias("_opened"))
    weeks = daily.groupBy("store_code", "iso_yearweek", "week_start_date").agg(
        F.count(F.lit(1)).alias("_days"), F.sum("net_revenue").alias("net_revenue")
    )
    whole = weeks.join(F.broadcast(opened), "store_code").filter("_days = 7 and week_start_date >= _opened")
    return whole.drop("_days", "_opened")


def weekly_revenue_forecast(daily: DataFrame, horizon: int = 8, level_weeks: int = 13) -> DataFrame:
    """Forecast the ``horizon`` ISO weeks after each shop's last full week.
    Shops without a full trading week have no forecast.

    Multiplicative seasonal model from sufficient statistics: a seasonal
    index per ISO week number (mean revenue of that week number over the
    shop's mean), a level (de-seasonalized mean of the last ``level_weeks``
    weeks) and a trend (least-squares slope of the de-seasonalized series).
    Everything is a grouped aggregate over the per-shop weekly series.
    """
    w = full_trading_weeks(daily).select(
        "store_code",
        "week_start_date",
        (F.col("iso_yearweek") % 100).cast("int").alias("iso_week"),
        F.col("net_revenue").cast("double").alias("y"),
    )
    origin = F.lit("1970-01-05").cast("date")
    w = w.withColumn("t", (F.datediff("week_start_date", origin) / 7).cast("double"))
    shop_mean = w.groupBy("store_code").agg(F.avg("y").alias("_mean"), F.max("t").alias("_last_t"))
    season = w.groupBy("store_code", "iso_week").agg(F.avg("y").alias("_week_mean"))
    season = season.join(shop_mean, "store_code").select(
        "store_code",
        "iso_week",
        F.when(F.col("_mean") > 0, F.col("_week_mean") / F.col("_mean")).otherwise(F.lit(1.0)).alias("season_index"),
    )
    de = w.join(season, ["store_code", "iso_week"]).join(shop_mean, "store_code").withColumn(
        "d", F.when(F.col("season_index") > 0, F.col("y") / F.col("season_index")).otherwise(F.col("y"))
    )
    recent = de.filter(F.col("t") > F.col("_last_t") - level_weeks)
    level = recent.groupBy("store_code").agg(F.avg("d").alias("level"), F.avg("t").alias("_t_level"))
    trend = de.groupBy("store_code").agg(F.coalesce(F.regr_slope("d", "t"), F.lit(0.0)).alias("trend"))
    params = level.join(trend, "store_code").join(shop_mean.select("store_code", "_last_t"), "store_code")
    steps = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    target_t = F.col("_last_t") + F.col("step")
    ahead = steps.withColumn("week_start_date", F.date_add(origin, (target_t * 7).cast("int")))
    ahead = ahead.withColumn("iso_week", F.weekofyear("week_start_date").cast("int")).withColumn(
        "iso_yearweek", (F.extract(F.lit("YEAROFWEEK"), F.col("week_start_date")) * 100 + F.col("iso_week")).cast("int")
    )
    out = ahead.join(season, ["store_code", "iso_week"], "left").withColumn(
        "forecast",
        F.greatest(
            F.lit(0.0),
            (F.col("level") + F.col("trend") * (target_t - F.col("_t_level"))) * F.coalesce(F.col("season_index"), F.lit(1.0)),
        ),
    )
    return out.select(
        "store_code",
        "step",
        "iso_yearweek",
        "week_start_date",
        F.round("forecast", 2).cast("decimal(22,2)").alias("forecast_net_revenue"),
        F.round("level", 2).alias("level"),
        F.round("trend", 4).alias("trend_per_week"),
        F.round(F.coalesce(F.col("season_index"), F.lit(1.0)), 4).alias("season_index"),
    )
