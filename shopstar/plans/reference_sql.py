"""Reference SQL (DuckDB dialect) for the jobs, used by the tests as an
independent statement of what each job returns.

The SQL runs over the extract tables registered as views under their own
names.  It shares nothing with the Spark code: staging, dimensions and
facts are restated as common table expressions, and every rounded ratio is
computed in integers (DuckDB would otherwise divide decimals as doubles).
"""

from __future__ import annotations


def round_div(num: str, den: str) -> str:
    """round(num / den) half away from zero, in integer arithmetic (HUGEINT
    operands); NULL when den is 0 or NULL."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs(NULLIF({d}, 0)))))"


def fixed(int_expr: str, scale: int) -> str:
    """An integer count of 10^-scale units as DECIMAL(38, scale)."""
    unit = "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({int_expr} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL(18,{scale})) AS DECIMAL(38,{scale}))"


def cents(col: str) -> str:
    return f"CAST(({col}) * 100 AS HUGEINT)"


def millis(col: str) -> str:
    return f"CAST(({col}) * 1000 AS HUGEINT)"


STORE_CTES = """
feed AS (
  SELECT DISTINCT batch_at, upper(trim(store_code)) AS store_code, store_name, currency_code,
         timezone_iana, src_db, table_prefix, notes
  FROM store_feed),
feed_n AS (SELECT *, count(*) OVER (PARTITION BY batch_at, store_code) AS n FROM feed),
feed_ok AS (
  SELECT batch_at, store_code, store_name, coalesce(currency_code, 'USD') AS currency_code,
         coalesce(timezone_iana, 'UTC') AS timezone_iana, src_db, notes
  FROM feed_n
  WHERE n = 1 AND length(store_code) <= 10 AND coalesce(length(store_name), 0) <= 100
    AND coalesce(length(notes), 0) <= 255 AND coalesce(length(src_db), 0) <= 80
    AND coalesce(length(timezone_iana), 0) <= 64),
feed_hist AS (
  SELECT *, lag(struct_pack(store_name, currency_code, timezone_iana, src_db, notes))
              OVER (PARTITION BY store_code ORDER BY batch_at) AS prev
  FROM feed_ok),
store_state AS (
  SELECT store_code, min(batch_at) AS created_at,
         max(CASE WHEN prev IS NOT NULL AND prev IS DISTINCT FROM
                  struct_pack(store_name, currency_code, timezone_iana, src_db, notes)
             THEN batch_at END) AS changed_at,
         arg_max(struct_pack(store_name, currency_code, timezone_iana, src_db, notes), batch_at) AS a
  FROM feed_hist GROUP BY store_code),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY created_at, store_code) AS INTEGER) AS store_key, store_code,
         a.store_name AS store_name, a.currency_code AS currency_code, a.timezone_iana AS timezone_iana,
         a.src_db AS src_db, a.notes AS notes, created_at, coalesce(changed_at, created_at) AS updated_at
  FROM store_state)
"""

ORDER_CTES = """
oe AS (
  SELECT upper(trim(store_code)) AS store_code, src_db, loaded_at, order_id, order_created_utc,
         order_created_gmt, status_raw, net_revenue, customer_key, billing_email, billing_phone, customer_ip
  FROM order_extract),
oe_max AS (SELECT store_code, order_id, max(loaded_at) AS ml, count(*) AS all_rows FROM oe GROUP BY ALL),
oe_latest AS (
  SELECT oe.* FROM oe JOIN oe_max m
    ON oe.store_code = m.store_code AND oe.order_id = m.order_id AND oe.loaded_at = m.ml),
oe_keys AS (
  SELECT store_code, order_id, count(*) AS latest_rows,
         count(DISTINCT (src_db, order_created_utc, order_created_gmt, status_raw, net_revenue,
                         customer_key, billing_email, billing_phone, customer_ip)) AS nd
  FROM oe_latest GROUP BY ALL),
oe_judged AS (
  SELECT l.*, k.nd, k.latest_rows, m.all_rows,
         list_filter([
           CASE WHEN l.store_code NOT IN (SELECT store_code FROM dim_store) THEN 'unknown_store' END,
           CASE WHEN l.order_id < 0 THEN 'negative_id' END,
           CASE WHEN coalesce(length(l.src_db), 0) > 80 OR coalesce(length(l.status_raw), 0) > 50
                  OR coalesce(length(l.customer_key), 0) > 100 THEN 'too_long' END,
           CASE WHEN l.order_created_utc IS NULL THEN 'null_created' END,
           CASE WHEN l.net_revenue IS NULL THEN 'null_revenue' END], lambda x: x IS NOT NULL) AS reasons
  FROM oe_latest l JOIN oe_keys k USING (store_code, order_id) JOIN oe_max m USING (store_code, order_id)),
stg_orders AS (
  SELECT DISTINCT store_code, src_db, loaded_at, order_id, order_created_utc, order_created_gmt,
         status_raw, net_revenue, customer_key
  FROM oe_judged WHERE nd = 1 AND len(reasons) = 0)
"""

ITEM_CTES = """
ie AS (
  SELECT upper(trim(store_code)) AS store_code, src_db, loaded_at, order_item_id, order_id, product_id,
         variation_id, sku, item_name, quantity, line_total
  FROM item_extract),
ie_max AS (SELECT store_code, order_item_id, max(loaded_at) AS ml, count(*) AS all_rows FROM ie GROUP BY ALL),
ie_latest AS (
  SELECT ie.* FROM ie JOIN ie_max m
    ON ie.store_code = m.store_code AND ie.order_item_id = m.order_item_id AND ie.loaded_at = m.ml),
ie_keys AS (
  SELECT store_code, order_item_id, count(*) AS latest_rows,
         count(DISTINCT (src_db, order_id, product_id, variation_id, sku, item_name, quantity, line_total)) AS nd
  FROM ie_latest GROUP BY ALL),
ie_judged AS (
  SELECT l.*, k.nd, k.latest_rows, m.all_rows,
         list_filter([
           CASE WHEN coalesce(length(l.sku), 0) > 100 THEN 'too_long' END,
           CASE WHEN l.quantity IS NULL THEN 'null_quantity' END,
           CASE WHEN l.line_total IS NULL THEN 'null_line_total' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM stg_orders o
                                 WHERE o.store_code = l.store_code AND o.order_id = l.order_id)
                THEN 'orphan_order' END], lambda x: x IS NOT NULL) AS reasons
  FROM ie_latest l JOIN ie_keys k USING (store_code, order_item_id) JOIN ie_max m USING (store_code, order_item_id)),
stg_items AS (
  SELECT DISTINCT store_code, src_db, loaded_at, order_item_id, order_id, product_id, variation_id, sku,
         quantity, line_total
  FROM ie_judged WHERE nd = 1 AND len(reasons) = 0)
"""

STATUS_CASE = """CASE regexp_replace(lower(trim(status_raw)), '^wc-', '')
    WHEN 'completed' THEN 'paid' WHEN 'processing' THEN 'paid'
    WHEN 'pending' THEN 'pending' WHEN 'on-hold' THEN 'pending'
    WHEN 'cancelled' THEN 'cancelled' WHEN 'refunded' THEN 'refunded' ELSE 'other' END"""

STAR_CTES = f"""
fact_orders AS (
  SELECT s.store_key, o.store_code, o.order_id, o.order_created_utc,
         CAST(strftime(o.order_created_utc, '%Y%m%d') AS INTEGER) AS date_key, o.status_raw,
         {STATUS_CASE} AS status_canonical, o.net_revenue, o.src_db, o.loaded_at
  FROM stg_orders o JOIN dim_store s USING (store_code)),
dp_lines AS (
  SELECT s.store_key, i.store_code, i.product_id, coalesce(i.variation_id, 0) AS variation_id,
         coalesce(i.sku, '') AS sku
  FROM stg_items i JOIN dim_store s USING (store_code)),
dp_groups AS (
  SELECT store_key, store_code, product_id, variation_id, lower(strip_accents(rtrim(sku))) AS sku_k, min(sku) AS sku
  FROM dp_lines GROUP BY ALL),
dim_product AS (
  SELECT row_number() OVER (ORDER BY store_key, product_id, variation_id, sku) AS product_key, *
  FROM dp_groups),
fact_items AS (
  SELECT fo.store_key, i.store_code, i.order_id, i.order_item_id, fo.order_created_utc, fo.date_key,
         p.product_key, i.product_id, coalesce(i.variation_id, 0) AS variation_id, p.sku, i.quantity,
         i.line_total, i.src_db, i.loaded_at
  FROM stg_items i JOIN fact_orders fo USING (store_code, order_id)
  JOIN dim_product p ON p.store_key = fo.store_key AND p.product_id = i.product_id
   AND p.variation_id = coalesce(i.variation_id, 0)
   AND p.sku_k = lower(strip_accents(rtrim(coalesce(i.sku, ''))))),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
         CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
         CAST(isoyear(d) * 100 + week(d) AS INTEGER) AS iso_yearweek,
         CAST(date_trunc('week', d) AS DATE) AS week_start_date, CAST(isodow(d) AS INTEGER) AS day_of_week_iso
  FROM (SELECT unnest(generate_series(CAST(min(order_created_utc) AS DATE), CAST(max(order_created_utc) AS DATE),
                                      INTERVAL 1 DAY)) AS d FROM stg_orders))
"""


def with_star(select: str) -> str:
    return "WITH " + ",".join([STORE_CTES, ORDER_CTES, ITEM_CTES, STAR_CTES]) + "\n" + select


def with_orders(select: str) -> str:
    return "WITH " + ",".join([STORE_CTES, ORDER_CTES]) + "\n" + select


def _kpi_ratios(net: str, orders: str, units: str) -> str:
    aov = fixed(round_div(cents(net), orders), 2)
    asp = fixed(round_div(f"{cents(net)} * 1000", millis(units)), 2)
    upo = fixed(round_div(millis(units), f"10 * {orders}"), 2)
    return f"{aov} AS aov, {asp} AS asp, {upo} AS units_per_order"


UPSERT_DIM_STORE_SQL = "WITH " + STORE_CTES + "\nSELECT * FROM dim_store"

STAGE_ORDERS_SQL = with_orders("SELECT * FROM stg_orders")

STAGE_ORDER_ITEMS_SQL = "WITH " + ",".join([STORE_CTES, ORDER_CTES, ITEM_CTES]) + "\nSELECT * FROM stg_items"

STAGING_REJECTS_SQL = (
    "WITH "
    + ",".join([STORE_CTES, ORDER_CTES, ITEM_CTES])
    + """,
o_rej AS (
  SELECT DISTINCT store_code, order_id,
         CASE WHEN nd > 1 THEN ['duplicate_key'] ELSE reasons END AS reasons,
         CASE WHEN nd > 1 THEN all_rows ELSE latest_rows END AS row_count
  FROM oe_judged WHERE nd > 1 OR len(reasons) > 0),
i_rej AS (
  SELECT DISTINCT store_code, order_item_id,
         CASE WHEN nd > 1 THEN ['duplicate_key'] ELSE reasons END AS reasons,
         CASE WHEN nd > 1 THEN all_rows ELSE latest_rows END AS row_count
  FROM ie_judged WHERE nd > 1 OR len(reasons) > 0)
SELECT 'order_extract' AS source_table, store_code, reason, CAST(sum(row_count) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS key_count
FROM (SELECT store_code, unnest(reasons) AS reason, row_count FROM o_rej) GROUP BY ALL
UNION ALL
SELECT 'item_extract', store_code, reason, CAST(sum(row_count) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT store_code, unnest(reasons) AS reason, row_count FROM i_rej) GROUP BY ALL
"""
)

BUILD_FACT_ORDERS_SQL = with_star("SELECT * FROM fact_orders")

BUILD_FACT_ORDER_ITEMS_SQL = with_star("SELECT * FROM fact_items")

# Orders and lines of a shop and day are added up as one list of amounts.
DAILY_CTE = """
, amounts AS (
  SELECT store_key, date_key, 1 AS n_orders, net_revenue AS revenue, 0.000 AS n_units FROM fact_orders
  UNION ALL
  SELECT store_key, date_key, 0, 0.00, quantity FROM fact_items),
daily AS (
  SELECT store_code, store_name, dim_date.*,
         CAST(coalesce(sum(n_orders), 0) AS BIGINT) AS orders,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS net_revenue,
         CAST(coalesce(sum(n_units), 0) AS DECIMAL(22,3)) AS units
  FROM dim_store CROSS JOIN dim_date LEFT JOIN amounts USING (store_key, date_key) GROUP BY ALL)
"""


def with_daily(select: str) -> str:
    return with_star(DAILY_CTE + select)


KPI_DAILY_STORE_SQL = with_daily(
    f"""
, rated AS (SELECT *, {_kpi_ratios("net_revenue", "orders", "units")} FROM daily)
SELECT store_code, store_name, date_key, date, year, month, month_name, iso_year, iso_week, iso_yearweek, week_start_date,
       orders, net_revenue, aov, units, asp, units_per_order
FROM rated"""
)


def _share4(part: str, total: str) -> str:
    return fixed(round_div(f"CAST({part} AS HUGEINT) * 10000", total), 4)


KPI_STORE_SUMMARY_SQL = with_star(
    f"""
, o AS (SELECT store_key, count(*) AS orders, sum(net_revenue) AS net_revenue FROM fact_orders GROUP BY ALL),
i AS (SELECT store_key, sum(quantity) AS units FROM fact_items GROUP BY ALL)
SELECT s.store_code, s.store_name, CAST(o.orders AS BIGINT) AS orders, CAST(o.net_revenue AS DECIMAL(22,2)) AS net_revenue,
       {fixed(round_div(cents('o.net_revenue'), 'o.orders'), 2)} AS aov, CAST(i.units AS DECIMAL(22,3)) AS units,
       {fixed(round_div(cents('o.net_revenue') + ' * 1000', millis('i.units')), 2)} AS asp,
       {fixed(round_div(millis('i.units'), '10 * o.orders'), 2)} AS units_per_order, current_timestamp AS refreshed_at
FROM dim_store s LEFT JOIN o ON o.store_key = s.store_key LEFT JOIN i ON i.store_key = s.store_key
ORDER BY s.store_code
"""
)

REVENUE_MIX_STORE_SQL = with_star(
    f"""
, per AS (SELECT store_key, product_key, sum(quantity) AS units, sum(line_total) AS item_revenue FROM fact_items GROUP BY ALL),
t AS (SELECT store_key, sum(quantity) AS tu, sum(line_total) AS tr FROM fact_items GROUP BY ALL)
SELECT s.store_code, s.store_name, p.product_id, p.variation_id, p.sku, CAST(per.units AS DECIMAL(22,3)) AS units,
       CAST(per.item_revenue AS DECIMAL(22,2)) AS item_revenue,
       {fixed(round_div(cents('per.item_revenue') + ' * 10000', cents('t.tr')), 4)} AS pct_store_item_revenue,
       {fixed(round_div(millis('per.units') + ' * 10000', millis('t.tu')), 4)} AS pct_store_units
FROM per JOIN t ON t.store_key = per.store_key JOIN dim_product p ON p.product_key = per.product_key
JOIN dim_store s ON s.store_key = per.store_key
"""
)

STATUS_MIX_STORE_SQL = with_star(
    f"""
, per AS (SELECT store_code, status_canonical, count(*) AS orders, sum(net_revenue) AS net_revenue FROM fact_orders GROUP BY ALL),
t AS (SELECT store_code, sum(orders) AS total FROM per GROUP BY ALL)
SELECT store_code, status_canonical, CAST(orders AS BIGINT) AS orders, CAST(net_revenue AS DECIMAL(22,2)) AS net_revenue,
       {_share4('orders', 'total')} AS pct_orders
FROM per JOIN t USING (store_code)
"""
)


def _period_sql(group: list[str], extra: str) -> str:
    g = ", ".join(group)
    return with_daily(
        f"""
, p AS (SELECT store_code, {g}{extra}, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
        CAST(sum(units) AS DECIMAL(22,3)) AS units FROM daily GROUP BY store_code, {g})
SELECT store_code, {g}{', week_start_date' if extra else ''}, orders, net_revenue, units,
       {fixed(round_div(cents('net_revenue'), 'orders'), 2)} AS aov,
       {fixed(round_div(cents('net_revenue') + ' * 1000', millis('units')), 2)} AS asp,
       {fixed(round_div(millis('units'), '10 * orders'), 2)} AS units_per_order
FROM p
"""
    )


KPI_WEEKLY_STORE_SQL = _period_sql(["iso_yearweek"], ", min(week_start_date) AS week_start_date")
KPI_MONTHLY_STORE_SQL = _period_sql(["year", "month"], "")

KPI_ROLLUP_MONTH_SQL = with_star(
    """
SELECT CASE GROUPING(store_code, year, month) WHEN 0 THEN 'store_month' WHEN 3 THEN 'store'
            WHEN 4 THEN 'month' ELSE 'all' END AS level,
       store_code, year, month, CAST(count(*) AS BIGINT) AS orders, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue
FROM (SELECT store_code, CAST(year(order_created_utc) AS INTEGER) AS year, CAST(month(order_created_utc) AS INTEGER) AS month,
             net_revenue FROM fact_orders)
GROUP BY GROUPING SETS ((store_code, year, month), (store_code), (year, month), ())
"""
)

MONTHLY_ORDERS_CTE = """
, m AS (SELECT store_code, CAST(year(order_created_utc) AS INTEGER) AS year, CAST(month(order_created_utc) AS INTEGER) AS month,
        count(*) AS orders, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue FROM fact_orders GROUP BY ALL)
"""

STORE_RANK_BY_MONTH_SQL = with_star(
    MONTHLY_ORDERS_CTE
    + """
SELECT year, month, store_code, net_revenue,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY net_revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(count(*) OVER (PARTITION BY year, month) AS BIGINT) AS store_count
FROM m
"""
)

YEAR_OVER_YEAR_MONTHLY_SQL = with_daily(
    f"""
, mm AS (SELECT store_code, year, month, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue FROM daily GROUP BY ALL)
SELECT a.store_code, a.year, a.month, a.net_revenue, b.net_revenue AS prev_year_revenue,
       {fixed(round_div(cents('a.net_revenue - b.net_revenue') + ' * 10000', cents('b.net_revenue')), 4)} AS yoy_growth
FROM mm a LEFT JOIN mm b ON b.store_code = a.store_code AND b.month = a.month AND b.year = a.year - 1
"""
)

RUNNING_REVENUE_STORE_SQL = with_daily(
    """
SELECT store_code, date_key, orders, net_revenue,
       CAST(sum(orders) OVER (PARTITION BY store_code ORDER BY date_key ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_orders,
       CAST(sum(net_revenue) OVER (PARTITION BY store_code ORDER BY date_key ROWS UNBOUNDED PRECEDING) AS DECIMAL(22,2))
         AS cum_net_revenue
FROM daily
"""
)

SEVEN_DAY_MOVING_REVENUE_SQL = with_daily(
    f"""
, w AS (
  SELECT store_code, date_key, net_revenue,
         CAST(sum(net_revenue) OVER win AS DECIMAL(22,2)) AS rev_7d, CAST(sum(orders) OVER win AS BIGINT) AS orders_7d,
         CAST(count(*) OVER win AS INTEGER) AS days_in_window
  FROM daily
  WINDOW win AS (PARTITION BY store_code ORDER BY datediff('day', DATE '1970-01-01', date) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT *, {fixed(round_div(cents('rev_7d'), 'days_in_window'), 2)} AS avg_rev_7d FROM w
"""
)

DAY_OF_WEEK_PROFILE_SQL = with_daily(
    f"""
, p AS (SELECT store_code, day_of_week_iso, CAST(count(*) AS BIGINT) AS days, CAST(sum(orders) AS BIGINT) AS orders,
        CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue FROM daily GROUP BY ALL)
SELECT store_code, day_of_week_iso, days, orders, net_revenue,
       {fixed(round_div('orders * 100', 'days'), 2)} AS avg_orders,
       {fixed(round_div(cents('net_revenue'), 'days'), 2)} AS avg_net_revenue
FROM p
"""
)

HOUR_OF_DAY_PROFILE_SQL = with_star(
    f"""
, h AS (SELECT store_code, CAST(hour(order_created_utc) AS INTEGER) AS hour_utc, count(*) AS orders,
        CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue FROM fact_orders GROUP BY ALL),
t AS (SELECT store_code, sum(orders) AS total FROM h GROUP BY ALL)
SELECT store_code, hour_utc, CAST(orders AS BIGINT) AS orders, net_revenue, {_share4('orders', 'total')} AS pct_orders
FROM h JOIN t USING (store_code)
"""
)

LOCAL_DAY_KPIS_SQL = with_star(
    """
SELECT o.store_code, s.timezone_iana,
       CAST(timezone(s.timezone_iana, timezone('UTC', o.order_created_utc)) AS DATE) AS local_date,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.net_revenue) AS DECIMAL(22,2)) AS net_revenue
FROM fact_orders o JOIN dim_store s USING (store_code)
GROUP BY ALL
"""
)

ORDER_VALUE_BANDS_SQL = with_star(
    """
SELECT store_code,
       CASE WHEN net_revenue < 0 THEN 'negative' WHEN net_revenue = 0 THEN 'zero' WHEN net_revenue <= 25 THEN '0-25'
            WHEN net_revenue <= 50 THEN '25-50' WHEN net_revenue <= 100 THEN '50-100' WHEN net_revenue <= 250 THEN '100-250'
            WHEN net_revenue <= 500 THEN '250-500' WHEN net_revenue <= 1000 THEN '500-1000' ELSE '1000+' END AS band,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue
FROM fact_orders GROUP BY ALL
"""
)

REFUND_CANCEL_RATES_MONTHLY_SQL = with_star(
    f"""
, m AS (
  SELECT store_code, CAST(year(order_created_utc) AS INTEGER) AS year, CAST(month(order_created_utc) AS INTEGER) AS month,
         count(*) AS orders, count(*) FILTER (WHERE status_canonical = 'refunded') AS refunded,
         count(*) FILTER (WHERE status_canonical = 'cancelled') AS cancelled,
         coalesce(sum(net_revenue) FILTER (WHERE status_canonical = 'refunded'), 0) AS rr
  FROM fact_orders GROUP BY ALL)
SELECT store_code, year, month, CAST(orders AS BIGINT) AS orders, CAST(refunded AS BIGINT) AS refunded,
       CAST(cancelled AS BIGINT) AS cancelled, {_share4('refunded', 'orders')} AS refund_rate,
       {_share4('cancelled', 'orders')} AS cancel_rate, CAST(rr AS DECIMAL(22,2)) AS refunded_revenue
FROM m
"""
)

STORE_ACTIVITY_SPAN_SQL = with_star(
    """
, a AS (SELECT store_code, min(order_created_utc) AS first_order, max(order_created_utc) AS last_order,
        count(DISTINCT date_key) AS active_days FROM fact_orders GROUP BY ALL)
SELECT s.store_code, a.first_order, a.last_order, CAST(coalesce(a.active_days, 0) AS BIGINT) AS active_days,
       CAST(datediff('day', CAST(a.first_order AS DATE), CAST(a.last_order AS DATE)) + 1 AS INTEGER) AS span_days,
       CAST(datediff('day', CAST(a.first_order AS DATE), CAST(a.last_order AS DATE)) + 1 - coalesce(a.active_days, 0) AS BIGINT)
         AS idle_days
FROM dim_store s LEFT JOIN a USING (store_code)
"""
)

ORDERS_WITHOUT_ITEMS_SQL = with_star(
    f"""
, fo AS (SELECT *, CAST(year(order_created_utc) AS INTEGER) AS year, CAST(month(order_created_utc) AS INTEGER) AS month
         FROM fact_orders),
bare AS (SELECT store_code, year, month, count(*) AS orders, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue
         FROM fo WHERE NOT EXISTS (SELECT 1 FROM fact_items i WHERE i.store_key = fo.store_key AND i.order_id = fo.order_id)
         GROUP BY ALL),
alls AS (SELECT store_code, year, month, count(*) AS total FROM fo GROUP BY ALL)
SELECT store_code, year, month, CAST(orders AS BIGINT) AS orders, net_revenue, {_share4('orders', 'total')} AS share_of_orders
FROM bare JOIN alls USING (store_code, year, month)
"""
)

ORDER_ITEM_REVENUE_GAP_SQL = with_star(
    f"""
, o AS (SELECT store_code, date_key, sum(net_revenue) AS net_revenue FROM fact_orders GROUP BY ALL),
i AS (SELECT store_code, date_key, sum(line_total) AS item_revenue FROM fact_items GROUP BY ALL),
b AS (SELECT coalesce(o.store_code, i.store_code) AS store_code, coalesce(o.date_key, i.date_key) AS date_key,
             CAST(coalesce(o.net_revenue, 0) AS DECIMAL(22,2)) AS net_revenue,
             CAST(coalesce(i.item_revenue, 0) AS DECIMAL(22,2)) AS item_revenue
      FROM o FULL OUTER JOIN i ON o.store_code = i.store_code AND o.date_key = i.date_key)
SELECT store_code, date_key, net_revenue, item_revenue, CAST(net_revenue - item_revenue AS DECIMAL(23,2)) AS gap,
       {fixed(round_div(cents('net_revenue - item_revenue') + ' * 10000', cents('net_revenue')), 4)} AS gap_ratio
FROM b
"""
)

BASKET_SIZE_DISTRIBUTION_SQL = with_star(
    f"""
, l AS (SELECT store_key, order_id, count(*) AS lines FROM fact_items GROUP BY ALL),
b AS (SELECT o.store_code, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, count(*) AS orders,
             CAST(sum(o.net_revenue) AS DECIMAL(22,2)) AS net_revenue
      FROM fact_orders o LEFT JOIN l ON l.store_key = o.store_key AND l.order_id = o.order_id GROUP BY ALL),
t AS (SELECT store_code, sum(orders) AS total FROM b GROUP BY ALL)
SELECT store_code, lines, CAST(orders AS BIGINT) AS orders, net_revenue, {_share4('orders', 'total')} AS pct_orders
FROM b JOIN t USING (store_code)
"""
)

RECONCILE_KPIS_SQL = with_star(
    """
, f AS (SELECT store_code, CAST(count(*) AS BIGINT) AS orders_fact, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue_fact
        FROM fact_orders GROUP BY ALL),
o AS (SELECT store_key, count(*) AS orders, sum(net_revenue) AS net_revenue FROM fact_orders GROUP BY ALL),
v AS (SELECT s.store_code, CAST(o.orders AS BIGINT) AS orders_view, CAST(o.net_revenue AS DECIMAL(22,2)) AS net_revenue_view
      FROM dim_store s LEFT JOIN o ON o.store_key = s.store_key)
SELECT store_code, orders_fact, net_revenue_fact, orders_view, net_revenue_view, orders_fact - orders_view AS diff_orders,
       CAST(net_revenue_fact - net_revenue_view AS DECIMAL(23,2)) AS diff_net_revenue
FROM f JOIN v USING (store_code) ORDER BY store_code
"""
)

DATE_COVERAGE_SQL = with_star(
    """
, d AS (SELECT min(date) AS dmin, max(date) AS dmax FROM dim_date),
f AS (SELECT min(CAST(order_created_utc AS DATE)) AS fmin, max(CAST(order_created_utc AS DATE)) AS fmax FROM fact_orders)
SELECT CASE WHEN dmin IS NULL OR fmin IS NULL THEN NULL ELSE dmin END AS dim_min_date,
       CASE WHEN dmin IS NULL OR fmin IS NULL THEN NULL ELSE dmax END AS dim_max_date,
       CASE WHEN dmin IS NULL OR fmin IS NULL THEN NULL ELSE fmin END AS fact_min_date,
       CASE WHEN dmin IS NULL OR fmin IS NULL THEN NULL ELSE fmax END AS fact_max_date,
       CASE WHEN dmin IS NOT NULL AND fmin IS NOT NULL AND dmin <= fmin AND dmax >= fmax THEN 'OK' ELSE 'FAIL' END AS coverage_status
FROM d CROSS JOIN f
"""
)

HASHED_CUSTOMER_KEYS_SQL = with_orders(
    """
SELECT store_code, order_id, CASE WHEN customer_key IS NOT NULL THEN sha256(store_code || ':' || customer_key) END AS customer_hash
FROM stg_orders
"""
)

BUILD_DIM_CUSTOMER_SQL = with_orders(
    f"""
SELECT store_code, sha256(store_code || ':' || customer_key) AS customer_hash, min(order_created_utc) AS first_order_utc,
       max(order_created_utc) AS last_order_utc, count(*) AS orders, count(*) FILTER ({STATUS_CASE} = 'paid') AS paid_orders,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue
FROM stg_orders WHERE customer_key IS NOT NULL GROUP BY 1, 2
"""
)

UNMAPPED_STATUS_VALUES_SQL = with_orders(
    f"""
SELECT store_code, status_raw, CAST(count(*) AS BIGINT) AS orders FROM stg_orders WHERE {STATUS_CASE} = 'other' GROUP BY ALL
"""
)

CUSTOMER_ORDER_FREQUENCY_SQL = with_orders(
    """
, c AS (SELECT store_code, customer_key, count(*) AS orders, sum(net_revenue) AS rev FROM stg_orders
        WHERE customer_key IS NOT NULL GROUP BY ALL)
SELECT store_code, CAST(orders AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(rev) AS DECIMAL(22,2)) AS net_revenue
FROM c GROUP BY ALL
"""
)

MONTHLY_COHORT_RETENTION_SQL = with_orders(
    f"""
, a AS (SELECT DISTINCT store_code, customer_key, CAST(date_trunc('month', order_created_utc) AS DATE) AS m
        FROM stg_orders WHERE customer_key IS NOT NULL),
c AS (SELECT store_code, customer_key, min(m) AS cohort_month FROM a GROUP BY ALL),
sz AS (SELECT store_code, cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL),
ac AS (SELECT a.store_code, c.cohort_month,
              CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
              count(*) AS active_customers
       FROM a JOIN c USING (store_code, customer_key) GROUP BY ALL)
SELECT store_code, cohort_month, months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_customers AS BIGINT) AS active_customers, {_share4('active_customers', 'cohort_size')} AS retention
FROM ac JOIN sz USING (store_code, cohort_month)
"""
)

NEW_VS_RETURNING_MONTHLY_SQL = with_orders(
    """
, r AS (SELECT *, row_number() OVER (PARTITION BY store_code, customer_key ORDER BY order_created_utc, order_id) AS rn
        FROM stg_orders)
SELECT store_code, CAST(year(order_created_utc) AS INTEGER) AS year, CAST(month(order_created_utc) AS INTEGER) AS month,
       CASE WHEN customer_key IS NULL THEN 'guest' WHEN rn = 1 THEN 'new' ELSE 'returning' END AS segment,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customers
FROM r GROUP BY ALL
"""
)

REPEAT_PURCHASE_INTERVAL_SQL = with_orders(
    """
, s AS (SELECT store_code, customer_key, CAST(order_created_utc AS DATE) AS d,
               lag(CAST(order_created_utc AS DATE)) OVER (PARTITION BY store_code, customer_key
                                                          ORDER BY order_created_utc, order_id) AS pd
        FROM stg_orders WHERE customer_key IS NOT NULL),
g AS (SELECT store_code, customer_key, datediff('day', pd, d) AS gap FROM s WHERE pd IS NOT NULL),
r AS (SELECT store_code, gap, row_number() OVER (PARTITION BY store_code ORDER BY gap) AS rn,
             count(*) OVER (PARTITION BY store_code) AS n FROM g)
SELECT store_code, CAST(count(*) AS BIGINT) AS gaps, CAST(count(DISTINCT customer_key) AS BIGINT) AS repeat_customers,
       CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
       CAST((SELECT r.gap FROM r WHERE r.store_code = g.store_code AND r.rn = (r.n + 1) // 2) AS INTEGER) AS median_gap_days
FROM g GROUP BY store_code
"""
)

TOP_PRODUCTS_PER_STORE_SQL = with_star(
    """
, per AS (SELECT store_key, product_key, sum(quantity) AS units, sum(line_total) AS item_revenue FROM fact_items GROUP BY ALL),
mix AS (SELECT s.store_code, p.product_id, p.variation_id, p.sku, CAST(per.units AS DECIMAL(22,3)) AS units,
               CAST(per.item_revenue AS DECIMAL(22,2)) AS item_revenue
        FROM per JOIN dim_product p USING (product_key) JOIN dim_store s ON s.store_key = per.store_key),
r AS (SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY item_revenue DESC, units DESC, product_id, variation_id, sku)
        AS rank FROM mix)
SELECT store_code, CAST(rank AS INTEGER) AS rank, product_id, variation_id, sku, units, item_revenue FROM r WHERE rank <= 10
"""
)

ABC_PRODUCT_CLASSES_SQL = with_star(
    f"""
, per AS (SELECT store_key, product_key, sum(quantity) AS units, sum(line_total) AS item_revenue FROM fact_items GROUP BY ALL),
mix AS (SELECT s.store_code, p.product_id, p.variation_id, p.sku, per.units, CAST(per.item_revenue AS DECIMAL(22,2)) AS item_revenue
        FROM per JOIN dim_product p USING (product_key) JOIN dim_store s ON s.store_key = per.store_key),
c AS (SELECT *, sum(item_revenue) OVER (PARTITION BY store_code ORDER BY item_revenue DESC, units DESC, product_id, variation_id, sku
                                       ROWS UNBOUNDED PRECEDING) AS cum,
             sum(item_revenue) OVER (PARTITION BY store_code) AS total FROM mix)
SELECT store_code, product_id, variation_id, sku, item_revenue,
       CASE WHEN total > 0 THEN {fixed(round_div(cents('cum') + ' * 10000', cents('total')), 4)} END AS cum_share,
       CASE WHEN NOT total > 0 THEN 'C' WHEN (cum - item_revenue) < total * 0.80 THEN 'A'
            WHEN (cum - item_revenue) < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""
)

CO_PURCHASED_PAIRS_SQL = with_star(
    """
, b AS (SELECT DISTINCT store_code, order_id, product_id FROM fact_items),
po AS (SELECT store_code, product_id, count(*) AS n FROM b GROUP BY ALL),
so AS (SELECT store_code, count(DISTINCT order_id) AS shop_orders FROM b GROUP BY ALL),
pr AS (SELECT x.store_code, x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
       FROM b x JOIN b y ON x.store_code = y.store_code AND x.order_id = y.order_id AND x.product_id < y.product_id
       GROUP BY ALL HAVING count(*) >= 5)
SELECT pr.store_code, product_a, product_b, CAST(pair_orders AS BIGINT) AS pair_orders, CAST(pa.n AS BIGINT) AS orders_a,
       CAST(pb.n AS BIGINT) AS orders_b, CAST(pair_orders AS DOUBLE) / shop_orders AS support,
       CAST(pair_orders AS DOUBLE) * shop_orders / (pa.n * pb.n) AS lift
FROM pr JOIN po pa ON pa.store_code = pr.store_code AND pa.product_id = pr.product_a
JOIN po pb ON pb.store_code = pr.store_code AND pb.product_id = pr.product_b
JOIN so ON so.store_code = pr.store_code
"""
)

PRODUCT_FIRST_LAST_SALE_SQL = with_star(
    """
SELECT p.store_code, f.product_key, p.product_id, p.variation_id, min(f.order_created_utc) AS first_sale,
       max(f.order_created_utc) AS last_sale, CAST(count(DISTINCT f.date_key) AS BIGINT) AS active_days,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(f.quantity) AS DECIMAL(22,3)) AS units
FROM fact_items f JOIN dim_product p USING (product_key)
GROUP BY p.store_code, f.product_key, p.product_id, p.variation_id
"""
)

NEW_PRODUCTS_PER_MONTH_SQL = with_star(
    """
, fs AS (SELECT product_key, min(order_created_utc) AS first_sale FROM fact_items GROUP BY ALL)
SELECT f.store_code, CAST(year(fs.first_sale) AS INTEGER) AS year, CAST(month(fs.first_sale) AS INTEGER) AS month,
       CAST(count(DISTINCT f.product_key) AS BIGINT) AS new_variants, CAST(sum(f.line_total) AS DECIMAL(22,2)) AS launch_revenue
FROM fact_items f JOIN fs USING (product_key)
WHERE year(f.order_created_utc) = year(fs.first_sale) AND month(f.order_created_utc) = month(fs.first_sale)
GROUP BY ALL
"""
)

CATALOG_LATEST_CTE = """
catalog_latest AS (
  SELECT store_code, product_id, variation_id, sku, product_name,
         lower(regexp_replace(trim(category), ' +', ' ', 'g')) AS category, regular_price, updated_at, versions
  FROM (SELECT *, row_number() OVER (PARTITION BY store_code, product_id, variation_id
                                     ORDER BY updated_at DESC, product_name NULLS LAST, category NULLS LAST,
                                              regular_price NULLS LAST, sku NULLS LAST) AS rn,
               count(DISTINCT (sku, product_name, category, regular_price, updated_at))
                 OVER (PARTITION BY store_code, product_id, variation_id) AS versions
        FROM product_catalog)
  WHERE rn = 1)
"""

PRODUCT_CATALOG_LATEST_SQL = (
    "WITH "
    + CATALOG_LATEST_CTE
    + "SELECT store_code, product_id, variation_id, sku, product_name, category, regular_price, updated_at, "
    + "CAST(versions AS BIGINT) AS versions FROM catalog_latest"
)

BUILD_PRODUCT_HISTORY_SQL = """
WITH chosen AS (
  SELECT store_code, product_id, variation_id, updated_at, sku, product_name,
         lower(regexp_replace(trim(category), ' +', ' ', 'g')) AS category, regular_price
  FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY store_code, product_id, variation_id, updated_at
                             ORDER BY product_name NULLS LAST, product_catalog.category NULLS LAST,
                                      regular_price NULLS LAST, sku NULLS LAST) = 1),
starts AS (
  SELECT * FROM chosen
  WINDOW w AS (PARTITION BY store_code, product_id, variation_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1
       OR lag(sku) OVER w IS DISTINCT FROM sku OR lag(product_name) OVER w IS DISTINCT FROM product_name
       OR lag(category) OVER w IS DISTINCT FROM category OR lag(regular_price) OVER w IS DISTINCT FROM regular_price)
SELECT store_code, product_id, variation_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY store_code, product_id, variation_id ORDER BY updated_at) AS valid_to,
       sku, product_name, category, regular_price
FROM starts
"""

CATEGORY_REVENUE_MIX_SQL = with_star(
    ","
    + CATALOG_LATEST_CTE
    + f"""
, c AS (SELECT f.store_code, cl.category, sum(f.quantity) AS units, sum(f.line_total) AS item_revenue
        FROM fact_items f LEFT JOIN catalog_latest cl
          ON cl.store_code = f.store_code AND cl.product_id = f.product_id AND cl.variation_id = f.variation_id
        GROUP BY ALL),
t AS (SELECT store_code, sum(item_revenue) AS tr FROM c GROUP BY ALL)
SELECT store_code, category, CAST(units AS DECIMAL(22,3)) AS units, CAST(item_revenue AS DECIMAL(22,2)) AS item_revenue,
       {fixed(round_div(cents('item_revenue') + ' * 10000', cents('tr')), 4)} AS pct_store_item_revenue
FROM c JOIN t USING (store_code)
"""
)

SKU_SPELLING_VARIANTS_SQL = "WITH " + ",".join([STORE_CTES, ORDER_CTES, ITEM_CTES]) + """
, l AS (SELECT store_code, product_id, coalesce(variation_id, 0) AS variation_id, coalesce(sku, '') AS sku,
               lower(strip_accents(rtrim(coalesce(sku, '')))) AS k FROM stg_items),
g AS (SELECT store_code, product_id, variation_id, k, min(sku) AS canonical, count(DISTINCT sku) AS n FROM l GROUP BY ALL)
SELECT l.store_code, l.product_id, l.variation_id, g.canonical, l.sku AS spelling, CAST(count(*) AS BIGINT) AS lines
FROM l JOIN g USING (store_code, product_id, variation_id, k) WHERE g.n > 1
GROUP BY ALL
"""

STREAM_STAGE_ORDERS_SQL = STAGE_ORDERS_SQL

STREAM_DAILY_STORE_KPIS_SQL = with_orders(
    """
SELECT store_code, CAST(strftime(order_created_utc, '%Y%m%d') AS INTEGER) AS date_key, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS net_revenue
FROM stg_orders GROUP BY ALL
"""
)

STREAM_DAILY_ORDERS_WATERMARK_SQL = """
WITH r AS (SELECT upper(trim(store_code)) AS store_code, order_id, order_created_utc AS c, loaded_at
           FROM order_extract WHERE order_created_utc IS NOT NULL),
b AS (SELECT loaded_at, max(c) AS m FROM r GROUP BY ALL),
w AS (SELECT loaded_at, max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 35 DAY AS wm
      FROM b),
j AS (SELECT r.*, coalesce(r.c < w.wm, false) AS late FROM r JOIN w USING (loaded_at)),
k AS (SELECT store_code, order_id, arg_min(c, struct_pack(l := loaded_at, c := c)) AS c FROM j WHERE NOT late GROUP BY ALL),
d AS (SELECT store_code, CAST(c AS DATE) AS day, count(*) AS orders FROM k GROUP BY ALL),
x AS (SELECT store_code, count(*) FILTER (WHERE late) AS late_dropped_rows FROM j GROUP BY ALL)
SELECT d.store_code, d.day, CAST(d.orders AS BIGINT) AS orders, CAST(coalesce(x.late_dropped_rows, 0) AS BIGINT) AS late_dropped_rows
FROM d LEFT JOIN x USING (store_code)
"""

INCREMENTAL_MERGE_ORDERS_SQL = with_orders(
    """
, per_batch AS (
  SELECT store_code, order_id, loaded_at,
         count(DISTINCT (src_db, order_created_utc, order_created_gmt, status_raw, net_revenue, customer_key,
                         billing_email, billing_phone, customer_ip)) AS nd
  FROM oe GROUP BY ALL),
ok AS (
  SELECT DISTINCT oe.store_code, oe.src_db, oe.loaded_at, oe.order_id, oe.order_created_utc, oe.order_created_gmt,
         oe.status_raw, oe.net_revenue, oe.customer_key
  FROM oe JOIN per_batch p USING (store_code, order_id, loaded_at)
  WHERE p.nd = 1 AND oe.store_code IN (SELECT store_code FROM dim_store) AND oe.order_id >= 0
    AND oe.order_created_utc IS NOT NULL AND oe.net_revenue IS NOT NULL
    AND coalesce(length(oe.src_db), 0) <= 80 AND coalesce(length(oe.status_raw), 0) <= 50
    AND coalesce(length(oe.customer_key), 0) <= 100)
SELECT store_code, src_db, loaded_at, order_id, order_created_utc, order_created_gmt, status_raw, net_revenue, customer_key
FROM ok QUALIFY row_number() OVER (PARTITION BY store_code, order_id ORDER BY loaded_at DESC) = 1
"""
)

RUN_CHECKS_SQL = with_star(
    """
, o AS (SELECT store_key, count(*) AS orders, sum(net_revenue) AS net_revenue FROM fact_orders GROUP BY ALL),
v AS (SELECT s.store_code, o.orders, o.net_revenue FROM dim_store s LEFT JOIN o ON o.store_key = s.store_key),
f AS (SELECT store_code, count(*) AS orders, sum(net_revenue) AS net_revenue FROM fact_orders GROUP BY ALL),
r AS (SELECT max(abs(f.orders - v.orders)) AS diff_orders,
             CAST(max(abs(CAST(f.net_revenue - v.net_revenue AS DECIMAL(23,2)))) AS DECIMAL(23,2)) AS diff_net_revenue
      FROM f JOIN v USING (store_code)),
c AS (SELECT
  (SELECT count(*) - count(DISTINCT store_code) FROM dim_store) AS dup_store_code,
  (SELECT count(*) - count(DISTINCT date_key) FROM dim_date) AS dup_date_key,
  (SELECT count(*) - count(DISTINCT (store_key, order_id)) FROM fact_orders) AS dup_fact_orders,
  (SELECT count(*) - count(DISTINCT (store_key, order_item_id)) FROM fact_items) AS dup_fact_items,
  (SELECT count(*) FROM fact_orders x WHERE x.store_key NOT IN (SELECT store_key FROM dim_store)) AS orphan_fact_orders_store,
  (SELECT count(*) FROM fact_orders x WHERE x.date_key NOT IN (SELECT date_key FROM dim_date)) AS orphan_fact_orders_date,
  (SELECT count(*) FROM fact_items x WHERE x.store_key NOT IN (SELECT store_key FROM dim_store)) AS orphan_fact_items_store,
  (SELECT count(*) FROM fact_items x WHERE x.date_key NOT IN (SELECT date_key FROM dim_date)) AS orphan_fact_items_date,
  (SELECT count(*) FROM fact_items x WHERE x.product_key NOT IN (SELECT product_key FROM dim_product)) AS orphan_fact_items_product,
  (SELECT sum(CASE WHEN net_revenue IS NULL THEN 1 ELSE 0 END) FROM fact_orders) AS null_net_revenue,
  (SELECT sum(CASE WHEN net_revenue < 0 THEN 1 ELSE 0 END) FROM fact_orders) AS neg_net_revenue,
  (SELECT sum(CASE WHEN quantity IS NULL THEN 1 ELSE 0 END) FROM fact_items) AS null_qty,
  (SELECT sum(CASE WHEN quantity < 0 THEN 1 ELSE 0 END) FROM fact_items) AS neg_qty,
  (SELECT sum(CASE WHEN line_total IS NULL THEN 1 ELSE 0 END) FROM fact_items) AS null_line_total,
  (SELECT sum(CASE WHEN line_total < 0 THEN 1 ELSE 0 END) FROM fact_items) AS neg_line_total,
  (SELECT CASE WHEN min(d.date) IS NOT NULL AND min(CAST(x.order_created_utc AS DATE)) IS NOT NULL
                AND min(d.date) <= min(CAST(x.order_created_utc AS DATE))
                AND max(d.date) >= max(CAST(x.order_created_utc AS DATE)) THEN 'OK' ELSE 'FAIL' END
   FROM (SELECT min(date) AS date FROM dim_date UNION ALL SELECT max(date) FROM dim_date) d,
        (SELECT min(order_created_utc) AS order_created_utc FROM fact_orders
         UNION ALL SELECT max(order_created_utc) FROM fact_orders) x) AS coverage_status,
  r.diff_orders, r.diff_net_revenue
  FROM r),
u AS (UNPIVOT (SELECT * REPLACE (CAST(coverage_status AS VARCHAR) AS coverage_status) FROM
                (SELECT COLUMNS(* EXCLUDE (coverage_status))::VARCHAR, coverage_status FROM c))
      ON COLUMNS(*) INTO NAME check_name VALUE observed)
SELECT CASE WHEN check_name LIKE 'dup_%' THEN 'uniqueness' WHEN check_name LIKE 'orphan_%' THEN 'orphans'
            WHEN check_name = 'coverage_status' THEN 'coverage' WHEN check_name LIKE 'diff_%' THEN 'reconciliation'
            ELSE 'sanity' END AS family,
       check_name, observed, CASE WHEN check_name = 'coverage_status' THEN 'OK' ELSE '0' END AS expected,
       CASE WHEN check_name = 'coverage_status' THEN observed = 'OK' ELSE coalesce(CAST(observed AS DECIMAL(38,6)) = 0, true) END
         AS passed
FROM u
"""
)

STORE_CODE_VARIANTS_SQL = (
    "WITH "
    + STORE_CTES
    + """
, o AS (SELECT store_code AS raw_code, count(*) AS n FROM order_extract GROUP BY ALL),
i AS (SELECT store_code AS raw_code, count(*) AS n FROM item_extract GROUP BY ALL),
r AS (SELECT coalesce(o.raw_code, i.raw_code) AS raw_code, o.n AS order_rows, i.n AS item_rows
      FROM o FULL OUTER JOIN i ON o.raw_code = i.raw_code)
SELECT raw_code, upper(trim(raw_code)) AS normalized,
       upper(trim(raw_code)) IN (SELECT store_code FROM dim_store) AS known,
       CAST(coalesce(order_rows, 0) AS BIGINT) AS order_rows, CAST(coalesce(item_rows, 0) AS BIGINT) AS item_rows
FROM r
"""
)

EXTRACT_MEASURE_SANITY_SQL = """
WITH o AS (
  SELECT upper(trim(store_code)) AS store_code,
         count(*) FILTER (WHERE net_revenue IS NULL) AS null_net_revenue,
         count(*) FILTER (WHERE net_revenue < 0) AS neg_net_revenue,
         count(*) FILTER (WHERE net_revenue = 0) AS zero_net_revenue
  FROM order_extract GROUP BY ALL),
i AS (
  SELECT upper(trim(store_code)) AS store_code,
         count(*) FILTER (WHERE quantity IS NULL) AS null_qty, count(*) FILTER (WHERE quantity < 0) AS neg_qty,
         count(*) FILTER (WHERE quantity = 0) AS zero_qty, count(*) FILTER (WHERE quantity <> floor(quantity)) AS fractional_qty,
         count(*) FILTER (WHERE line_total IS NULL) AS null_line_total, count(*) FILTER (WHERE line_total < 0) AS neg_line_total
  FROM item_extract GROUP BY ALL)
SELECT coalesce(o.store_code, i.store_code) AS store_code,
       CAST(coalesce(null_net_revenue, 0) AS BIGINT) AS null_net_revenue, CAST(coalesce(neg_net_revenue, 0) AS BIGINT) AS neg_net_revenue,
       CAST(coalesce(zero_net_revenue, 0) AS BIGINT) AS zero_net_revenue, CAST(coalesce(null_qty, 0) AS BIGINT) AS null_qty,
       CAST(coalesce(neg_qty, 0) AS BIGINT) AS neg_qty, CAST(coalesce(zero_qty, 0) AS BIGINT) AS zero_qty,
       CAST(coalesce(fractional_qty, 0) AS BIGINT) AS fractional_qty, CAST(coalesce(null_line_total, 0) AS BIGINT) AS null_line_total,
       CAST(coalesce(neg_line_total, 0) AS BIGINT) AS neg_line_total
FROM o FULL OUTER JOIN i ON o.store_code = i.store_code
"""

EXTRACT_ORPHAN_ITEMS_SQL = """
WITH o AS (SELECT DISTINCT upper(trim(store_code)) AS store_code, order_id FROM order_extract),
l AS (SELECT DISTINCT upper(trim(store_code)) AS store_code, order_item_id, order_id FROM item_extract),
f AS (SELECT l.*, o.order_id IS NULL AS orphan FROM l LEFT JOIN o ON o.store_code = l.store_code AND o.order_id = l.order_id)
SELECT store_code, CAST(count(DISTINCT order_item_id) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_item_id) FILTER (WHERE orphan) AS BIGINT) AS orphan_lines,
       CAST(count(DISTINCT order_id) FILTER (WHERE orphan) AS BIGINT) AS orphan_orders
FROM f GROUP BY ALL
"""

LOAD_BATCH_SUMMARY_SQL = """
WITH r AS (SELECT upper(trim(store_code)) AS store_code, loaded_at, order_id, order_created_utc FROM order_extract),
b AS (SELECT loaded_at, store_code, order_id, count(*) AS n, min(order_created_utc) AS created FROM r GROUP BY ALL),
f AS (SELECT store_code, order_id, min(loaded_at) AS first_load FROM r GROUP BY ALL),
j AS (SELECT b.*, b.loaded_at = f.first_load AS is_new,
             CAST(date_trunc('month', timezone('UTC', b.loaded_at)) AS DATE) - INTERVAL 1 MONTH AS cutoff
      FROM b JOIN f USING (store_code, order_id))
SELECT loaded_at, store_code, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_orders,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_orders,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS resent_orders,
       CAST(count(*) FILTER (WHERE is_new AND CAST(created AS DATE) < cutoff) AS BIGINT) AS late_orders
FROM j GROUP BY ALL
"""

ORDER_LOAD_LAG_SQL = """
WITH r AS (SELECT upper(trim(store_code)) AS store_code, loaded_at, order_id, order_created_utc FROM order_extract),
p AS (SELECT store_code, order_id, loaded_at, min(order_created_utc) AS created FROM r GROUP BY ALL),
m AS (SELECT store_code, order_id, min(loaded_at) AS first_load FROM p GROUP BY ALL),
f AS (SELECT m.store_code, m.order_id, m.first_load, p.created FROM m
      JOIN p ON p.store_code = m.store_code AND p.order_id = m.order_id AND p.loaded_at = m.first_load)
SELECT store_code,
       CAST((year(timezone('UTC', first_load)) - year(created)) * 12 + month(timezone('UTC', first_load)) - month(created) AS INTEGER)
         AS lag_months,
       CAST(count(*) AS BIGINT) AS orders
FROM f WHERE created IS NOT NULL GROUP BY ALL
"""


def _duplicate_keys_sql(table: str, key: str, columns: str) -> str:
    qualified = ", ".join(f"e.{c.strip()}" for c in columns.split(","))
    return f"""
SELECT '{table}' AS source_table, k.store_code, CAST(r.row_count AS BIGINT) AS row_count, CAST(k.key_count AS BIGINT) AS key_count,
       CAST(r.row_count - k.key_count AS BIGINT) AS surplus_rows, CAST(r.row_count - r.distinct_rows AS BIGINT) AS exact_repeats,
       CAST(k.versioned_keys AS BIGINT) AS versioned_keys, CAST(k.conflicting_keys AS BIGINT) AS conflicting_keys
FROM (SELECT store_code, count(*) AS row_count, count(DISTINCT ({columns})) AS distinct_rows
      FROM (SELECT upper(trim(store_code)) AS store_code, * EXCLUDE (store_code) FROM {table}) GROUP BY ALL) r
JOIN (SELECT store_code, count(*) AS key_count, count(*) FILTER (WHERE loads > 1) AS versioned_keys,
             count(*) FILTER (WHERE latest_versions > 1) AS conflicting_keys
      FROM (SELECT e.store_code, e.{key}, count(DISTINCT e.loaded_at) AS loads,
                   count(DISTINCT ({qualified})) FILTER (WHERE e.loaded_at = m.ml) AS latest_versions
            FROM (SELECT upper(trim(store_code)) AS store_code, * EXCLUDE (store_code) FROM {table}) e
            JOIN (SELECT upper(trim(store_code)) AS store_code, {key}, max(loaded_at) AS ml FROM {table} GROUP BY ALL) m
              ON m.store_code = e.store_code AND m.{key} = e.{key}
            GROUP BY ALL) GROUP BY ALL) k
  ON k.store_code = r.store_code
"""


EXTRACT_DUPLICATE_KEYS_SQL = (
    _duplicate_keys_sql(
        "order_extract",
        "order_id",
        "src_db, loaded_at, order_id, order_created_utc, order_created_gmt, status_raw, net_revenue, customer_key, "
        "billing_email, billing_phone, customer_ip",
    )
    + "UNION ALL"
    + _duplicate_keys_sql(
        "item_extract",
        "order_item_id",
        "src_db, loaded_at, order_item_id, order_id, product_id, variation_id, sku, item_name, quantity, line_total",
    )
)

# Staging worked out again for every refresh, from all rows loaded until then.
KPI_RESTATEMENTS_SQL = (
    "WITH "
    + STORE_CTES
    + """,
versions AS (SELECT DISTINCT * REPLACE (upper(trim(store_code)) AS store_code) FROM order_extract),
refreshes AS (SELECT DISTINCT loaded_at AS refreshed FROM order_extract),
seen AS (
  SELECT refreshed, v.*, max(v.loaded_at) OVER (PARTITION BY refreshed, store_code, order_id) AS newest
  FROM refreshes JOIN versions v ON v.loaded_at <= refreshed),
current_rows AS (SELECT *, count(*) OVER (PARTITION BY refreshed, store_code, order_id) AS n FROM seen WHERE loaded_at = newest),
figures AS (
  SELECT refreshed, store_code, CAST(date_trunc('month', order_created_utc) AS DATE) AS order_month, count(*) AS orders,
         sum(net_revenue) AS net_revenue
  FROM current_rows
  WHERE n = 1 AND store_code IN (SELECT store_code FROM dim_store) AND order_id >= 0 AND order_created_utc IS NOT NULL
    AND net_revenue IS NOT NULL AND coalesce(length(src_db), 0) <= 80 AND coalesce(length(status_raw), 0) <= 50
    AND coalesce(length(customer_key), 0) <= 100
  GROUP BY ALL),
every AS (
  SELECT refreshed, store_code, order_month, coalesce(orders, 0) AS orders, coalesce(net_revenue, 0) AS net_revenue
  FROM (SELECT DISTINCT store_code, order_month FROM figures) CROSS JOIN refreshes LEFT JOIN figures USING (refreshed, store_code, order_month)),
beside AS (
  SELECT *, lag(orders) OVER w AS orders_before, lag(net_revenue) OVER w AS net_revenue_before,
         max(orders) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS published
  FROM every WINDOW w AS (PARTITION BY store_code, order_month ORDER BY refreshed))
SELECT store_code, order_month, refreshed AS loaded_at, CAST(orders_before AS BIGINT) AS orders_before, CAST(orders AS BIGINT) AS orders,
       CAST(net_revenue_before AS DECIMAL(22,2)) AS net_revenue_before, CAST(net_revenue AS DECIMAL(22,2)) AS net_revenue
FROM beside WHERE published > 0 AND (orders <> orders_before OR net_revenue <> net_revenue_before)
"""
)

# Every line beside every earlier catalog version of its variant.
REALIZED_DISCOUNT_MONTHLY_SQL = with_star(
    f"""
, versions AS (
  SELECT upper(trim(store_code)) AS store_code, product_id, variation_id, CAST(updated_at AS TIMESTAMP) AS since, regular_price
  FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY upper(trim(store_code)), product_id, variation_id, updated_at
                             ORDER BY product_name, category NULLS LAST, regular_price NULLS LAST, sku NULLS LAST) = 1),
lines AS (
  SELECT i.order_item_id, i.store_code, i.order_created_utc, i.quantity, i.line_total, arg_max(struct_pack(p := regular_price), since).p AS price
  FROM fact_items i LEFT JOIN versions v ON v.store_code = i.store_code AND v.product_id = i.product_id
   AND v.variation_id = i.variation_id AND v.since <= i.order_created_utc
  GROUP BY ALL),
months AS (
  SELECT store_code, CAST(date_trunc('month', order_created_utc) AS DATE) AS order_month, count(*) AS lines,
         count(*) FILTER (price IS NULL) AS unpriced_lines, coalesce(sum(quantity * price), 0) AS list_revenue,
         coalesce(sum(line_total) FILTER (price IS NOT NULL), 0) AS line_revenue
  FROM lines GROUP BY ALL)
SELECT * REPLACE (CAST(list_revenue AS DECIMAL(35,5)) AS list_revenue, CAST(line_revenue AS DECIMAL(22,2)) AS line_revenue),
       {fixed(round_div("(list_revenue - line_revenue) * 1000000000", "list_revenue * 100000"), 4)} AS discount
FROM months"""
)

EXTRACT_STORE_ITEMS_SQL = (
    "WITH "
    + STORE_CTES
    + """,
sources AS (
  SELECT f.store_code, arg_max(struct_pack(f.src_db, f.table_prefix), f.batch_at) AS s
  FROM feed_n f JOIN feed_ok USING (batch_at, store_code) WHERE f.src_db IS NOT NULL GROUP BY ALL),
item_meta AS (
  SELECT src_db, table_prefix, order_item_id,
         arg_min(meta_value, meta_id) FILTER (meta_key = '_product_id') AS product,
         arg_min(meta_value, meta_id) FILTER (meta_key = '_variation_id') AS variation,
         arg_min(meta_value, meta_id) FILTER (meta_key = '_qty') AS qty,
         arg_min(meta_value, meta_id) FILTER (meta_key = '_line_total') AS total
  FROM shop_order_itemmeta GROUP BY ALL),
skus AS (
  SELECT src_db, table_prefix, post_id, nullif(arg_min(meta_value, meta_id), '') AS sku
  FROM shop_postmeta WHERE meta_key = '_sku' GROUP BY ALL)
SELECT store_code, i.src_db, i.order_item_id, i.order_id, TRY_CAST(product AS BIGINT) AS product_id,
       TRY_CAST(variation AS BIGINT) AS variation_id, coalesce(v.sku, p.sku) AS sku,
       CAST(round(CAST(qty AS DECIMAL(30,6)), 3) AS DECIMAL(12,3)) AS quantity,
       CAST(round(CAST(total AS DECIMAL(30,6)), 2) AS DECIMAL(12,2)) AS line_total
FROM shop_order_items i JOIN sources ON s.src_db = i.src_db AND s.table_prefix = i.table_prefix
JOIN shop_posts o ON o.src_db = i.src_db AND o.table_prefix = i.table_prefix AND o.post_id = i.order_id AND o.post_type = 'shop_order'
LEFT JOIN item_meta m ON m.src_db = i.src_db AND m.table_prefix = i.table_prefix AND m.order_item_id = i.order_item_id
LEFT JOIN skus v ON v.src_db = i.src_db AND v.table_prefix = i.table_prefix AND v.post_id = TRY_CAST(variation AS BIGINT)
LEFT JOIN skus p ON p.src_db = i.src_db AND p.table_prefix = i.table_prefix AND p.post_id = TRY_CAST(product AS BIGINT)
WHERE i.order_item_type = 'line_item'
"""
)


def _orphans_sql(column: str, table: str, parent: str, key: str) -> str:
    known = f"EXISTS (SELECT 1 FROM {parent} WHERE {key} = {column})"
    return f"SELECT 'orphans' AS family, 'orphan_{column}' AS check_name, count(*) AS issues FROM {table} WHERE NOT {known}"


def _measure_sql(column: str, table: str) -> str:
    return f"""
SELECT 'sanity', 'null_{column}', sum(CAST({column} IS NULL AS BIGINT)) FROM {table} UNION ALL
SELECT 'sanity', 'neg_{column}', sum(CASE WHEN {column} < 0 THEN 1 ELSE 0 END) FROM {table}"""


CHECK_SUPPLIED_TABLES_SQL = "SELECT family, check_name, CAST(issues AS BIGINT) AS issues FROM (" + " UNION ALL ".join(
    [
        _orphans_sql("o_custkey", "orders", "customer", "c_custkey"),
        _orphans_sql("l_orderkey", "lineitem", "orders", "o_orderkey"),
        _orphans_sql("l_partkey", "lineitem", "part", "p_partkey"),
        _orphans_sql("l_suppkey", "lineitem", "supplier", "s_suppkey"),
        _orphans_sql("c_nationkey", "customer", "nation", "n_nationkey"),
        _orphans_sql("s_nationkey", "supplier", "nation", "n_nationkey"),
        "SELECT 'uniqueness', 'dup_orders', count(*) - count(DISTINCT o_orderkey) FROM orders",
        "SELECT 'uniqueness', 'dup_lineitem', count(*) - count(DISTINCT CASE WHEN l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL"
        " THEN (l_orderkey, l_linenumber) END) FROM lineitem",
        _measure_sql("o_totalprice", "orders"),
        _measure_sql("l_quantity", "lineitem"),
        _measure_sql("l_extendedprice", "lineitem"),
    ]
) + ")"
