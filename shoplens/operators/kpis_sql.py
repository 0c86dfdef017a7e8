"""DuckDB SQL stating what the KPI queries return, used as a test oracle.

Each constant covers all history (year null), the default of its query.
"""

from __future__ import annotations

from shoplens.operators.cleaning_sql import with_clean


def _facts(select_sql: str, products: bool = False) -> str:
    return with_clean(select_sql, facts=True, products=products)


_SNAPSHOT_SELECT = """
SELECT CAST(coalesce(sum(revenue) FILTER (WHERE NOT is_return), 0) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) AS net_revenue,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(22,2)) AS net_profit,
       CAST(count(DISTINCT invoice_no) FILTER (WHERE NOT is_return) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) FILTER (WHERE customer_id <> 'GUEST') AS BIGINT) AS registered_customers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS net_units,
       CAST(count(DISTINCT stock_code) FILTER (WHERE NOT is_return) AS BIGINT) AS active_skus,
       CAST(abs(coalesce(sum(revenue) FILTER (WHERE is_return), 0)) AS DECIMAL(22,2)) AS return_value
FROM facts"""

KPI_SNAPSHOT_SQL = _facts(_SNAPSHOT_SELECT)

# The same snapshot as a CTE named `snap`, followed by a SELECT over it.
_SNAP = with_clean(",\nsnap AS (" + _SNAPSHOT_SELECT + ")", facts=True)

KPI_RATIOS_SQL = _SNAP + """
SELECT CASE WHEN net_revenue = 0 THEN 0.0 ELSE CAST(net_profit AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS margin_pct,
       CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(net_revenue AS DOUBLE) / total_orders END AS avg_order_value,
       CASE WHEN gross_revenue = 0 THEN 0.0 ELSE CAST(return_value AS DOUBLE) / CAST(gross_revenue AS DOUBLE) * 100 END AS return_rate_pct
FROM snap"""

REVENUE_PER_CUSTOMER_SQL = _SNAP + """
SELECT CASE WHEN registered_customers = 0 THEN 0.0
            ELSE CAST(net_revenue AS DOUBLE) / registered_customers END AS revenue_per_customer
FROM snap"""

AVAILABLE_YEARS_SQL = _facts("SELECT DISTINCT year FROM facts WHERE year IS NOT NULL ORDER BY year")

CUSTOMER_CONCENTRATION_SQL = _facts("""
SELECT CASE WHEN coalesce(sum(r), 0) = 0 THEN 0.0
            ELSE CAST(sum(r) FILTER (WHERE rk <= 10) AS DOUBLE) / CAST(sum(r) AS DOUBLE) * 100 END AS top10_share_pct
FROM (SELECT sum(revenue) AS r, row_number() OVER (ORDER BY sum(revenue) DESC, customer_id) AS rk
      FROM facts WHERE customer_id <> 'GUEST' AND NOT is_return GROUP BY customer_id)""")

DAILY_REVENUE_SQL = _facts("""
SELECT date_id, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM facts WHERE NOT is_return GROUP BY date_id ORDER BY date_id""")

TOP_PRODUCTS_SQL = _facts("""
SELECT p.description, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit
FROM facts f JOIN products p USING (stock_code)
WHERE NOT f.is_return GROUP BY p.description
ORDER BY profit DESC, p.description LIMIT 10""", products=True)

TOP_CUSTOMERS_SQL = _facts("""
SELECT customer_id, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
FROM facts WHERE customer_id <> 'GUEST' AND NOT is_return GROUP BY customer_id
ORDER BY revenue DESC, customer_id LIMIT 10""")

CUSTOMER_SEGMENTS_SQL = _facts("""
SELECT CAST(count(*) AS BIGINT) AS registered,
       CAST(count(*) FILTER (WHERE orders = 1) AS BIGINT) AS one_time,
       CAST(count(*) FILTER (WHERE orders > 1) AS BIGINT) AS repeat
FROM (SELECT customer_id, count(DISTINCT invoice_no) AS orders FROM facts
      WHERE customer_id <> 'GUEST' AND NOT is_return GROUP BY customer_id)""")

PERIOD_FILTER_SQL = _facts(
    "SELECT invoice_no, stock_code, date_id, revenue, is_return, year FROM facts"
)

FACT_SALES_SQL = _facts(
    "SELECT invoice_no, stock_code, customer_id, date_id, location_id, quantity, unit_price, unit_cost, "
    "revenue, profit, is_return, source_row_key, year FROM facts"
)

DIM_PRODUCT_SQL = _facts("SELECT stock_code, description, unit_cost, first_seen_date FROM products", products=True)

DIM_CUSTOMER_SQL = with_clean("""
SELECT customer_id, arg_min(country, (invoice_date, invoice_no, country)) AS country,
       CAST(min(invoice_date) AS DATE) AS first_order_date
FROM clean GROUP BY customer_id""")

DIM_DATE_SQL = with_clean("""
SELECT d AS date_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(weekofyear(d) AS INTEGER) AS week,
       dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM clean WHERE invoice_date IS NOT NULL)""")

DIM_LOCATION_SQL = _facts("SELECT location_id, country FROM locations")

WAREHOUSE_PROFILE_SQL = _facts("""
SELECT CAST(count(*) AS BIGINT) AS fact_rows, min(date_id) AS min_date, max(date_id) AS max_date,
       list(DISTINCT year ORDER BY year) FILTER (WHERE year IS NOT NULL) AS years
FROM facts""")

CUSTOMER_RETENTION_SQL = with_clean(""",
monthly AS (
    SELECT customer_id, date_trunc('month', date_id) AS month, sum(revenue) AS revenue FROM facts
    WHERE customer_id <> 'GUEST' AND NOT is_return AND date_id IS NOT NULL GROUP BY ALL
),
followed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM monthly),
grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS customers,
           unnest(range(date_diff('month', cohort, (SELECT max(month) FROM monthly)) + 1)) AS n
    FROM followed GROUP BY cohort
)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(g.n AS INTEGER) AS month_number, any_value(g.customers) AS customers,
       count(f.customer_id) AS active_customers, count(f.customer_id) / any_value(g.customers) * 100 AS retention_pct,
       CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(22,2)) AS revenue
FROM grid g LEFT JOIN followed f ON f.cohort = g.cohort AND date_diff('month', f.cohort, f.month) = g.n
GROUP BY g.cohort, g.n""", facts=True)
