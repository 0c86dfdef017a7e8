"""DuckDB SQL stating what the basket and return queries give, used as a test oracle."""

from __future__ import annotations

from shoplens.operators.cleaning_sql import with_clean

BOUGHT_TOGETHER_SQL = with_clean(""",
items AS (SELECT DISTINCT invoice_no, stock_code FROM clean WHERE NOT is_return),
sold AS (SELECT stock_code, count(*) AS orders FROM items GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS shared_orders
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL
)
SELECT product_a, product_b, a.orders AS orders_a, b.orders AS orders_b, shared_orders,
       shared_orders::DOUBLE * (SELECT count(DISTINCT invoice_no) FROM items) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN sold a ON a.stock_code = product_a JOIN sold b ON b.stock_code = product_b""")

RETURN_TRACING_SQL = with_clean(""",
lines AS (SELECT *, row_number() OVER () AS line FROM clean WHERE customer_id <> 'GUEST'),
traced AS (
    SELECT r.line, max(m.invoice_date) FILTER (WHERE NOT m.is_return) AS purchased_at,
           CAST(sum(m.quantity) AS BIGINT) AS units_left
    FROM lines r JOIN lines m ON m.customer_id = r.customer_id AND m.stock_code = r.stock_code
                             AND m.invoice_date <= r.invoice_date AND (m.is_return OR m.quantity > 0)
    WHERE r.is_return GROUP BY r.line
)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.invoice_date AS returned_at, r.quantity, r.revenue, t.purchased_at,
       CAST(date_diff('day', CAST(t.purchased_at AS DATE), CAST(r.invoice_date AS DATE)) AS INTEGER) AS days_kept, t.units_left
FROM lines r LEFT JOIN traced t USING (line) WHERE r.is_return""")
