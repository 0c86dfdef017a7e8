"""DuckDB SQL stating what the cleaning queries return, used as a test oracle.

The SQL runs over views named after the raw tables (`invoice_lines`,
`sheet_lines`). It is written independently of the Spark code: exact decimal
arithmetic, string parsing with strptime, SHA-256 keys with row_number
ordinals and the exact median.
"""

from __future__ import annotations


def round_half_even_4_to_2(expr: str) -> str:
    """SQL rounding a decimal with 4 places to 2, half to even, exactly."""
    v = f"CAST(round(({expr}) * 10000) AS HUGEINT)"
    f = f"CAST(floor({v} / 100.0) AS HUGEINT)"
    return (
        f"CAST(({f} + CASE WHEN {v} - 100 * {f} > 50 "
        f"OR ({v} - 100 * {f} = 50 AND {f} % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(12,2))"
    )


TYPED_LINES_SQL = r"""
typed AS (
    SELECT
        Invoice AS invoice_no, StockCode AS stock_code, Description AS description,
        CASE WHEN regexp_full_match(Quantity, '[+-]?[0-9]+(\.0+)?')
             THEN TRY_CAST(regexp_extract(Quantity, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                  THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS invoice_date,
        TRY_CAST(UnitPrice AS DECIMAL(18,4)) AS price,
        CustomerID AS customer_raw,
        regexp_replace(CustomerID, '\.0$', '') AS customer_key,
        Country AS country,
        'invoice_lines' AS source
    FROM invoice_lines
    UNION ALL
    SELECT
        Invoice, StockCode, Description,
        TRY_CAST(Quantity AS INTEGER),
        CAST(InvoiceDate AS TIMESTAMP),
        CASE WHEN NOT isnan(Price) THEN TRY_CAST(round(Price, 4) AS DECIMAL(18,4)) END,
        CAST(CustomerID AS VARCHAR),
        CASE WHEN CustomerID = floor(CustomerID) THEN CAST(CAST(CustomerID AS BIGINT) AS VARCHAR)
             ELSE CAST(CustomerID AS VARCHAR) END,
        Country,
        'sheet_lines'
    FROM sheet_lines
)"""

KEPT_LINES_SQL = """
kept AS (
    SELECT invoice_no, stock_code, coalesce(description, 'UNKNOWN') AS description,
           quantity, invoice_date, price, coalesce(customer_key, 'GUEST') AS customer_id,
           coalesce(country, 'Unspecified') AS country
    FROM typed
    WHERE quantity IS NOT NULL AND price IS NOT NULL AND price > 0
)"""

UNIT_COST_CTE_SQL = """
unit_cost AS (
    SELECT stock_code, median_price,
           CAST(round_even(median_price * (0.4 + h / 4294967295.0 * 0.3) * 100, 0) / 100 AS DECIMAL(10,2)) AS unit_cost
    FROM (
        SELECT stock_code, median(CAST(price AS DOUBLE)) AS median_price,
               CAST(('0x' || substr(sha256(stock_code), 1, 8)) AS BIGINT) AS h
        FROM kept GROUP BY stock_code
    )
)"""


def _field(x: str) -> str:
    return f"coalesce(CAST(length({x}) AS VARCHAR) || ':' || {x}, '-')"


_DIGEST = "sha256(" + " || '|' || ".join(
    _field(x) for x in [
        "invoice_no", "stock_code", "description", "CAST(quantity AS VARCHAR)",
        "strftime(invoice_date, '%Y-%m-%d %H:%M:%S')", "CAST(price AS VARCHAR)",
        "customer_id", "country",
    ]
) + ")"

CLEAN_CTE_SQL = f"""
clean AS (
    SELECT k.invoice_no, k.stock_code, k.description, k.quantity, k.invoice_date, k.price,
           k.customer_id, k.country,
           coalesce(starts_with(k.invoice_no, 'C'), false) AS is_return,
           k.digest || '-' || CAST(row_number() OVER (PARTITION BY k.digest) - 1 AS VARCHAR) AS source_row_key,
           c.unit_cost,
           {round_half_even_4_to_2('k.price * k.quantity')} AS revenue,
           CAST({round_half_even_4_to_2('k.price * k.quantity')} - c.unit_cost * k.quantity AS DECIMAL(12,2)) AS profit
    FROM (SELECT *, {_DIGEST} AS digest FROM kept) k
    LEFT JOIN unit_cost c USING (stock_code)
)"""

FACTS_CTE_SQL = """
locations AS (
    SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS location_id, country
    FROM (SELECT DISTINCT country FROM clean)
),
facts AS (
    SELECT c.invoice_no, c.stock_code, c.customer_id, CAST(c.invoice_date AS DATE) AS date_id,
           l.location_id, c.quantity, CAST(round(c.price, 2) AS DECIMAL(10,2)) AS unit_price,
           c.unit_cost, c.revenue, c.profit, c.is_return, c.source_row_key,
           CAST(year(CAST(c.invoice_date AS DATE)) AS INTEGER) AS year, c.description, c.invoice_date
    FROM clean c LEFT JOIN locations l USING (country)
)"""

PRODUCTS_CTE_SQL = """
products AS (
    SELECT stock_code,
           arg_min(description, (invoice_date, invoice_no, description)) AS description,
           CAST(round(avg(unit_cost), 2) AS DECIMAL(10,2)) AS unit_cost,
           CAST(min(invoice_date) AS DATE) AS first_seen_date
    FROM clean GROUP BY stock_code
)"""


def with_clean(select_sql: str, *, facts: bool = False, products: bool = False) -> str:
    """Prefix a SELECT with the CTEs that define clean lines (and facts)."""
    ctes = [TYPED_LINES_SQL, KEPT_LINES_SQL, UNIT_COST_CTE_SQL, CLEAN_CTE_SQL]
    if facts:
        ctes.append(FACTS_CTE_SQL)
    if products:
        ctes.append(PRODUCTS_CTE_SQL)
    return "WITH " + ",".join(ctes) + "\n" + select_sql


CLEAN_LINES_SQL = with_clean("SELECT * FROM clean")

COERCE_TYPES_SQL = with_clean(
    "SELECT invoice_no, stock_code, quantity, price, CAST(invoice_date AS TIMESTAMP) AS invoice_date FROM typed"
)

FILTER_VALID_LINES_SQL = with_clean(
    "SELECT invoice_no, stock_code, description, quantity, invoice_date, price, customer_raw AS customer_id, country "
    "FROM typed WHERE quantity IS NOT NULL AND price IS NOT NULL AND price > 0"
)

NORMALIZE_CUSTOMER_SQL = with_clean(
    "SELECT invoice_no, stock_code, customer_id FROM kept"
)

FLAG_RETURNS_SQL = with_clean(
    "SELECT invoice_no, stock_code, quantity, coalesce(starts_with(invoice_no, 'C'), false) AS is_return FROM kept"
)

FILL_DEFAULTS_SQL = with_clean(
    "SELECT invoice_no, stock_code, description, country FROM kept"
)

SOURCE_ROW_KEY_SQL = with_clean(
    "SELECT invoice_no, stock_code, description, quantity, invoice_date, price, customer_id, country, "
    "source_row_key FROM clean"
)

UNIT_COST_SQL = with_clean("SELECT stock_code, median_price, unit_cost FROM unit_cost")

REVENUE_PROFIT_SQL = with_clean(
    "SELECT invoice_no, stock_code, quantity, price, unit_cost, revenue, profit FROM clean"
)
