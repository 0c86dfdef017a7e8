"""DuckDB SQL stating what the quality checks and the source profile return, used as a test oracle."""

from __future__ import annotations

from shoplens.operators.cleaning_sql import with_clean

_MEASURES = """,
measures AS (
    SELECT CAST(count(*) AS BIGINT) AS clean_rows,
           CAST(count(*) - count(DISTINCT source_row_key) AS BIGINT) AS duplicate_keys,
           CAST(count(*) FILTER (WHERE invoice_no IS NULL) + count(*) FILTER (WHERE stock_code IS NULL)
                + count(*) FILTER (WHERE invoice_date IS NULL) + count(*) FILTER (WHERE price IS NULL)
                + count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_cells,
           CAST((SELECT count(*) FROM invoice_lines) + (SELECT count(*) FROM sheet_lines) - count(*) AS BIGINT)
               AS rejected,
           CAST(count(*) FILTER (WHERE quantity < 0 AND NOT is_return) AS BIGINT) AS negative_sales
    FROM clean
)"""


def _check(name: str, value: str, bad: str, details: str) -> str:
    return with_clean(_MEASURES + f"""
SELECT '{name}' AS check_name, CASE WHEN {value} {"> 0" if name == "clean_rows_available" else "= 0"}
       THEN 'passed' ELSE '{bad}' END AS status, {value} AS observed_value, '{details}' AS details
FROM measures""")


CLEAN_ROWS_AVAILABLE_SQL = _check("clean_rows_available", "clean_rows", "failed",
                                  "Cleaned rows available for loading.")
UNIQUE_SOURCE_ROW_KEYS_SQL = _check("unique_source_row_keys", "duplicate_keys", "failed",
                                    "Duplicate deterministic source-row keys found after cleaning.")
REQUIRED_FACT_VALUES_PRESENT_SQL = _check("required_fact_values_present", "null_cells", "failed",
                                          "Null values in fields required to create a fact row.")
REJECTED_SOURCE_ROWS_SQL = _check(
    "rejected_source_rows", "rejected", "warning",
    "Rows removed because price or quantity was missing, or price was not positive.")
NEGATIVE_QUANTITIES_MARKED_AS_RETURNS_SQL = _check(
    "negative_quantities_marked_as_returns", "negative_sales", "warning",
    "Negative quantities whose invoice number is not marked as a cancellation.")

SOURCE_PROFILE_SQL = with_clean("""
SELECT source, CAST(year(invoice_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows,
       min(invoice_date) AS min_date, max(invoice_date) AS max_date
FROM typed GROUP BY source, CAST(year(invoice_date) AS INTEGER)""")
