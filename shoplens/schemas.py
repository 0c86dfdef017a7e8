"""Declared schemas of the warehouse tables (DDL strings)."""

from __future__ import annotations

DIM_PRODUCT = "stock_code string not null, description string, unit_cost decimal(10,2), first_seen_date date"
DIM_CUSTOMER = "customer_id string not null, country string, first_order_date date"
DIM_DATE = (
    "date_id date not null, year int, quarter int, month int, month_name string, week int, "
    "day_of_week string, is_weekend boolean"
)
DIM_LOCATION = "location_id int not null, country string not null"
FACT_SALES = (
    "invoice_no string not null, stock_code string, customer_id string, date_id date, location_id int, "
    "quantity int not null, unit_price decimal(10,2) not null, unit_cost decimal(10,2), "
    "revenue decimal(12,2) not null, profit decimal(12,2), is_return boolean, "
    "source_row_key string not null, loaded_at timestamp_ntz, year int"
)
ETL_CONTROL = "id int not null, last_loaded_date date"
ETL_RUN_LOG = (
    "run_id bigint not null, started_at timestamp_ntz not null, finished_at timestamp_ntz, "
    "status string not null, source_path string not null, source_rows bigint, clean_rows bigint, "
    "candidate_fact_rows bigint, inserted_fact_rows bigint, rejected_rows bigint, "
    "last_source_date date, error_message string, logged_at timestamp_ntz"
)
ETL_QUALITY_CHECK = (
    "run_id bigint not null, check_name string not null, status string not null, "
    "observed_value bigint, details string, checked_at timestamp_ntz not null"
)
ALERT_LOG = (
    "alert_id bigint not null, triggered_at timestamp_ntz, alert_type string, stock_code string, "
    "message string, metric_value decimal(12,2), period_end date not null"
)
FORECAST_RUN = (
    "forecast_run_id bigint not null, created_at timestamp_ntz not null, model_name string not null, "
    "training_end_week date not null, forecast_week date not null, backtest_wape decimal(8,4), "
    "sku_count int not null, status string not null"
)
FORECAST_SALES = (
    "forecast_run_id bigint not null, stock_code string not null, forecast_week date not null, "
    "forecast_revenue decimal(12,2) not null, lower_revenue decimal(12,2) not null, "
    "upper_revenue decimal(12,2) not null, prior_four_week_avg decimal(12,2) not null, "
    "expected_change_pct decimal(8,2), risk_level string not null, confidence_score decimal(5,4) not null"
)

# What later loads need to know of all lines delivered so far: per product and price the number of lines, the
# first line and the earliest date; and per delivery, in a row of its own, the observed values of its checks.
LINE_HISTORY = (
    "stock_code string, price decimal(18,4), copies bigint, "
    "first struct<invoice_date: timestamp_ntz, invoice_no: string, description: string>, seen timestamp_ntz, "
    "delivery string, measures map<string, bigint>"
)

CORE_TABLES = {
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "fact_sales": FACT_SALES,
    "etl_control": ETL_CONTROL,
    "etl_run_log": ETL_RUN_LOG,
    "etl_quality_check": ETL_QUALITY_CHECK,
    "alert_log": ALERT_LOG,
}
FORECAST_TABLES = {
    "forecast_run": FORECAST_RUN,
    "forecast_sales": FORECAST_SALES,
}
# Created by the jobs that keep them.
HISTORY_TABLES = {
    "line_history": LINE_HISTORY,
}
ALL_TABLES = {**CORE_TABLES, **FORECAST_TABLES, **HISTORY_TABLES}

# Columns that only the files of a table have. A fact's row key is derived from its line on reading.
STORED_COLUMNS = {
    "fact_sales": "line struct<description: string, invoice_date: timestamp_ntz, price: decimal(18,4), "
                  "country: string, ordinal: bigint>",
}

# Tables written with a partition column.
PARTITIONS = {"fact_sales": ["year"]}
