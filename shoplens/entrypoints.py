"""Named jobs over a source folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the raw feeds (`invoice_lines`, `sheet_lines`) and the state
tables (`load_control`, `alert_history`, `forecast_runs`, `forecast_rows`).
Keyword parameters default to the values the dashboard and jobs use; a year of
None means all history. Jobs that write (loads, publishing, alert logging) use
a fresh warehouse folder under the shared checkpoint root unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import scratch_folder
from shoplens.operators import (
    alerts, audit, cleaning, costing, demand_model, forecast, forecast_views, kpis, purchases, quality, reconcile, star,
)
from shoplens.plans import alert_job, dashboard, forecast_job, load, snapshot
from shoplens.plans.warehouse import Warehouse
from shoplens.sources import headers, tables


# ---------------------------------------------------------------- shared inputs

def raw_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return tables.read_raw_sources(spark, folder)


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of the folder's raw feeds, materialized once per input version."""
    return snapshot.clean_table(spark, folder)


def facts(spark: SparkSession, folder: str, with_location: bool = False) -> DataFrame:
    """Sales facts of a full load of all clean lines (location only on request)."""
    c = clean(spark, folder)
    if with_location:
        return star.fact_sales(c)
    return star.sales_facts(c)


def facts_and_products(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return star.sales_facts(clean(spark, folder)), snapshot.product_table(spark, folder)


# ---------------------------------------------------------------- cleaning

def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw feeds under canonical column names, stacked, values as text."""
    frames = [headers.normalize_columns(f, n) for f, n in
              zip(raw_sources(spark, folder), [tables.INVOICE_LINES, tables.SHEET_LINES])]
    return headers.stack_text_sources(frames, ["export_file"])


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.typed_lines(raw_sources(spark, folder)).select(
        "invoice_no", "stock_code", "quantity", "price", "invoice_date"
    )


def filter_valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_valid_lines(cleaning.typed_lines(raw_sources(spark, folder))).select(
        *cleaning.REQUIRED_COLUMNS
    )


def normalize_customer(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.kept_lines(raw_sources(spark, folder)).select("invoice_no", "stock_code", "customer_id")


def flag_returns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.kept_lines(raw_sources(spark, folder)).select(
        "invoice_no", "stock_code", "quantity", cleaning.flag_returns().alias("is_return")
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.kept_lines(raw_sources(spark, folder)).select(
        "invoice_no", "stock_code", "description", "country"
    )


def source_row_key(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.keyed_lines(raw_sources(spark, folder))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder).select(*cleaning.CLEAN_COLUMNS)


def unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    return costing.unit_cost_from_lines(cleaning.kept_lines(raw_sources(spark, folder)))


def revenue_profit(spark: SparkSession, folder: str) -> DataFrame:
    return clean(spark, folder).select(
        "invoice_no", "stock_code", "quantity", "price", "unit_cost", "revenue", "profit"
    )


def approx_price_median(spark: SparkSession, folder: str) -> DataFrame:
    return costing.approx_price_median(clean(spark, folder))


def period_filter(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return star.period_filter(facts(spark, folder), year).select(
        "invoice_no", "stock_code", "date_id", "revenue", "is_return", "year"
    )


# ---------------------------------------------------------------- star schema

def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.product_table(spark, folder)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(clean(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(clean(spark, folder))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_location(clean(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return facts(spark, folder, with_location=True)


# ---------------------------------------------------------------- KPIs

def kpi_snapshot(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpis.kpi_snapshot(facts(spark, folder), year)


def kpi_ratios(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpis.kpi_ratios(kpis.kpi_snapshot(facts(spark, folder), year))


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.available_years(facts(spark, folder))


def year_comparison(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpis.year_comparison(facts(spark, folder), year)


def year_change_pct(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpis.year_change_pct(kpis.year_comparison(facts(spark, folder), year))


def customer_concentration(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpis.customer_concentration(facts(spark, folder), year)


def daily_revenue(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpis.daily_revenue(facts(spark, folder), year)


def top_products(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    f, p = facts_and_products(spark, folder)
    return kpis.top_products(f, p, year)


def top_customers(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpis.top_customers(facts(spark, folder), year)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.customer_segments(facts(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.customer_retention(facts(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    items = snapshot.checkpointed(purchases.order_items(clean(spark, folder)), "order-items")
    return purchases.bought_together(items)


def return_tracing(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.return_tracing(clean(spark, folder))


def revenue_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_per_customer(kpis.kpi_snapshot(facts(spark, folder)))


def approx_kpi_distincts(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.approx_kpi_distincts(facts(spark, folder))


# ---------------------------------------------------------------- forecast

def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue per product, written once to the checkpoint folder: the
    forecast reads it several times (calendar, eligibility, dense grid), and it
    is small next to the facts."""
    f, p = facts_and_products(spark, folder)
    return snapshot.checkpointed(forecast.weekly_revenue(f, p), "weekly-revenue")


def forecast_stats(spark: SparkSession, folder: str, min_weeks: int = forecast.MIN_HISTORY_WEEKS) -> DataFrame:
    return forecast.forecast_stats(_weekly(spark, folder), min_weeks)


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.weekly_revenue(*facts_and_products(spark, folder))


def weekly_dense_series(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.weekly_dense_series(_weekly(spark, folder)).drop("n_weeks")


def forecast_eligible(spark: SparkSession, folder: str, min_weeks: int = forecast.MIN_HISTORY_WEEKS) -> DataFrame:
    return forecast.forecast_eligible(_weekly(spark, folder), min_weeks)


def weighted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.weighted_forecast(forecast_stats(spark, folder))


def backtest_wape(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.backtest_wape(forecast_stats(spark, folder))


def expected_change(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.expected_change(forecast_stats(spark, folder))


def residual_std(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.residual_std(forecast_stats(spark, folder))


def forecast_interval(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_interval(forecast_stats(spark, folder))


def forecast_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_confidence(forecast_stats(spark, folder))


def forecast_risk_level(spark: SparkSession, folder: str, decline_pct=forecast.RISK_DECLINE_PCT,
                        min_confidence: float = forecast.HIGH_CONFIDENCE) -> DataFrame:
    return forecast.forecast_risk_level(forecast_stats(spark, folder), decline_pct, min_confidence)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_forecast(forecast_stats(spark, folder))


def demand_examples(spark: SparkSession, folder: str, test_weeks: int = demand_model.TEST_WEEKS) -> DataFrame:
    """Weeks with their history, stored because training reads them once a round."""
    dense = forecast.weekly_dense_series(_weekly(spark, folder))
    return snapshot.checkpointed(demand_model.demand_examples(dense, test_weeks), "demand-examples")


def trained_demand_model(spark: SparkSession, folder: str, test_weeks: int = demand_model.TEST_WEEKS) -> DataFrame:
    """Train a demand model on all but the last weeks and forecast those, beside the current baseline."""
    examples = demand_examples(spark, folder, test_weeks)
    return demand_model.tested_forecasts(examples, demand_model.train_demand_model(examples))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return demand_model.model_comparison(forecast.weekly_dense_series(_weekly(spark, folder)))


# ---------------------------------------------------------------- state tables and warehouse

def _state(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


def seeded_warehouse(spark: SparkSession, folder: str, purpose: str, root: str | None = None,
                     facts: bool = False) -> Warehouse:
    """A fresh warehouse whose state tables start from the folder's stored state.

    load_control seeds the watermark, alert_history the alert log and
    forecast_runs / forecast_rows the forecast tables. With `facts`, the fact
    table and dimensions hold a full load of all clean lines.
    """
    wh = Warehouse(spark, root or scratch_folder(spark, purpose)).init()
    wh.replace("etl_control", _state(spark, folder, tables.LOAD_CONTROL))
    wh.replace("alert_log", _state(spark, folder, tables.ALERT_HISTORY))
    wh.replace("forecast_run", _state(spark, folder, tables.FORECAST_RUNS))
    wh.replace("forecast_sales", _state(spark, folder, tables.FORECAST_ROWS))
    if facts:
        c = clean(spark, folder)
        locations = star.dim_location(c)
        wh.replace("dim_product", star.dim_product(c))
        wh.replace("dim_customer", star.dim_customer(c))
        wh.replace("dim_date", star.dim_date(c))
        wh.replace("dim_location", locations)
        wh.replace("fact_sales", star.fact_sales(c, locations, with_line=True).withColumn("loaded_at", F.localtimestamp()))
    return wh


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Create a warehouse whose watermark is the stored one; list its tables with columns and rows."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse-init")).init(forecast_tables=False)
    wh.replace("etl_control", _state(spark, folder, tables.LOAD_CONTROL))
    wh.ensure_forecast_tables()
    rows = [(t, len(wh.schema(t).fields), wh.read(t).count()) for t in wh.tables()]
    return spark.createDataFrame(rows, "table_name string, columns int, rows bigint")


def warehouse_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored state tables read with their declared schemas: row counts per table."""
    wh = seeded_warehouse(spark, folder, "warehouse-scan")
    parts = [wh.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t in ["etl_control", "alert_log", "forecast_run", "forecast_sales"]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- stored forecasts

def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, tables.FORECAST_RUNS)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return _state(spark, folder, tables.FORECAST_ROWS)


def latest_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_views.latest_forecast_run(_runs(spark, folder))


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_views.forecast_summary(_runs(spark, folder), _rows(spark, folder))


def forecast_top_risks(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_views.forecast_top_risks(_runs(spark, folder), _rows(spark, folder), dim_product(spark, folder))


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_views.forecast_vs_actual(_runs(spark, folder), _rows(spark, folder), facts(spark, folder))


def forecast_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_views.forecast_scorecard(_runs(spark, folder), _rows(spark, folder), facts(spark, folder))


def forecast_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_views.forecast_risk_alerts(_runs(spark, folder), _rows(spark, folder), dim_product(spark, folder))


def forecast_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a new forecast run into a warehouse seeded with the stored runs."""
    wh = seeded_warehouse(spark, folder, "forecast-publish")
    f, p = facts_and_products(spark, folder)
    return forecast_job.publish_forecast(wh, f, p)


# ---------------------------------------------------------------- alerts

def margin_windows(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.margin_windows(facts(spark, folder))


def margin_drops(spark: SparkSession, folder: str) -> DataFrame:
    f, p = facts_and_products(spark, folder)
    return alerts.margin_drops(alerts.margin_windows(f), p)


def alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_backtest(facts(spark, folder))


def margin_alert_message(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.margin_alert_message(margin_drops(spark, folder))


def forecast_alert_message(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.forecast_alert_message(forecast_risk_alerts(spark, folder))


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_candidates(margin_drops(spark, folder), forecast_risk_alerts(spark, folder))


def new_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.new_alerts(_candidates(spark, folder), _state(spark, folder, tables.ALERT_HISTORY)).select(
        *alerts.ALERT_KEY
    )


def alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.alert_outbox(_candidates(spark, folder), _state(spark, folder, tables.ALERT_HISTORY))


def alert_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Log every pending alert into a warehouse seeded with the alert history; return the appended rows."""
    wh = seeded_warehouse(spark, folder, "alert-log")
    f, p = facts_and_products(spark, folder)
    before = wh.read("alert_log").agg(F.max("alert_id")).first()[0] or 0
    alert_job.run_alerts(wh, f, p)
    return wh.read("alert_log").where(F.col("alert_id") > F.lit(before))


def alert_run(spark: SparkSession, folder: str) -> DataFrame:
    """The alert job over a warehouse seeded with the stored forecasts and alert history."""
    wh = seeded_warehouse(spark, folder, "alert-run")
    f, p = facts_and_products(spark, folder)
    return alert_job.run_alerts(wh, f, p)


def recent_alerts(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpis.recent_alerts(_state(spark, folder, tables.ALERT_HISTORY), year)


# ---------------------------------------------------------------- dashboards

def dashboard_overview(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return dashboard.overview(facts(spark, folder), year)


def dashboard_customers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.customers(facts(spark, folder))


def dashboard_forecast(spark: SparkSession, folder: str) -> DataFrame:
    f, p = facts_and_products(spark, folder)
    return dashboard.forecast_page(_runs(spark, folder), _rows(spark, folder), p, f)


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest fact date and the time the clean lines were loaded."""
    return kpis.data_freshness(facts(spark, folder))


# ---------------------------------------------------------------- quality and audit

def _raw_rows(spark: SparkSession, folder: str) -> int:
    return load.raw_row_count(raw_sources(spark, folder))


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_checks(clean(spark, folder), _raw_rows(spark, folder))


def clean_rows_available(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(clean(spark, folder), _raw_rows(spark, folder), "clean_rows_available")


def unique_source_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(clean(spark, folder), _raw_rows(spark, folder), "unique_source_row_keys")


def required_fact_values_present(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(clean(spark, folder), _raw_rows(spark, folder), "required_fact_values_present")


def rejected_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(clean(spark, folder), _raw_rows(spark, folder), "rejected_source_rows")


def negative_quantities_marked_as_returns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.single_check(clean(spark, folder), _raw_rows(spark, folder),
                                "negative_quantities_marked_as_returns")


def quality_report(spark: SparkSession, folder: str, run_id: int = 1) -> DataFrame:
    """Store the five checks against `run_id` in a fresh warehouse and return the stored rows."""
    wh = Warehouse(spark, scratch_folder(spark, "quality-report")).init()
    load.store_checks(wh, clean(spark, folder), _raw_rows(spark, folder), run_id)
    return wh.read("etl_quality_check").select(
        "run_id", "check_name", "status", "observed_value", "details", "checked_at"
    )


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint checks over a full load of all clean lines and the stored state tables.

    The facts and dimensions are derived from the materialized clean lines as a
    load would write them, without writing them again.
    """
    c = clean(spark, folder)
    locations = star.dim_location(c)
    dims = {"dim_product": star.dim_product(c), "dim_customer": star.dim_customer(c),
            "dim_date": star.dim_date(c), "dim_location": locations}
    return audit.integrity_audit(star.fact_sales(c, locations), dims, _runs(spark, folder),
                                 _rows(spark, folder), _state(spark, folder, tables.ALERT_HISTORY))


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.source_profile({
        tables.INVOICE_LINES: tables.read_invoice_lines(spark, folder),
        tables.SHEET_LINES: tables.read_sheet_lines(spark, folder),
    })


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that both raw feeds deliver, per day, and the revenue that loading both counts twice."""
    return reconcile.source_overlap(tables.read_invoice_lines(spark, folder), tables.read_sheet_lines(spark, folder))


def warehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.warehouse_profile(facts(spark, folder))


# ---------------------------------------------------------------- loads

def _load_warehouse(spark: SparkSession, folder: str, purpose: str, watermark_from_folder: bool = True) -> Warehouse:
    wh = Warehouse(spark, scratch_folder(spark, purpose)).init()
    if watermark_from_folder:
        wh.replace("etl_control", _state(spark, folder, tables.LOAD_CONTROL))
    return wh


def next_chunk(spark: SparkSession, folder: str, chunk_days: int = 0) -> DataFrame:
    c = clean(spark, folder)
    w = _state(spark, folder, tables.LOAD_CONTROL).where(F.col("id") == 1).select("last_loaded_date").first()
    return load.chunk_frame(spark, load.next_chunk(c, None if w is None else w[0], chunk_days))


def incremental_load(spark: SparkSession, folder: str, chunk_days: int = 0) -> DataFrame:
    """Load from an empty warehouse with the folder's watermark; return the fact table."""
    wh = _load_warehouse(spark, folder, "incremental-load")
    load.incremental_load(spark, raw_sources(spark, folder), wh, chunk_days, source_path=folder,
                          clean=clean(spark, folder))
    return wh.read("fact_sales").select(*star.FACT_COLUMNS)


def advance_watermark(spark: SparkSession, folder: str, chunk_days: int = 0) -> DataFrame:
    wh = _load_warehouse(spark, folder, "advance-watermark")
    load.incremental_load(spark, raw_sources(spark, folder), wh, chunk_days, source_path=folder,
                          clean=clean(spark, folder))
    return wh.read("etl_control")


def run_log(spark: SparkSession, folder: str, run_id: int | None = None, source_path: str | None = None) -> DataFrame:
    wh = _load_warehouse(spark, folder, "run-log")
    r = load.incremental_load(spark, raw_sources(spark, folder), wh, 0, source_path=source_path or folder,
                              clean=clean(spark, folder), run_id=run_id)
    view = load.run_log_view(wh).where(F.col("run_id") == F.lit(r.run_id))
    return view.select(
        "run_id", "started_at", "finished_at", "status", "source_path", "source_rows", "clean_rows",
        "candidate_fact_rows", "inserted_fact_rows", "rejected_rows", "last_source_date", "error_message",
    )


def staged_backfill(spark: SparkSession, folder: str, chunk_days: int = 30) -> DataFrame:
    """Backfill an empty warehouse (null watermark) in chunks; one row per run."""
    wh = _load_warehouse(spark, folder, "staged-backfill", watermark_from_folder=False)
    results = load.staged_backfill(spark, raw_sources(spark, folder), wh, chunk_days, source_path=folder)
    rows = [(i + 1, r.chunk.start, r.chunk.end, int(r.inserted_rows)) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "run_number int, chunk_start date, chunk_end date, inserted_rows bigint")
