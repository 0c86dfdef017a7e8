"""Dimension merges, dashboard pages and stored state, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens import entrypoints
from shoplens.operators import cleaning, kpis, star
from shoplens.plans import dashboard, load
from shoplens.plans.snapshot import checkpointed
from shoplens.plans.warehouse import Warehouse

from tests.helpers import d, export_lines, facts, rows_of


def test_second_merge_updates_products_and_keeps_the_rest(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    # Made-up lines: the second load has an earlier line of A with another text, and new countries.
    first = [("1", "A", "MUG", "1", "2023-01-05 10:00:00", "2.00", "7", "Spain")]
    second = first + [("2", "A", "BIG MUG", "1", "2023-01-02 10:00:00", "2.00", "7", "Austria"),
                      ("3", "B", "LAMP", "1", "2023-01-07 10:00:00", "4.00", "8", "Zambia")]
    for lines in (first, second, second):
        load.merge_dimensions(wh, cleaning.clean_lines([export_lines(spark, lines)]))
    assert rows_of(wh.read("dim_product"), "stock_code", "description", "first_seen_date") == [
        ("A", "BIG MUG", d("2023-01-05")), ("B", "LAMP", d("2023-01-07"))]
    assert rows_of(wh.read("dim_customer"), "customer_id", "country", "first_order_date") == [
        ("7", "Spain", d("2023-01-05")), ("8", "Zambia", d("2023-01-07"))]
    assert rows_of(wh.read("dim_location"), "location_id", "country") == [(1, "Spain"), (2, "Austria"), (3, "Zambia")]
    assert rows_of(wh.read("dim_date"), "date_id", "day_of_week", "is_weekend") == [
        (d("2023-01-02"), "Monday", False), (d("2023-01-05"), "Thursday", False), (d("2023-01-07"), "Saturday", True)]


def test_freshness_counts_returns_and_empty_tables(spark):
    sold = facts(spark, [("1", "A", "7", d("2023-01-05"), 1, 2, 1, False), ("C2", "A", "7", d("2023-01-09"), -1, -2, -1, True)])
    stamp = dt.datetime(2023, 2, 1, 8, 30)
    stamped = sold.withColumn("loaded_at", F.lit(stamp).cast("timestamp_ntz"))
    assert tuple(kpis.data_freshness(stamped).first()) == (d("2023-01-09"), stamp)
    assert tuple(kpis.data_freshness(stamped.limit(0)).first()) == (None, None)


def test_customer_page(spark):
    sold = facts(spark, [
        ("1", "A", "7", d("2023-01-05"), 1, 30, 1, False), ("2", "A", "7", d("2023-01-06"), 1, 30, 1, False),
        ("3", "A", "8", d("2023-01-06"), 1, 20, 1, False), ("4", "A", "GUEST", d("2023-01-06"), 1, 20, 1, False)])
    page = dashboard.customers(sold).first()
    assert (page.registered, page.one_time, page.repeat) == (2, 1, 1)
    assert float(page.revenue_per_customer) == 50


def test_forecast_page_agrees_with_its_parts(spark, small_dir):
    page = entrypoints.dashboard_forecast(spark, small_dir).first()
    risks = entrypoints.forecast_top_risks(spark, small_dir).collect()
    chart = entrypoints.forecast_vs_actual(spark, small_dir).collect()
    assert sorted(r.stock_code for r in page.top_risks) == sorted(r.stock_code for r in risks)
    assert [(r.week_start, r.actual_revenue) for r in page.chart] == [(r.week_start, r.actual_revenue) for r in chart]


def test_stored_state_is_read_whole(spark, small_dir):
    stored = {"etl_control": "load_control", "alert_log": "alert_history", "forecast_run": "forecast_runs",
              "forecast_sales": "forecast_rows"}
    scanned = {r.table_name: r.rows for r in entrypoints.warehouse_scan(spark, small_dir).collect()}
    assert scanned == {t: spark.read.parquet(f"{small_dir}/{f}.parquet").count() for t, f in stored.items()}
    created = {r.table_name: r.rows for r in entrypoints.warehouse_init(spark, small_dir).collect()}
    assert len(created) == 11 and created["etl_control"] == scanned["etl_control"] and created["fact_sales"] == 0


def test_files_cover_narrow_date_ranges(spark):
    # One line a day for two years, the first of them 5,000 times over.
    days = spark.range(730).select(
        F.col("id").cast("string").alias("invoice_no"), F.lit("A").alias("stock_code"), F.lit("MUG").alias("description"),
        F.lit(1).alias("quantity"), F.date_add(F.lit("2022-01-01").cast("date"), F.col("id").cast("int")).cast("timestamp_ntz")
        .alias("invoice_date"), F.lit(Decimal("2.00")).cast("decimal(18,4)").alias("price"), F.lit("7").alias("customer_id"),
        F.lit("Spain").alias("country"), F.when(F.col("id") == 0, 5000).otherwise(1).cast("long").alias("copies"))
    cost = spark.createDataFrame([("A", Decimal("1.00"))], "stock_code string, unit_cost decimal(10,2)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        lines = cleaning.costed_lines(days, cost, spread=cleaning.by_date)
        stored = checkpointed(star.in_date_order(star.with_dates(lines)), "dated-lines", ["year"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert stored.count() == stored.select("source_row_key").distinct().count() == 5729
    files = stored.groupBy(F.col("_metadata.file_path")).agg(
        F.min("date_id").alias("first"), F.max("date_id").alias("last"), F.count("*").alias("rows")).collect()
    assert all((f["last"] - f["first"]).days < 60 for f in files)
    assert max(f["rows"] for f in files) < 1000
    wanted = load.dated_between(stored, d("2023-03-01"), d("2023-03-14"))
    assert wanted.count() == 14
    assert wanted.select("_metadata.file_path").distinct().count() <= 2 < len(files)
