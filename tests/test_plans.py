"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shoplens import entrypoints
from shoplens.operators import cleaning, merge, quality, reconcile
from shoplens.plans import load
from shoplens.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "kpi_snapshot", "daily_revenue", "top_products", "customer_segments", "demand_forecast",
    "margin_drops", "forecast_top_risks", "approx_kpi_distincts",
])
def test_no_python_in_core_plans(spark, small_dir, name):
    plan = _plan(getattr(entrypoints, name)(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_year_filter_prunes_partitions(spark, small_dir):
    plan = _plan(entrypoints.kpi_snapshot(spark, small_dir, 2023))
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2023)" in plan
    assert "GreaterThanOrEqual(date_id,2023-01-01)" in plan


def test_year_comparison_reads_two_years(spark, small_dir):
    plan = _plan(entrypoints.year_comparison(spark, small_dir, 2023))
    assert "PartitionFilters: [" in plan and "year#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(entrypoints.daily_revenue(spark, small_dir, 2022))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<is_return:boolean,revenue:decimal(12,2),date_id:date>" in scan


def test_top_k_is_a_bounded_sort(spark, small_dir):
    plan = _plan(entrypoints.top_customers(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_margin_windows_read_two_weeks(spark, small_dir):
    plan = _plan(entrypoints.margin_windows(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "GreaterThanOrEqual(date_id," in scan and "PartitionFilters: [isnotnull(year" in scan


def test_lines_are_shuffled_once_to_be_counted_and_dated(spark, small_dir):
    kept = cleaning.kept_lines(entrypoints.raw_sources(spark, small_dir))
    plan = _plan(cleaning.dated_lines(kept))
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(invoice_date" in plan


def test_unit_cost_shuffles_prices_only(spark, small_dir):
    exchanges = [line for line in _plan(entrypoints.unit_cost(spark, small_dir)).split("\n") if "Exchange" in line]
    assert exchanges and not any("invoice_no" in line for line in exchanges)


def test_stored_lines_derive_their_keys(spark, small_dir):
    clean = entrypoints.clean(spark, small_dir)
    stored = spark.read.parquet(*clean.inputFiles())
    assert "source_row_key" in clean.columns and "source_row_key" not in stored.columns
    assert clean.count() == clean.select("source_row_key").distinct().count()


def test_lines_repeated_over_a_block_keep_all_copies(spark):
    # Made-up lines: one sold 40 times in the same way, one sold once.
    raw = spark.createDataFrame([("1", "A", "MUG", "1", "2023-01-02 10:00:00", "2.00", "7", "Spain")] * 40 +
                                [("2", "B", "CUP", "1", "2023-01-03 10:00:00", "3.00", None, "Spain")],
                                "Invoice string, StockCode string, Description string, Quantity string, "
                                "InvoiceDate string, UnitPrice string, CustomerID string, Country string")
    ordinals = [int(r.source_row_key.split("-")[1]) for r in cleaning.clean_lines([raw]).where("invoice_no = '1'").collect()]
    assert sorted(ordinals) == list(range(40))


def test_facts_find_their_location_without_a_shuffle_of_lines(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        plan = _plan(entrypoints.fact_sales(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_first_load_compares_with_no_stored_facts(spark, small_dir, tmp_path):
    clean = entrypoints.clean(spark, small_dir)
    chunk = load.Chunk(*load.source_dates(clean))
    facts = load.chunk_facts(Warehouse(spark, str(tmp_path / "wh")).init(), clean, chunk)
    assert "LeftAnti" not in _plan(facts) and "loaded_at" in facts.columns


def test_quality_checks_shuffle_no_row_keys(spark, small_dir):
    plan = _plan(quality.check_measures(entrypoints.clean(spark, small_dir), 0))
    assert "hashpartitioning(" in plan and "hashpartitioning(source_row_key" not in plan


def test_facts_are_compared_by_packed_keys(spark):
    keys = ["0a" * 32 + "-0", "0a" * 32 + "-12", "0A" * 32 + "-0", "another", "", None]
    facts = spark.createDataFrame([(k,) for k in keys], "source_row_key string")
    stored = facts.where(F.col("source_row_key").isin(keys[1], keys[3]) | F.col("source_row_key").isNull())
    new = merge.fact_append(stored, facts)
    assert {r.source_row_key for r in new.collect()} == {keys[0], keys[2], "", None}
    packed = facts.select(F.length(merge.packed_key(F.col("source_row_key"))).alias("n")).first().n
    assert packed == 35


def test_stored_digests_are_binary(spark):
    facts = spark.createDataFrame([("0a" * 32 + "-0",), ("0a" * 32 + "-1",)], "source_row_key string")
    assert [tuple(r) for r in reconcile.stored_lines(facts).collect()] == [(bytearray(b"\n" * 32), 2, 2)]


def test_a_large_table_is_cleaned_in_more_tasks_than_the_session_sets(spark, small_dir):
    """So that each task holds its lines in memory, however many lines there are."""
    kept = cleaning.kept_lines(entrypoints.raw_sources(spark, small_dir))
    assert cleaning.dated_lines(kept, 300 * cleaning.TASK_LINES).rdd.getNumPartitions() > 250
    assert cleaning.task_count(spark, 0) == 1


def test_backtest_deals_daily_sums_not_their_copies(spark, small_dir):
    plan = _plan(entrypoints.alert_backtest(spark, small_dir))
    assert not re.search(r"hashpartitioning\(stock_code#\d+, period_end#", plan)


def test_reconciled_sources_are_not_dealt_by_whole_lines(spark, small_dir):
    assert "hashpartitioning(invoice_no" not in _plan(entrypoints.source_reconciliation(spark, small_dir))


def test_returns_are_traced_after_one_shuffle_of_lines(spark, small_dir):
    exchanges = re.findall(r"Exchange hashpartitioning.*", _plan(entrypoints.return_tracing(spark, small_dir)))
    assert len(exchanges) == 1 and "stock_code" in exchanges[0] and "invoice_date" not in exchanges[0]


def test_pairs_of_products_are_dealt_as_one_number(spark, small_dir):
    plan = _plan(entrypoints.bought_together(spark, small_dir))
    assert not re.search(r"hashpartitioning\(product_a#\d+, product_b#", plan)
