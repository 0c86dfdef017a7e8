"""Audits, profiles and top lists over small made-up tables, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import  kpis
from tests.helpers import d, facts, rows_of


@pytest.fixture(scope="module")
def sold(spark):
    """Twelve customers; 10, 11 and 12 share the last place that counts."""
    rows = [(f"I{i}", f"P{i:02d}", str(i), d("2022-12-31" if i == 1 else "2023-01-01"), 1, 100 if i < 10 else 10, 130 - i // 10 * 10, False)
            for i in range(1, 13)]
    rows += [("C1", "P01", "1", d("2023-02-01"), -1, -500, -900, True), ("G", "P01", "GUEST", d("2023-02-01"), 1, 999, 0, False)]
    return facts(spark, rows)


def test_top_lists_cut_ties_by_name(spark, sold):
    products = spark.createDataFrame([(f"P{i:02d}", "MUG" if i < 3 else f"THING {i:02d}") for i in range(1, 13)],
                                     "stock_code string, description string")
    top = kpis.top_customers(sold).collect()
    assert [r.customer_id for r in top] == [*map(str, range(1, 10)), "10"]
    best = kpis.top_products(sold, products).collect()
    # Two codes share a description; the guest's sale of P01 earned nothing.
    assert [(r.description, r.profit) for r in best] == [
        ("MUG", Decimal("260.00")), *((f"THING {i:02d}", Decimal("130.00")) for i in range(3, 10)),
        ("THING 10", Decimal("120.00")), ("THING 11", Decimal("120.00"))]
    assert kpis.top_customers(sold, 2022).collect() == [("1", Decimal("100.00"))]
    assert kpis.top_customers(sold, 1999).count() == kpis.top_products(sold, products, 1999).count() == 0


def test_concentration(sold):
    assert kpis.customer_concentration(sold).first()[0] == pytest.approx(910 / 930 * 100)
    assert kpis.customer_concentration(sold, 2022).first()[0] == 100
    assert kpis.customer_concentration(sold, 1999).first()[0] == 0


def test_recent_alerts(spark):
    rows = [(i, dt.datetime(2023, 1, 1 + i // 2), "A", f"m{i}") for i in range(1, 14)] + [(20, dt.datetime(2022, 5, 1), "B", "old")]
    log = spark.createDataFrame(rows, "alert_id long, triggered_at timestamp_ntz, stock_code string, message string")
    assert [r.alert_id for r in kpis.recent_alerts(log).collect()] == [13, 12, 11, 10, 9, 8, 7, 6, 5, 4]
    assert [r.alert_id for r in kpis.recent_alerts(log, 2022).collect()] == [20]
    assert kpis.recent_alerts(log.limit(0)).count() == 0


RUNS = ("forecast_run_id long, created_at timestamp_ntz, model_name string, training_end_week date, forecast_week date, "
        "backtest_wape decimal(8,4), sku_count int, status string")
ROWS = ("forecast_run_id long, stock_code string, forecast_week date, forecast_revenue decimal(12,2), lower_revenue decimal(12,2), "
        "upper_revenue decimal(12,2), prior_four_week_avg decimal(12,2), expected_change_pct decimal(8,2), risk_level string, "
        "confidence_score decimal(5,4)")


@pytest.fixture(scope="module")
def forecasts(spark):
    """Two completed runs of one moment, a later failed one, and rows without a header."""
    def run(number, day, status="completed", week="2023-01-09"):
        return number, dt.datetime(2023, 1, day), "m", d("2022-12-26"), d(week), Decimal("12.5"), 3, status

    def row(number, code, forecast, change, risk="high", spread=10):
        values = (Decimal(x) for x in (forecast, forecast - spread, forecast + spread, 100))
        return number, code, d("2023-01-09"), *values, None if change is None else Decimal(change), risk, Decimal("0.7")

    runs = [run(1, 2, week="2023-01-04"), run(2, 2), run(3, 5, "failed")]
    rows = [row(1, "A", 50, -30), row(2, "A", 60, -25), row(2, "B", 40, -25), row(2, "C", 90, 5, "normal"), row(2, "D", 10, None),
            row(3, "A", 1, -99), row(9, "A", 1, -99)]
    return spark.createDataFrame(runs, RUNS), spark.createDataFrame(rows, ROWS)


def test_retention_has_a_row_for_every_month(spark):
    sales = facts(spark, [
        ("1", "A", "7", d("2022-11-30"), 1, 10, 0, False), ("2", "A", "7", d("2023-01-01"), 1, 5, 0, False),
        ("3", "A", "8", d("2022-11-01"), 1, 20, 0, False), ("4", "A", "9", d("2023-01-31"), 1, 7, 0, False),
        ("C5", "A", "8", d("2022-12-05"), -1, -20, 0, True), ("6", "A", "GUEST", d("2022-10-01"), 1, 9, 0, False)])
    november, january = d("2022-11-01"), d("2023-01-01")
    assert sorted(tuple(r) for r in kpis.customer_retention(sales).collect()) == [
        (november, 0, 2, 2, 100.0, Decimal("30.00")), (november, 1, 2, 0, 0.0, Decimal("0.00")),
        (november, 2, 2, 1, 50.0, Decimal("5.00")), (january, 0, 1, 1, 100.0, Decimal("7.00"))]
    assert kpis.customer_retention(sales.limit(0)).count() == 0
