"""Approximate queries stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from shoplens import entrypoints
from shoplens.operators import kpis


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_estimates_within_bound(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    facts = entrypoints.facts(spark, folder)
    approx = {r.year: r for r in entrypoints.approx_kpi_distincts(spark, folder).collect()}
    for year, est in approx.items():
        exact = kpis.kpi_snapshot(facts, year).first()
        for got, want in [(est.approx_orders, exact.total_orders), (est.approx_skus, exact.active_skus),
                          (est.approx_customers, exact.registered_customers)]:
            assert got >= 0
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want), (year, got, want)


def test_approximate_median_rank_bound(spark, small_dir):
    clean = entrypoints.clean(spark, small_dir)
    approx = entrypoints.approx_price_median(spark, small_dir)
    joined = clean.join(approx, "stock_code").groupBy("stock_code", "n", "approx_median").agg(
        F.count_if(F.col("price") < F.col("approx_median")).alias("below"),
        F.count_if(F.col("price") > F.col("approx_median")).alias("above"),
        F.count_if(F.col("price") == F.col("approx_median")).alias("equal"),
    )
    for r in joined.collect():
        assert r.equal > 0
        assert r.below <= r.n / 2 + 0.01 * r.n and r.above <= r.n / 2 + 0.01 * r.n


def test_overview_for_a_year_has_changes(spark, small_dir):
    row = entrypoints.dashboard_overview(spark, small_dir, 2023).first()
    assert row.gross_revenue > 0 and row.gross_revenue_change_pct is not None
    comp = entrypoints.year_comparison(spark, small_dir, 2023).first()
    expected = float((comp.revenue - comp.prior_revenue) / abs(comp.prior_revenue) * 100)
    assert row.gross_revenue_change_pct == pytest.approx(expected)
    empty = entrypoints.dashboard_overview(spark, small_dir, 1990).first()
    assert empty.total_orders == 0 and empty.margin_pct == 0.0
