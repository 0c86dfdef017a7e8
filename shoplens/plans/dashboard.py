"""Dashboard pages as one-row DataFrames combining several KPI queries.

Each part is a one-row aggregate, so the parts are combined with cross joins
of single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import forecast_views, kpis

CHANGE_COLUMNS = {
    "revenue": "gross_revenue_change_pct",
    "profit": "net_profit_change_pct",
    "orders": "orders_change_pct",
    "units": "net_units_change_pct",
}


def overview(facts: DataFrame, year: int | None = None) -> DataFrame:
    """KPIs, ratios, concentration and freshness for a year, with changes vs the year before."""
    snap = kpis.kpi_with_ratios(facts, year)
    conc = kpis.customer_concentration(facts, year)
    fresh = kpis.data_freshness(facts)
    if year is None:
        changes = facts.sparkSession.range(1).select(
            *[F.lit(None).cast("double").alias(c) for c in CHANGE_COLUMNS.values()]
        )
    else:
        comp = kpis.year_comparison(facts, year)
        changes = comp.select(
            *[kpis.change_pct(F.col(m), F.col("prior_" + m)).alias(c) for m, c in CHANGE_COLUMNS.items()]
        )
    return snap.crossJoin(conc).crossJoin(fresh).crossJoin(changes)


def customers(facts: DataFrame) -> DataFrame:
    """Registered customers by repeat behaviour, revenue per customer, top-ten share."""
    seg = kpis.customer_segments(facts)
    rpc = kpis.revenue_per_customer(kpis.kpi_snapshot(facts))
    conc = kpis.customer_concentration(facts)
    return seg.crossJoin(rpc).crossJoin(conc)


def forecast_page(runs: DataFrame, rows: DataFrame, products: DataFrame, facts: DataFrame) -> DataFrame:
    """Latest run summary with its ten top risks and the weekly chart as bounded arrays."""
    summary = forecast_views.forecast_summary(runs, rows)
    risks = forecast_views.forecast_top_risks(runs, rows, products).agg(
        F.sort_array(F.collect_list(F.struct("expected_change_pct", "stock_code", "description",
                                             "forecast_revenue", "lower_revenue", "upper_revenue",
                                             "confidence_pct"))).alias("top_risks")
    )
    chart = forecast_views.forecast_vs_actual(runs, rows, facts).agg(
        F.sort_array(F.collect_list(F.struct("week_start", "actual_revenue", "forecast_revenue",
                                             "lower_revenue", "upper_revenue"))).alias("chart")
    )
    return summary.crossJoin(risks).crossJoin(chart)
