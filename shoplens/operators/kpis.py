"""Dashboard KPIs over sales facts.

Every KPI is one aggregate over the (optionally year-filtered) facts. Sums use
conditional aggregation so one scan yields all measures; distinct counts run as
separate aggregates that Catalyst plans over the same scan. Top-k reports use
orderBy().limit(k), which plans as a per-partition top-k followed by a final
merge of k rows per partition, never a global sort or a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import GUEST
from shoplens.operators.star import period_filter
from shoplens.functions.rounding import safe_ratio

MONEY = "decimal(22,2)"

KPI_COLUMNS = [
    "gross_revenue", "net_revenue", "net_profit", "total_orders",
    "registered_customers", "net_units", "active_skus", "return_value",
]


def _is_sale():
    return ~F.col("is_return")


def _registered():
    return F.col("customer_id") != F.lit(GUEST)


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def kpi_snapshot(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Headline measures for one year or all history; one row, zeros when empty."""
    f = period_filter(facts, year)
    sale = _is_sale()
    return f.agg(
        _money_sum(F.when(sale, F.col("revenue"))).alias("gross_revenue"),
        _money_sum(F.col("revenue")).alias("net_revenue"),
        _money_sum(F.col("profit")).alias("net_profit"),
        F.count_distinct(F.when(sale, F.col("invoice_no"))).alias("total_orders"),
        F.count_distinct(F.when(_registered(), F.col("customer_id"))).alias("registered_customers"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).cast("long").alias("net_units"),
        F.count_distinct(F.when(sale, F.col("stock_code"))).alias("active_skus"),
        F.abs(_money_sum(F.when(F.col("is_return"), F.col("revenue")))).cast(MONEY).alias("return_value"),
    )


def kpi_ratios(snapshot: DataFrame) -> DataFrame:
    """Margin %, average order value and return rate %; 0 on a zero denominator."""
    return snapshot.select(
        (safe_ratio(F.col("net_profit"), F.col("net_revenue")) * 100).alias("margin_pct"),
        safe_ratio(F.col("net_revenue"), F.col("total_orders")).alias("avg_order_value"),
        (safe_ratio(F.col("return_value"), F.col("gross_revenue")) * 100).alias("return_rate_pct"),
    )


def _ratio_exprs():
    return [
        (safe_ratio(F.col("net_profit"), F.col("net_revenue")) * 100).alias("margin_pct"),
        safe_ratio(F.col("net_revenue"), F.col("total_orders")).alias("avg_order_value"),
        (safe_ratio(F.col("return_value"), F.col("gross_revenue")) * 100).alias("return_rate_pct"),
    ]


def kpi_with_ratios(facts: DataFrame, year: int | None = None) -> DataFrame:
    snap = kpi_snapshot(facts, year)
    return snap.select("*", *_ratio_exprs())


def available_years(facts: DataFrame) -> DataFrame:
    """Distinct fact years, ascending; no rows for an empty fact table."""
    return facts.select(F.year("date_id").cast("int").alias("year")).where(
        F.col("year").isNotNull()
    ).distinct().orderBy("year")


COMPARED = ["revenue", "profit", "orders", "units"]


def year_comparison(facts: DataFrame, year: int | None) -> DataFrame:
    """Gross revenue, profit, orders and units for a year and the one before.

    The facts are filtered to the two years first, so the distinct counts only
    expand the rows of those years. Sums over a year without facts are null.
    """
    if year is None:
        return facts.sparkSession.createDataFrame(
            [], "revenue decimal(22,2), profit decimal(22,2), orders bigint, units bigint, "
            "prior_revenue decimal(22,2), prior_profit decimal(22,2), prior_orders bigint, "
            "prior_units bigint",
        )
    y = int(year)
    start, end = f"{y - 1:04d}-01-01", f"{y:04d}-12-31"
    f = facts.where(
        (F.col("date_id") >= F.lit(start).cast("date")) & (F.col("date_id") <= F.lit(end).cast("date"))
    )
    if "year" in facts.columns:
        f = f.where(F.col("year").isin(y - 1, y))
    sale = _is_sale()
    yr = F.year("date_id")

    def measures(target: int, prefix: str) -> list:
        inyear = yr == F.lit(target)
        return [
            F.sum(F.when(inyear & sale, F.col("revenue"))).cast(MONEY).alias(prefix + "revenue"),
            F.sum(F.when(inyear, F.col("profit"))).cast(MONEY).alias(prefix + "profit"),
            F.count_distinct(F.when(inyear & sale, F.col("invoice_no"))).alias(prefix + "orders"),
            F.sum(F.when(inyear, F.col("quantity").cast("long"))).cast("long").alias(prefix + "units"),
        ]

    return f.agg(*measures(y, ""), *measures(y - 1, "prior_"))


def change_pct(cur, prev) -> F.Column:
    """(current - previous) / |previous| * 100; null when either is null or previous is 0."""
    return F.try_divide((cur - prev).cast("double"), F.abs(prev).cast("double")) * 100


def signed_label(c) -> F.Column:
    """Percent label with an explicit sign and one decimal, rounded half to even."""
    r = F.bround(c, 1)
    return F.when(
        c.isNotNull(),
        F.concat(F.when(r >= 0, F.lit("+")).otherwise(F.lit("")), F.format_string("%.1f", r), F.lit("%")),
    )


def year_change_pct(comparison: DataFrame) -> DataFrame:
    """One row per compared measure with its percent change and card label."""
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            change_pct(F.col(m), F.col("prior_" + m)).alias("change_pct"),
        )
        for m in COMPARED
    ]
    out = comparison.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("label", signed_label(F.col("change_pct")))


def customer_revenue(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Sales revenue per registered customer."""
    f = period_filter(facts, year).where(_registered() & _is_sale())
    return f.groupBy("customer_id").agg(F.sum("revenue").cast(MONEY).alias("revenue"))


def customer_concentration(facts: DataFrame, year: int | None = None, top: int = 10) -> DataFrame:
    """Share (%) of registered-customer sales revenue from the `top` largest customers.

    The top-k runs over the per-customer sums (one row per customer), and the
    total comes from the same aggregate; both are one-row results joined at the
    end, so no global ranking window is needed.
    """
    per_customer = customer_revenue(facts, year)
    top_sum = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id")).limit(top).agg(
        F.sum("revenue").alias("top_revenue")
    )
    total = per_customer.agg(F.sum("revenue").alias("total_revenue"))
    return top_sum.crossJoin(total).select(
        (safe_ratio(F.col("top_revenue"), F.col("total_revenue")) * 100).alias("top10_share_pct")
    )


def data_freshness(facts: DataFrame) -> DataFrame:
    """Latest fact date and latest load time (null load time when not stamped)."""
    loaded = F.max("loaded_at") if "loaded_at" in facts.columns else F.lit(None)
    return facts.agg(
        F.max("date_id").alias("latest_date"),
        loaded.cast("timestamp_ntz").alias("latest_loaded_at"),
    )


def daily_revenue(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Sales revenue per day with sales, in date order; missing days get no row."""
    f = period_filter(facts, year).where(_is_sale())
    return f.groupBy("date_id").agg(F.sum("revenue").cast(MONEY).alias("revenue")).orderBy("date_id")


def top_products(facts: DataFrame, products: DataFrame, year: int | None = None, top: int = 10) -> DataFrame:
    """Top descriptions by sales profit; codes sharing a description merge."""
    f = period_filter(facts, year).where(_is_sale())
    per_code = f.groupBy("stock_code").agg(F.sum("profit").alias("profit"))
    joined = per_code.join(products.select("stock_code", "description"), "stock_code")
    per_desc = joined.groupBy("description").agg(F.sum("profit").cast(MONEY).alias("profit"))
    return per_desc.orderBy(F.col("profit").desc(), F.col("description")).limit(top)


def top_customers(facts: DataFrame, year: int | None = None, top: int = 10) -> DataFrame:
    """Top registered customers by sales revenue, ties by customer id."""
    return customer_revenue(facts, year).orderBy(F.col("revenue").desc(), F.col("customer_id")).limit(top)


def customer_segments(facts: DataFrame) -> DataFrame:
    """Registered customers with a sale, split into one-time and repeat buyers.

    Orders per customer are counted as distinct (customer, invoice) pairs, an
    aggregate keyed by both columns, so the busiest customer does not gather
    its invoices into one task.
    """
    sales = facts.where(_registered() & _is_sale())
    pairs = sales.select("customer_id", "invoice_no").distinct()
    per_customer = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return per_customer.agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("orders") == 1).alias("one_time"),
        F.count_if(F.col("orders") > 1).alias("repeat"),
    )


def revenue_per_customer(snapshot: DataFrame) -> DataFrame:
    """All-history net revenue / registered customers (guests in the numerator)."""
    return snapshot.select(
        safe_ratio(F.col("net_revenue"), F.col("registered_customers")).alias("revenue_per_customer")
    )


def recent_alerts(alerts: DataFrame, year: int | None = None, top: int = 10) -> DataFrame:
    """Newest logged alerts, optionally only those fired in `year`."""
    a = alerts
    if year is not None:
        a = a.where(F.year("triggered_at") == F.lit(int(year)))
    return a.orderBy(F.col("triggered_at").desc(), F.col("alert_id").desc()).limit(top).select(
        "alert_id", F.col("triggered_at").cast("timestamp_ntz").alias("triggered_at"), "stock_code", "message"
    )


def approx_kpi_distincts(facts: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimates of orders, products and registered customers per year.

    Each estimate is a DataSketches HLL sketch of at most 2^lg_config_k
    registers, built per partition and merged, so its memory and shuffle cost do
    not grow with the number of distinct values; the relative standard error is
    about 1.04 / sqrt(2^lg_config_k) (0.4 % at the default) and small counts are
    exact.
    """
    sale = _is_sale()

    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("long")

    return facts.groupBy(F.year("date_id").cast("int").alias("year")).agg(
        est(F.when(sale, F.col("invoice_no"))).alias("approx_orders"),
        est(F.when(sale, F.col("stock_code"))).alias("approx_skus"),
        est(F.when(_registered(), F.col("customer_id"))).alias("approx_customers"),
    )


def customer_retention(facts: DataFrame) -> DataFrame:
    """Registered customers by the month of their first purchase: buyers and revenue in each month since.

    Sales are summed per customer and month first, so what is left to follow is one
    row for each month in which a customer bought. Months without buyers get a row
    too, up to that of the latest sale.
    """
    monthly = facts.where(_registered() & _is_sale() & F.col("date_id").isNotNull()).groupBy(
        "customer_id", F.trunc("date_id", "month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    number = F.months_between("month", "cohort_month").cast("int")
    bought = monthly.withColumn("cohort_month", first).groupBy("cohort_month", number.alias("month_number")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    latest = F.broadcast(monthly.agg(F.max("month").alias("latest")))
    cohorts = bought.where("month_number = 0").select("cohort_month", F.col("active_customers").alias("customers"))
    grid = cohorts.crossJoin(latest).select("cohort_month", "customers", F.explode(
        F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int"))).alias("month_number"))
    active = F.coalesce("active_customers", F.lit(0))
    return grid.join(bought, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "customers", active.alias("active_customers"),
        (active / F.col("customers") * 100).alias("retention_pct"), F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
