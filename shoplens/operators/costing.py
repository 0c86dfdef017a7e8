"""Simulated unit cost, revenue and profit.

The cost is a product-specific 40 to 70 percent of the product's exact median
selling price. The median is computed from a price histogram: lines are first
reduced to (stock_code, price, count) with map-side combine, so even a product
carrying a large share of all lines only contributes its distinct prices to the
final per-product aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_even

# Cost factor: 0.4 + h / 0xFFFFFFFF * 0.3, with h the first 8 hex digits of the
# SHA-256 digest of the stock code.
COST_FLOOR = 0.4
COST_SPAN = 0.3
HASH_MAX = 4294967295.0


def price_histogram(lines: DataFrame) -> DataFrame:
    """(stock_code, price, n) from distinct lines with copies, or raw lines."""
    weight = F.col("copies") if "copies" in lines.columns else F.lit(1)
    return lines.groupBy("stock_code", "price").agg(F.sum(weight).cast("long").alias("n"))


def cost_factor() -> float:
    h = F.conv(F.substring(F.sha2(F.col("stock_code"), 256), 1, 8), 16, 10).cast("double")
    return F.lit(COST_FLOOR) + h / F.lit(HASH_MAX) * F.lit(COST_SPAN)


def unit_cost_from_lines(lines: DataFrame) -> DataFrame:
    """(stock_code, median_price double, unit_cost decimal(10,2)) per product.

    The median is exact (mean of the two middle prices for an even count) and
    the cost is computed in double precision and rounded half to even.
    """
    hist = price_histogram(lines)
    med = hist.groupBy("stock_code").agg(
        F.percentile(F.col("price").cast("double"), F.lit(0.5), F.col("n")).alias("median_price")
    )
    raw_cost = F.col("median_price") * cost_factor()
    return med.select(
        "stock_code", "median_price",
        (F.rint(raw_cost * 100) / 100).cast("decimal(10,2)").alias("unit_cost"),
    )


def revenue_profit(clean: DataFrame) -> DataFrame:
    """Revenue and profit of clean lines that carry price, quantity and unit_cost."""
    revenue = half_even(F.col("price") * F.col("quantity"), 2, 12)
    return clean.withColumn("revenue", revenue).withColumn(
        "profit", half_even(F.col("revenue") - F.col("unit_cost") * F.col("quantity"), 2, 12)
    )


def approx_price_median(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per product in one pass (a price that occurs).

    percentile_approx keeps a bounded quantile summary per product and merges
    partial summaries, so its rank error is at most n / accuracy.
    """
    return clean.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", 0.5, accuracy).cast("decimal(18,4)").alias("approx_median"),
    )
