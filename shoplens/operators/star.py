"""Star schema: product, customer, date and location dimensions and sales facts.

All four dimensions are aggregates with map-side combine, so hot keys (the
busiest product, the guest customer) collapse before the shuffle. "First"
values are taken with min_by over an explicit ordering, never file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_up
from shoplens.operators import cleaning

FACT_COLUMNS = [
    "invoice_no", "stock_code", "customer_id", "date_id", "location_id", "quantity",
    "unit_price", "unit_cost", "revenue", "profit", "is_return", "source_row_key", "year",
]

# What a fact's row key is derived from, besides the fact's own columns.
LINE_COLUMNS = ["description", "invoice_date", "price", "country", "ordinal"]


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per stock code: first description, unit cost, first sale date.

    The first line orders by invoice time, then invoice number, then
    description. Unit cost is constant per product, so its mean is that value.
    """
    first = F.struct("invoice_date", "invoice_no", "description")
    return clean.groupBy("stock_code").agg(
        F.min_by("description", first).alias("description"),
        F.round(F.avg("unit_cost"), 2).cast("decimal(10,2)").alias("unit_cost"),
        F.to_date(F.min("invoice_date")).alias("first_seen_date"),
    )


def dim_customer(clean: DataFrame) -> DataFrame:
    """One row per customer (GUEST included): first country, first order date."""
    first = F.struct("invoice_date", "invoice_no", "country")
    return clean.groupBy("customer_id").agg(
        F.min_by("country", first).alias("country"),
        F.to_date(F.min("invoice_date")).alias("first_order_date"),
    )


def date_attributes(date_col: str = "date_id") -> list:
    d = F.col(date_col)
    return [
        d.alias("date_id"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar date with lines: calendar parts, ISO week, day name."""
    dates = clean.select(F.to_date("invoice_date").alias("date_id")).where(
        F.col("date_id").isNotNull()
    ).distinct()
    return dates.select(*date_attributes())


def dim_location(clean: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Integer id per distinct country, in code-point order.

    With an existing dimension, stored countries keep their ids and new ones
    get the next ids after the largest, in sorted order. The ranking window
    sees only the distinct new countries, a short list.
    """
    countries = clean.select("country").distinct()
    if existing is None:
        offset = F.lit(0)
        new = countries
    else:
        new = countries.join(existing.select("country"), "country", "left_anti")
        top = existing.agg(F.coalesce(F.max("location_id"), F.lit(0)).alias("base"))
        new = new.crossJoin(F.broadcast(top))
        offset = F.col("base")
    ranked = new.withColumn(
        "location_id",
        (offset + F.row_number().over(Window.orderBy("country"))).cast("int"),
    ).select("location_id", "country")
    if existing is None:
        return ranked
    return existing.select("location_id", "country").unionByName(ranked)


def fact_sales(clean: DataFrame, locations: DataFrame | None = None, with_line: bool = False) -> DataFrame:
    """Invoice-line facts with dimension keys, money to cents and a year column.

    `locations` is dim_location; when omitted it is derived from `clean`. It has
    one row per country and is broadcast, so the lines are not shuffled to find it.
    `with_line` adds the rest of numbered lines as `line`, for facts that are to be stored.
    """
    if locations is None:
        locations = dim_location(clean)
    facts = clean.join(F.broadcast(locations.select("country", "location_id")), "country", "left")
    line = [F.struct(*LINE_COLUMNS).alias("line")] if with_line and "ordinal" in clean.columns else []
    return sales_facts(facts).select(*FACT_COLUMNS, *line)


def without_keys(facts: DataFrame) -> DataFrame:
    """Facts in the form to store: those that have their `line` need no source_row_key, most of a fact's size."""
    return facts.withColumn("source_row_key", F.when(F.col("line").isNull(), F.col("source_row_key")))


def with_keys(stored: DataFrame) -> DataFrame:
    """Stored facts with their source_row_key again, and without the `line`."""
    keyed = stored.select("*", "line.*").withColumn("source_row_key", F.coalesce("source_row_key", cleaning.row_key()))
    return keyed.drop("line", *LINE_COLUMNS)


def with_dates(clean: DataFrame) -> DataFrame:
    """Clean lines with date_id and year.

    A stored clean table already carries date_id and its year partition
    column; they are kept as stored so that date filters reach the scan.
    """
    out = clean
    if "date_id" not in out.columns:
        out = out.withColumn("date_id", F.to_date("invoice_date"))
    if "year" not in out.columns:
        out = out.withColumn("year", F.year("date_id"))
    return out


def sales_facts(clean: DataFrame) -> DataFrame:
    """Fact columns that do not need a dimension lookup."""
    return with_dates(clean).withColumn("unit_price", half_up(F.col("price"), 2, 10))


def in_date_order(df: DataFrame) -> DataFrame:
    """Sort each task's rows by year, date and invoice, so that a file written from them is small and can be read in part."""
    return df.sortWithinPartitions("year", "date_id", "invoice_no", "stock_code")


def period_filter(facts: DataFrame, year: int | None) -> DataFrame:
    """Facts dated in one calendar year, or all facts when `year` is None.

    The predicate compares date_id with literal bounds (and the year column
    when present), so a fact table partitioned by year is pruned at the scan.
    """
    if year is None:
        return facts
    start, end = f"{int(year):04d}-01-01", f"{int(year):04d}-12-31"
    cond = (F.col("date_id") >= F.lit(start).cast("date")) & (F.col("date_id") <= F.lit(end).cast("date"))
    if "year" in facts.columns:
        cond = cond & (F.col("year") == F.lit(int(year)))
    return facts.where(cond)
