"""Multisets of sales lines compared by counts: between two sources, and between a source and stored facts.

Two lines match when all eight cleaned values are equal, and each line matches
at most one other. Equal lines are therefore collapsed into one row with a count
per side, with map-side combine; no line is ever paired with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_even
from shoplens.operators import cleaning, star
from shoplens.sources.headers import REQUIRED_COLUMNS

MONEY = "decimal(22,2)"


def source_overlap(exports: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per day that both raw sources cover: their clean lines, matches, and revenue that loading both counts twice.

    Returns are included, with negative revenue. Days on which one source has no
    clean line get no row, nor do lines without a usable date.
    """
    def counted(frame: DataFrame, side: str) -> DataFrame:
        return cleaning.kept_lines([frame]).withColumn("side", F.lit(side))

    lines = counted(exports, "exports").unionByName(counted(workbooks, "workbooks")).filter("invoice_date is not null")
    both = cleaning.in_date_ranges(lines, exports.count() + workbooks.count()).groupBy(*REQUIRED_COLUMNS).agg(
        F.count_if(F.col("side") == "exports").alias("a"), F.count_if(F.col("side") == "workbooks").alias("b"))
    matched = F.least("a", "b")
    revenue = half_even(F.col("price") * F.col("quantity"), 2, 12)
    return both.groupBy(F.to_date("invoice_date").alias("date_id")).agg(
        F.sum("a").alias("csv_lines"), F.sum("b").alias("workbook_lines"), F.sum(matched).alias("matched_lines"),
        F.sum(revenue * matched).cast(MONEY).alias("double_revenue")).filter("csv_lines > 0 and workbook_lines > 0")


def stored_lines(facts: DataFrame) -> DataFrame:
    """(digest, stored, next_ordinal) of the lines behind stored facts, read off their keys; the digest is binary."""
    ordinal = F.substring_index("source_row_key", "-", -1).cast("long")
    return facts.groupBy(F.unhex(F.substring_index("source_row_key", "-", 1)).alias("digest")).agg(
        F.count("*").alias("stored"), (F.max(ordinal) + 1).alias("next_ordinal"))


def missing_lines(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Dated distinct lines that the facts hold fewer times than their `copies`.

    `copies` becomes the number that is missing and `first_ordinal` the first free
    number among equal lines, so that keys made from them are new.
    """
    dated = lines.filter("invoice_date is not null").withColumn("digest", F.unhex(cleaning.line_digest()))
    stored = F.coalesce("stored", F.lit(0))
    return dated.join(stored_lines(facts), "digest", "left").withColumn("copies", F.col("copies") - stored).filter(
        "copies > 0").withColumn("first_ordinal", F.coalesce("next_ordinal", F.lit(0))).drop("digest", "stored", "next_ordinal")


def missing_facts(lines: DataFrame, facts: DataFrame, cost: DataFrame, locations: DataFrame) -> DataFrame:
    """Facts, with their `line`, for the lines that `facts` lacks, costed by `cost` (stock_code, unit_cost)."""
    return star.fact_sales(cleaning.costed_lines(missing_lines(lines, facts), cost), locations, with_line=True)
