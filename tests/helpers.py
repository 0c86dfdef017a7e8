"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_SCHEMA = (
    "Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, "
    "UnitPrice string, CustomerID string, Country string, export_file string"
)
SHEET_SCHEMA = (
    "Invoice string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
    "Price double, CustomerID double, Country string"
)
FACT_SCHEMA = (
    "invoice_no string, stock_code string, customer_id string, date_id date, quantity int, "
    "revenue decimal(12,2), profit decimal(12,2), is_return boolean"
)


def export_lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows as the CSV exports deliver them: text values plus an export file name."""
    return spark.createDataFrame([tuple(r) + ("sales_export_test.csv",) for r in rows], EXPORT_SCHEMA)


def empty_sheet(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SHEET_SCHEMA)


def facts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Facts from (invoice, stock_code, customer, date, quantity, revenue, profit, is_return)."""
    fixed = [(r[0], r[1], r[2], r[3], r[4], Decimal(str(r[5])), Decimal(str(r[6])), r[7]) for r in rows]
    return spark.createDataFrame(fixed, FACT_SCHEMA).withColumn("year", F.year("date_id"))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def rows_of(df: DataFrame, *cols) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
