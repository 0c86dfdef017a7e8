"""Parquet tables in a source folder, one file or directory per table name.

A source folder holds the raw invoice lines of both feeds (`invoice_lines`, the
daily CSV exports already landed as text columns, and `sheet_lines`, the
workbook feed typed as a spreadsheet reader returns it) and the small state
tables kept by the load, forecast and alert jobs (`load_control`,
`alert_history`, `forecast_runs`, `forecast_rows`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
SHEET_LINES = "sheet_lines"
LOAD_CONTROL = "load_control"
ALERT_HISTORY = "alert_history"
FORECAST_RUNS = "forecast_runs"
FORECAST_ROWS = "forecast_rows"


def table_path(folder: str, name: str) -> str:
    """Path of a table in a folder: `<name>.parquet` if present, else `<name>`."""
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV export lines, every value text, with the export file name."""
    return read_table(spark, folder, INVOICE_LINES)


def read_sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw workbook lines with spreadsheet types (bigint, double, timestamp)."""
    return read_table(spark, folder, SHEET_LINES)


def read_raw_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Both raw feeds, in a fixed order: CSV exports, then workbook lines."""
    return [read_invoice_lines(spark, folder), read_sheet_lines(spark, folder)]
