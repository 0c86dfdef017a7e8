"""Deliveries of raw lines: growing sources, late lines and sources that overlap, on small made-up exports."""

import collections
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, reconcile, star
from shoplens.plans import recovery
from shoplens.plans.warehouse import Warehouse
from tests.helpers import SHEET_SCHEMA, d, export_lines, rows_of


def _line(invoice, code, day, price, text="MUG", country="Spain", customer="7"):
    return (invoice, code, text, "2", f"2023-01-{day:02d} 10:00:00", price, customer, country)


DELIVERIES = [
    [_line("1", "A", 2, "2.00"), _line("1", "A", 2, "2.00"), _line("2", "B", 3, "5.00", "LAMP")],
    # A late line for 1 January with another description, and an equal copy of one delivered before.
    [_line("3", "A", 5, "9.00"), _line("0", "A", 1, "8.00", "OLD MUG", "Austria"), _line("1", "A", 2, "2.00"),
     _line("4", "A", 5, "0")],
    [],
    [_line("C5", "A", 6, "2.00"), _line("6", "C", 6, "1.00", None, None, None), _line("7", "A", 5, "2.00")],
]


def _state(wh):
    facts = rows_of(wh.read("fact_sales").withColumn("digest", F.substring_index("source_row_key", "-", 1)),
                    "invoice_no", "stock_code", "date_id", "location_id", "unit_cost", "profit", "digest")
    dims = [rows_of(wh.read(t), *wh.read(t).columns) for t in ("dim_product", "dim_customer", "dim_date", "dim_location")]
    checks = rows_of(wh.read("etl_quality_check"), "run_id", "check_name", "status", "observed_value")
    return facts, dims, checks, wh.watermark()


def test_late_lines_are_recovered_by_number(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    every = export_lines(spark, [x for part in DELIVERIES for x in part] + [
        ("8", "A", "MUG", "1", "no date", "2.00", "7", "Spain")])
    stored = cleaning.clean_lines([export_lines(spark, DELIVERIES[0])])
    wh.replace("dim_location", star.dim_location(stored))
    wh.replace("fact_sales", star.fact_sales(stored).withColumn("loaded_at", F.localtimestamp()))
    wh.set_watermark(d("2023-01-03"))
    appended = recovery.recover_late_lines(wh, [every], [every])
    # Of three equal lines two were stored.
    assert sorted(r.invoice_no for r in appended.collect()) == ["0", "1", "3", "6", "7", "C5"]
    facts = wh.read("fact_sales")
    assert facts.count() == 9 == facts.select("source_row_key").distinct().count()
    assert facts.where("location_id is null").count() == 0
    assert wh.watermark() == d("2023-01-03")
    assert recovery.recover_late_lines(wh, [every], [every]).count() == 0
    assert wh.read("fact_sales").count() == 9


def test_overlap_matches_each_line_once(spark):
    rnd = random.Random(3)
    pool = [(str(i), "A", "MUG", q, f"2023-01-0{day} 10:00:00", "2.50", "7", "Spain")
            for i, q in ((1, "2"), (2, "-1"), (3, "4")) for day in (1, 2)]
    exports, sheet = rnd.choices(pool, k=20), rnd.choices(pool, k=15)
    only = [("9", "A", "MUG", "1", "2023-01-09 10:00:00", "2.50", "7", "Spain"), ("9", "A", "MUG", "1", "soon", "2.50", "7", "Spain")]
    # The workbook writes quantities, dates and customers as numbers.
    typed = spark.createDataFrame(sheet, "Invoice string, StockCode string, Description string, q string, t string, p string, c string, "
                                         "Country string").selectExpr(
        "Invoice", "StockCode", "Description", "bigint(q) as Quantity", "cast(t as timestamp_ntz) as InvoiceDate", "double(p) as Price",
        "double(c) as CustomerID", "Country")
    assert [f.simpleString() for f in typed.schema] == [
        f.simpleString() for f in spark.createDataFrame([], SHEET_SCHEMA).schema]
    a, b = collections.Counter(exports), collections.Counter(sheet)
    expected = []
    for day in ("2023-01-01", "2023-01-02"):
        x, y = ({k: n for k, n in c.items() if k[4].startswith(day)} for c in (a, b))
        both = {k: min(n, y.get(k, 0)) for k, n in x.items()}
        expected.append((d(day), sum(x.values()), sum(y.values()), sum(both.values()),
                         sum(Decimal("2.50") * int(k[3]) * n for k, n in both.items())))
    found = reconcile.source_overlap(export_lines(spark, exports + only), typed)
    assert rows_of(found, "date_id", "csv_lines", "workbook_lines", "matched_lines", "double_revenue") == expected
    assert reconcile.source_overlap(export_lines(spark, exports), typed.limit(0)).count() == 0
