"""Cleaning, costing, keys, checks, dimensions, KPIs and chunking on nine hand-made lines."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import cleaning, kpis, quality, star
from shoplens.plans import load
from tests.helpers import d, empty_sheet, export_lines

# Made-up invoice lines: a repeated line, missing description, customer and
# country, a return, a negative adjustment, and three lines that must be dropped.
LINES = [
    ("1001", "A1", "Mug", "10", "2010-12-01 08:26:00", "2.00", "17850.0", "UK"),
    ("1001", "A1", "Mug", "10", "2010-12-01 08:26:00", "2.00", "17850.0", "UK"),
    ("1002", "B2", None, "4", "12/4/2010 10:00", "5.00", None, None),
    ("1003", "A1", "Big mug", "5", "2011-01-02 09:00:00", "3.00", "17850.0", "France"),
    ("C1004", "A1", "Mug", "-2", "2011-01-03 11:00:00", "4.00", "12583.0", "France"),
    ("1005", "B2", "Lamp", "-1.0", "2011-01-03 12:00:00", "6.00", "13047", "UK"),
    ("1006", "B2", "Lamp", "3", "2011-01-04 09:00:00", "0.00", "13047.0", "UK"),
    ("1007", "A1", "Mug", None, "2011-01-04 10:00:00", "2.00", "13047.0", "UK"),
    ("1008", "B2", "Lamp", "1", "2011-01-04 11:00:00", None, "13047.0", "UK"),
]


@pytest.fixture(scope="module")
def frames(spark):
    return [export_lines(spark, LINES), empty_sheet(spark)]


@pytest.fixture(scope="module")
def clean(frames):
    return cleaning.clean_lines(frames).cache()


def test_cost_revenue_profit(clean):
    got = sorted((r.invoice_no, r.unit_cost, r.revenue, r.profit) for r in clean.collect())
    assert got == sorted([
        ("1001", Decimal("1.07"), Decimal("20.00"), Decimal("9.30")),
        ("1001", Decimal("1.07"), Decimal("20.00"), Decimal("9.30")),
        ("1002", Decimal("3.31"), Decimal("20.00"), Decimal("6.76")),
        ("1003", Decimal("1.07"), Decimal("15.00"), Decimal("9.65")),
        ("C1004", Decimal("1.07"), Decimal("-8.00"), Decimal("-5.86")),
        ("1005", Decimal("3.31"), Decimal("-6.00"), Decimal("-2.69")),
    ])


def test_defaults_and_customer_forms(clean):
    b2 = clean.where("invoice_no = '1002'").first()
    assert (b2.description, b2.customer_id, b2.country) == ("UNKNOWN", "GUEST", "Unspecified")
    assert {r.customer_id for r in clean.collect()} == {"17850", "GUEST", "12583", "13047"}


def test_identical_lines_get_ordinals(clean):
    keys = [r.source_row_key for r in clean.where("invoice_no = '1001'").collect()]
    digests = {k.rsplit("-", 1)[0] for k in keys}
    assert len(digests) == 1 and sorted(k.rsplit("-", 1)[1] for k in keys) == ["0", "1"]
    assert clean.select("source_row_key").distinct().count() == 6


def test_returns_flag_only_upper_case_c(clean):
    flags = {r.invoice_no: r.is_return for r in clean.collect()}
    assert flags["C1004"] is True and flags["1005"] is False


def test_quality_checks(clean):
    got = [(r.check_name, r.status, r.observed_value) for r in quality.quality_checks(clean, 9).collect()]
    assert got == [
        ("clean_rows_available", "passed", 6),
        ("unique_source_row_keys", "passed", 0),
        ("required_fact_values_present", "passed", 0),
        ("rejected_source_rows", "warning", 3),
        ("negative_quantities_marked_as_returns", "warning", 1),
    ]


def test_dimensions(clean):
    products = {r.stock_code: r.description for r in star.dim_product(clean).collect()}
    assert products == {"A1": "Mug", "B2": "UNKNOWN"}
    locations = sorted((r.location_id, r.country) for r in star.dim_location(clean).collect())
    assert locations == [(1, "France"), (2, "UK"), (3, "Unspecified")]
    day = star.dim_date(clean).where("date_id = date'2011-01-02'").first()
    assert (day.year, day.week, day.is_weekend, day.day_of_week, day.month_name) == (
        2011, 52, True, "Sunday", "January")


def test_customers_first_country(clean):
    customers = {r.customer_id: r.country for r in star.dim_customer(clean).collect()}
    assert customers["17850"] == "UK" and customers["GUEST"] == "Unspecified"


@pytest.mark.parametrize("year,expected", [
    (None, ("69.00", "61.00", "26.46", 4, 3, 26, 2, "8.00")),
    (2010, ("60.00", "60.00", "25.36", 2, 1, 24, 2, "0.00")),
    (2011, ("9.00", "1.00", "1.10", 2, 3, 2, 2, "8.00")),
])
def test_kpi_snapshot(clean, year, expected):
    r = kpis.kpi_snapshot(star.sales_facts(clean), year).first()
    got = (str(r.gross_revenue), str(r.net_revenue), str(r.net_profit), r.total_orders,
           r.registered_customers, r.net_units, r.active_skus, str(r.return_value))
    assert got == expected


def test_empty_year_gives_zeros(clean):
    r = kpis.kpi_snapshot(star.sales_facts(clean), 1999).first()
    assert r.total_orders == 0 and r.gross_revenue == Decimal("0.00")
    assert kpis.kpi_ratios(kpis.kpi_snapshot(star.sales_facts(clean), 1999)).first().margin_pct == 0.0


def test_segments_disagree_with_snapshot_by_design(clean):
    seg = kpis.customer_segments(star.sales_facts(clean)).first()
    assert (seg.registered, seg.one_time, seg.repeat) == (2, 1, 1)


def test_chunks_of_thirty_days(clean):
    first = load.next_chunk(clean, None, 30)
    assert (first.start, first.end, first.rows) == (d("2010-12-01"), d("2010-12-30"), 3)
    second = load.next_chunk(clean, first.end, 30)
    assert (second.start, second.end, second.rows) == (d("2010-12-31"), d("2011-01-03"), 3)
    assert load.next_chunk(clean, second.end, 30).empty


def test_chunk_without_lines_still_moves(clean):
    second = load.next_chunk(clean, d("2010-12-07"), 7)
    assert (second.start, second.end, second.rows) == (d("2010-12-08"), d("2010-12-14"), 0)


def test_year_change_labels(clean):
    comp = kpis.year_comparison(star.sales_facts(clean), 2011)
    got = {r.measure: (r.change_pct, r.label) for r in kpis.year_change_pct(comp).collect()}
    assert got["revenue"] == (pytest.approx(-85.0), "-85.0%")
    assert got["orders"] == (pytest.approx(0.0), "+0.0%")
    assert kpis.year_comparison(star.sales_facts(clean), None).count() == 0


def test_unparseable_dates_become_null(spark):
    # Made-up lines with impossible or malformed dates; both must parse to null.
    lines = export_lines(spark, [
        ("1", "X", "x", "1", "2/30/2023 10:00", "1.00", None, "UK"),
        ("2", "X", "x", "1", "2023-13-01 10:00:00", "1.00", None, "UK"),
        ("3", "X", "x", "1", "1/5/2023 7:05", "1.00", None, "UK"),
    ])
    typed = cleaning.typed_lines([lines, empty_sheet(spark)])
    got = {r.invoice_no: r.invoice_date for r in typed.collect()}
    assert got["1"] is None and got["2"] is None and str(got["3"]) == "2023-01-05 07:05:00"
    assert quality.check_measures(cleaning.clean_lines([lines]), 3).first().required_fact_values_present == 2


def test_hot_line_expands_in_blocks(spark):
    line = ("9", "H", "hot", 2, "2023-01-01 10:00:00", "1.50", "1", "UK")
    lines = spark.createDataFrame([line], "invoice_no string, stock_code string, description string, "
                                  "copies long, invoice_date string, price string, customer_id string, "
                                  "country string").withColumn("copies", F.lit(10)).withColumn("digest", F.lit("d"))
    blocks = cleaning.by_date(cleaning.copy_blocks(lines.withColumn("quantity", F.lit(1)), block=3))
    assert blocks.count() == 4
    out = cleaning.expand_blocks(blocks, block=3)
    assert sorted(r.ordinal for r in out.collect()) == list(range(10))
