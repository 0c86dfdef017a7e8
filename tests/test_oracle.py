"""Every query with expected-result SQL equals that SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from shoplens import entrypoints
from shoplens.operators import alerts_sql, cleaning_sql, forecast_sql, kpis_sql, purchases_sql, quality_sql

TABLES = ["invoice_lines", "sheet_lines", "load_control", "alert_history", "forecast_runs", "forecast_rows"]


def _expected_result_queries():
    out = {}
    for module in (cleaning_sql, kpis_sql, forecast_sql, alerts_sql, purchases_sql, quality_sql):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr.upper() == attr:
                name = attr[:-4].lower()
                if hasattr(entrypoints, name):
                    out[name] = getattr(module, attr)
    return out


EXPECTED = _expected_result_queries()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(microsecond=0)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_expected_sql_covers_the_core_queries():
    assert {"clean_lines", "kpi_snapshot", "weighted_forecast",
            "dim_product", "top_products"} <= set(EXPECTED)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_matches_expected_sql(spark, small_dir, odd_dir, which, name):
    folder = small_dir if which == "small" else odd_dir
    df = getattr(entrypoints, name)(spark, folder)
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in df.collect())
    res = _duck(folder).execute(EXPECTED[name])
    assert [c[0] for c in res.description] == df.columns
    want = sorted(repr(tuple(_norm(x) for x in r)) for r in res.fetchall())
    assert got == want
