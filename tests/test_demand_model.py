"""The trained demand model and the comparison of simple forecasts, on made-up weekly series."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import demand_model as dm

SCHEMA = "stock_code string, week_start date, week_index int, revenue decimal(22,2), n_weeks int"


def _dense(spark, series):
    n = len(next(iter(series.values())))
    start = dt.date(2022, 1, 3)
    return spark.createDataFrame([
        (code, start + dt.timedelta(days=7 * i), i + 1, Decimal(str(v)), n)
        for code, values in series.items() for i, v in enumerate(values)], SCHEMA)


def _noisy(rnd, n=60):
    """Level demand with single bulk orders, which pull the weighted baseline up for weeks."""
    return [round(rnd.uniform(80, 120) + (rnd.random() < 0.15) * 900, 2) for _ in range(n)]


@pytest.fixture(scope="module")
def series():
    rnd = random.Random(1)
    return {f"P{i}": _noisy(rnd) for i in range(12)} | {"GONE": [50.0] * 40 + [0.0] * 20, "NONE": [0.0] * 60}


def _tested(spark, series):
    examples = dm.demand_examples(_dense(spark, series)).cache()
    return dm.tested_forecasts(examples, dm.train_demand_model(examples))


def test_model_beats_the_baseline_and_may_replace_it(spark, series):
    tested = _tested(spark, series)
    rows = tested.collect()
    assert len(rows) == 12 * 8 and {r.stock_code for r in rows} == {f"P{i}" for i in range(12)}
    assert all(r.model_revenue is not None and math.isfinite(r.model_revenue) and r.model_revenue >= 0 for r in rows)
    for r in rows:
        v = series[r.stock_code]
        t = (r.week_start - dt.date(2022, 1, 3)).days // 7
        assert r.actual_revenue == Decimal(str(v[t]))
        assert float(r.baseline_revenue) == pytest.approx((v[t - 4] + 2 * v[t - 3] + 3 * v[t - 2] + 4 * v[t - 1]) / 10, abs=0.0051)
    assert dm.model_decision(tested).first().use_model
    perfect = tested.withColumn("baseline_revenue", F.col("actual_revenue"))
    assert not dm.model_decision(perfect).first().use_model
    assert dm.model_decision(tested.limit(0)).first().use_model is False


def test_later_sales_never_change_a_forecast(spark, series):
    start = dt.date(2022, 1, 3)
    before = {(r.stock_code, r.week_start): r.model_revenue for r in _tested(spark, series).collect()}
    for week in (52, 56):
        changed = {k: v[:week] + [x * 3 + 7 for x in v[week:]] for k, v in series.items()}
        after = {(r.stock_code, r.week_start): r.model_revenue for r in _tested(spark, changed).collect()}
        known = [k for k in before if k[1] <= start + dt.timedelta(days=7 * week)]
        assert len(known) == 12 * (week - 51)
        assert all(after[k] == pytest.approx(before[k], abs=0.011) for k in known)


def test_short_calendars(spark):
    assert _tested(spark, {"A": [5.0] * 15}).count() == 0
    rows = _tested(spark, {"A": [0.0] * 8 + [4.0] * 8}).collect()
    # Nothing to learn from: the plain mean of the eight weeks before.
    assert [r.model_revenue for r in rows] == [0.5 * k for k in range(1, 8)]
    assert dm.model_comparison(_dense(spark, {"A": [5.0] * 52})).count() == 0


def test_comparison_of_models(spark):
    # Last year repeats exactly; sales of B stop early and are not forecast.
    a = [10.0, 30.0] * 26
    rows = {r.model: r for r in dm.model_comparison(_dense(spark, {"A": a + a[:4], "B": [1.0] * 40 + [0.0] * 16})).collect()}
    assert {r.forecasts for r in rows.values()} == {4}
    assert {m: round(r.wape, 4) for m, r in rows.items()} == {
        "recency_weighted_4_week_baseline": 60.0, "four_week_mean": 50.0, "last_week": 100.0, "last_year": 0.0}
    assert {m for m, r in rows.items() if r.beats_baseline} == {"four_week_mean", "last_year"}
