"""A demand model trained on the weekly history of all products.

A week's revenue is forecast as a weighted sum of four summaries of the eight
weeks before it. One set of weights serves all products. They are found by
least squares, repeated with less weight on weeks that the last weights missed
by much, which comes close to the smallest absolute error and keeps single
bulk orders from ruling the model.

Training is distributed: every task adds up the products of its summaries, and
only those sums, a handful of numbers, reach the Spark driver, which solves one
small system per round. Summaries look back from their week, and training
ends where the test weeks begin, so no forecast knows its own week or later ones.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_up
from shoplens.operators.forecast import MODEL_NAME, MONEY

TEST_WEEKS = 8
LOOK_BACK = 8
RECENT = 4
ROUNDS = 4
SUMMARIES = ["mean_8", "median_8", "median_4", "lowest_4"]
# Weights before any training: the mean of the weeks at hand.
PLAIN_MEAN = (1.0, 0.0, 0.0, 0.0)


def _median(values: Column) -> Column:
    """Middle of a sorted array, or the mean of the two middle values."""
    n = F.size(values)
    return (F.element_at(values, F.floor((n + 1) / 2).cast("int")) + F.element_at(values, F.floor(n / 2).cast("int") + 1)) / 2


def demand_examples(dense: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """One row per product and week that follows four weeks with revenue above 0 in total.

    `dense` is the zero-filled weekly series. Columns: stock_code, week_start,
    week_index, `tested` (one of the last `test_weeks` weeks), `actual` and
    `baseline` revenue, and the summaries of the weeks before, as doubles. A calendar
    of fewer than twice `test_weeks` weeks gives no rows.
    """
    order = Window.partitionBy("stock_code").orderBy("week_index")
    before = F.collect_list("revenue").over(order.rowsBetween(-LOOK_BACK, -1))
    last4 = F.slice("before", -RECENT, RECENT)
    series = dense.filter(F.col("n_weeks") >= 2 * test_weeks).withColumn("before", before).filter(F.size("before") >= RECENT)
    recent = series.withColumn("last4", last4).withColumn(
        "sum4", sum((F.element_at("last4", i) for i in range(2, RECENT + 1)), F.element_at("last4", 1)))
    weighted = sum((F.element_at("last4", i) * i for i in range(2, RECENT + 1)), F.element_at("last4", 1))

    def doubles(name: str) -> Column:
        return F.array_sort(F.col(name).cast("array<double>"))

    return recent.filter("sum4 > 0").select(
        "stock_code", "week_start", "week_index", (F.col("week_index") > F.col("n_weeks") - test_weeks).alias("tested"),
        F.col("revenue").cast(MONEY).alias("actual"), half_up(weighted * F.lit(Decimal("0.1")), 2, 22).alias("baseline"),
        doubles("before").alias("b"), doubles("last4").alias("r"),
    ).select(
        "stock_code", "week_start", "week_index", "tested", "actual", "baseline",
        (F.aggregate("b", F.lit(0.0), lambda a, x: a + x) / F.size("b")).alias("mean_8"),
        _median(F.col("b")).alias("median_8"), _median(F.col("r")).alias("median_4"), F.element_at("r", 1).alias("lowest_4"))


def _forecast(weights: tuple[float, ...]) -> Column:
    return sum((F.col(s) * F.lit(float(w)) for s, w in zip(SUMMARIES, weights, strict=True)), F.lit(0.0))


def train_demand_model(examples: DataFrame, rounds: int = ROUNDS) -> tuple[float, ...]:
    """Weights of the summaries, learned from the weeks before the test weeks.

    Without any such weeks they give the plain mean.
    """
    known = examples.filter(~F.col("tested"))
    size = F.abs("mean_8") + 1
    count = len(SUMMARIES)
    places = [(i, j) for i in range(count) for j in range(i, count)]
    weights = np.array(PLAIN_MEAN)
    for turn in range(rounds):
        missed = F.col("actual").cast("double") - _forecast(tuple(weights))
        trust = 1 / (size if turn == 0 else F.greatest(F.abs(missed), size * 0.05))
        sums = known.withColumn("missed", missed).withColumn("trust", trust).agg(
            *(F.sum(F.col("trust") * F.col(SUMMARIES[i]) * F.col(SUMMARIES[j])).alias(f"p{i}{j}") for i, j in places),
            *(F.sum(F.col("trust") * F.col(s) * F.col("missed")).alias(f"m{i}") for i, s in enumerate(SUMMARIES))).first()
        if sums["p00"] is None:
            break
        products = np.zeros((count, count))
        for i, j in places:
            products[i, j] = products[j, i] = sums[f"p{i}{j}"]
        # A trace of the products on the diagonal keeps summaries that never differ solvable.
        products += np.eye(count) * (1e-6 * np.trace(products) + 1e-9)
        weights = weights + np.linalg.solve(products, [sums[f"m{i}"] for i in range(count)])
    return tuple(weights.tolist())


def tested_forecasts(examples: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Actual revenue, baseline and model forecast of every product and test week; forecasts are never below 0."""
    return examples.filter("tested").select(
        "stock_code", "week_start", F.col("actual").alias("actual_revenue"), F.col("baseline").alias("baseline_revenue"),
        F.round(F.greatest(_forecast(weights), F.lit(0.0)), 2).alias("model_revenue"))


def model_decision(tested: DataFrame) -> DataFrame:
    """One row: summed absolute errors of both forecasts, and whether the model may replace the baseline.

    Only a smaller error lets it; without test weeks the baseline stays.
    """
    def error(name: str) -> Column:
        return F.sum(F.abs(F.col("actual_revenue").cast("double") - F.col(name).cast("double")))

    return tested.agg(error("baseline_revenue").alias("baseline_error"), error("model_revenue").alias("model_error")).select(
        "*", F.coalesce(F.col("model_error") < F.col("baseline_error"), F.lit(False)).alias("use_model"))


SEASON_WEEKS = 52


def model_comparison(dense: DataFrame) -> DataFrame:
    """Backtest the baseline and three simple rivals over every week that has one a year before it.

    One row per model, with the number of forecasts, the weighted absolute error in
    percent (null without revenue) and whether it beats the baseline. Each product's
    series is passed once. A calendar of up to 52 weeks gives no rows.
    """
    order = Window.partitionBy("stock_code").orderBy("week_index")
    v = [F.lag("revenue", k).over(order) for k in range(1, 5)]
    lagged = dense.select("week_index", "n_weeks", "revenue", *(c.alias(f"v{k}") for k, c in enumerate(v, 1)),
                          F.lag("revenue", SEASON_WEEKS).over(order).alias("season"))
    made = lagged.filter((F.col("week_index") > SEASON_WEEKS) & (F.expr("v1 + v2 + v3 + v4") > 0))
    models = {MODEL_NAME: F.expr("(v4 + 2 * v3 + 3 * v2 + 4 * v1) * 0.1"), "four_week_mean": F.expr("(v4 + v3 + v2 + v1) * 0.25"),
              "last_week": F.col("v1"), "last_year": F.col("season")}
    sums = made.agg(F.count(F.lit(1)).alias("forecasts"), F.sum(F.abs("revenue")).alias("sold"),
                    *(F.sum(F.abs(F.col("revenue") - forecast)).alias(name) for name, forecast in models.items()))
    enough = F.broadcast(dense.agg(F.max("n_weeks").alias("n")).filter(F.col("n") > SEASON_WEEKS))

    def wape(name: str) -> Column:
        return F.try_divide(F.col(name).cast("double") * 100, F.col("sold").cast("double"))

    rows = F.array(*(F.struct(F.lit(name).alias("model"), "forecasts", wape(name).alias("wape"),
                              (wape(name) < wape(MODEL_NAME)).alias("beats_baseline")) for name in models))
    return sums.join(enough).select(F.inline(rows))
