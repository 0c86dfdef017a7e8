"""DuckDB SQL stating what the forecast queries return, used as a test oracle.

Rounding of exact quotients is done in integer arithmetic, half away from
zero, so the oracle does not inherit floating-point ties.
"""

from __future__ import annotations

from shoplens.operators.cleaning_sql import with_clean


def exact_round_ratio(num: str, den: str, places: int, num_scale: int = 4, den_scale: int = 4) -> str:
    """round(num / den, places) half away from zero, exactly, for den > 0."""
    n = f"CAST(round(({num}) * {10 ** (num_scale + places)}) AS HUGEINT)"
    d = f"CAST(round(({den}) * {10 ** den_scale}) AS HUGEINT)"
    scaled_n = f"({n} * {10 ** den_scale})"
    d_scaled = f"({d} * {10 ** num_scale})"
    q = f"((2 * abs({scaled_n}) + {d_scaled}) // (2 * {d_scaled}))"
    return f"(sign({n}) * {q}) / {10.0 ** places}"


FORECAST_CTES = """,
anchor AS (SELECT CAST(date_trunc('week', max(date_id)) AS DATE) AS current_week FROM facts),
weekly AS (
    SELECT f.stock_code, p.description, CAST(date_trunc('week', f.date_id) AS DATE) AS week_start,
           CAST(sum(f.revenue) AS DECIMAL(22,2)) AS revenue, a.current_week
    FROM facts f JOIN products p USING (stock_code) CROSS JOIN anchor a
    WHERE NOT f.is_return AND f.date_id < a.current_week
    GROUP BY f.stock_code, p.description, CAST(date_trunc('week', f.date_id) AS DATE), a.current_week
),
bounds AS (
    SELECT min(week_start) AS first_week, max(week_start) AS last_week, max(current_week) AS current_week,
           CAST(date_diff('day', min(week_start), max(week_start)) / 7 + 1 AS INTEGER) AS n_weeks
    FROM weekly
),
grid AS (
    SELECT p.stock_code, unnest(range(b.n_weeks)) AS i, b.first_week, b.n_weeks
    FROM (SELECT DISTINCT stock_code FROM weekly) p CROSS JOIN bounds b
),
dense AS (
    SELECT g.stock_code, CAST(g.first_week + INTERVAL (7 * g.i) DAY AS DATE) AS week_start,
           CAST(g.i + 1 AS INTEGER) AS week_index, g.n_weeks,
           coalesce(w.revenue, CAST(0 AS DECIMAL(22,2))) AS revenue
    FROM grid g LEFT JOIN weekly w
      ON w.stock_code = g.stock_code AND w.week_start = CAST(g.first_week + INTERVAL (7 * g.i) DAY AS DATE)
),
series AS (
    SELECT stock_code, week_index, n_weeks, revenue AS v,
           (coalesce(lag(revenue, 3) OVER w, 0) + 2 * coalesce(lag(revenue, 2) OVER w, 0)
            + 3 * coalesce(lag(revenue, 1) OVER w, 0) + 4 * revenue) / 10 AS f,
           (coalesce(lag(revenue, 4) OVER w, 0) + 2 * coalesce(lag(revenue, 3) OVER w, 0)
            + 3 * coalesce(lag(revenue, 2) OVER w, 0) + 4 * coalesce(lag(revenue, 1) OVER w, 0)) / 10 AS f_prev
    FROM dense WINDOW w AS (PARTITION BY stock_code ORDER BY week_index)
),
stats0 AS (
    SELECT stock_code, max(n_weeks) AS n_weeks,
           CAST(max(CASE WHEN week_index = n_weeks THEN f END) AS DECIMAL(24,4)) AS f_n,
           CAST(max(CASE WHEN week_index = n_weeks - 1 THEN f END) AS DECIMAL(24,4)) AS f_prev,
           max(CASE WHEN week_index = n_weeks THEN v END) AS v_n,
           sum(CASE WHEN week_index > n_weeks - 4 THEN v END) AS last4,
           CAST(count(CASE WHEN week_index >= 5 THEN 1 END) AS INTEGER) AS residuals,
           coalesce(stddev_samp(CASE WHEN week_index >= 5 THEN CAST(v - f_prev AS DOUBLE) END), 0) AS s
    FROM series GROUP BY stock_code
),
stats AS (
    SELECT s.*, b.last_week AS training_end_week, b.current_week,
           CAST(s.last4 AS DECIMAL(24,4)) * 0.25 AS avg4,
           least(greatest(1 - s.s / greatest(CAST(s.f_n AS DOUBLE), 1.0), 0.0), 1.0) AS confidence
    FROM stats0 s CROSS JOIN bounds b
    WHERE s.n_weeks >= 8 AND s.last4 > 0
)"""


def _with_forecast(select_sql: str) -> str:
    return with_clean(FORECAST_CTES + "\n" + select_sql, facts=True, products=True)


_CHANGE = exact_round_ratio("(f_n - avg4) * 100", "avg4", 2)

WEEKLY_REVENUE_SQL = _with_forecast(
    "SELECT stock_code, description, week_start, revenue, current_week FROM weekly"
)

WEEKLY_DENSE_SERIES_SQL = _with_forecast(
    "SELECT stock_code, week_start, week_index, revenue FROM dense"
)

FORECAST_ELIGIBLE_SQL = _with_forecast(
    "SELECT stock_code, CAST(last4 AS DECIMAL(22,2)) AS last4 FROM stats"
)

WEIGHTED_FORECAST_SQL = _with_forecast(
    "SELECT stock_code, training_end_week, CAST(round(f_n, 2) AS DECIMAL(12,2)) AS forecast_revenue, "
    "CAST(round(f_prev, 2) AS DECIMAL(12,2)) AS backtest_forecast FROM stats"
)

BACKTEST_WAPE_SQL = _with_forecast(
    "SELECT CASE WHEN sum(abs(v_n)) > 0 THEN CAST("
    + exact_round_ratio("sum(abs(v_n - f_prev)) * 100", "sum(abs(v_n))", 4)
    + " AS DECIMAL(8,4)) END AS backtest_wape, CAST(count(*) AS BIGINT) AS products FROM stats"
)

EXPECTED_CHANGE_SQL = _with_forecast(
    "SELECT stock_code, CAST(round(avg4, 2) AS DECIMAL(12,2)) AS prior_four_week_avg, "
    f"CAST({_CHANGE} AS DECIMAL(8,2)) AS expected_change_pct FROM stats"
)

RESIDUAL_STD_SQL = _with_forecast(
    "SELECT stock_code, residuals, s AS residual_std FROM stats"
)

FORECAST_INTERVAL_SQL = _with_forecast(
    "SELECT stock_code, CAST(round(f_n, 2) AS DECIMAL(12,2)) AS forecast_revenue, "
    "CAST(round(greatest(0.0, CAST(f_n AS DOUBLE) - 1.96 * s), 2) AS DECIMAL(12,2)) AS lower_revenue, "
    "CAST(round(CAST(f_n AS DOUBLE) + 1.96 * s, 2) AS DECIMAL(12,2)) AS upper_revenue FROM stats"
)

FORECAST_CONFIDENCE_SQL = _with_forecast(
    "SELECT stock_code, CAST(round(confidence, 4) AS DECIMAL(5,4)) AS confidence_score FROM stats"
)

FORECAST_RISK_LEVEL_SQL = _with_forecast(
    "SELECT stock_code, CASE WHEN f_n - avg4 <= -0.2 * avg4 AND confidence >= 0.6 "
    "THEN 'high' ELSE 'normal' END AS risk_level FROM stats"
)

MODEL_COMPARISON_SQL = _with_forecast("""
SELECT unnest(['recency_weighted_4_week_baseline', 'four_week_mean', 'last_week', 'last_year']) AS model, forecasts,
       unnest([wa, wb, wc, wd]) AS wape, unnest([wa < wa, wb < wa, wc < wa, wd < wa]) AS beats_baseline
FROM (
    SELECT count(*) AS forecasts, 100 * CAST(sum(abs(v - a)) AS DOUBLE) / nullif(CAST(sum(abs(v)) AS DOUBLE), 0) AS wa,
           100 * CAST(sum(abs(v - b)) AS DOUBLE) / nullif(CAST(sum(abs(v)) AS DOUBLE), 0) AS wb,
           100 * CAST(sum(abs(v - c)) AS DOUBLE) / nullif(CAST(sum(abs(v)) AS DOUBLE), 0) AS wc,
           100 * CAST(sum(abs(v - d)) AS DOUBLE) / nullif(CAST(sum(abs(v)) AS DOUBLE), 0) AS wd
    FROM (
        SELECT week_index, revenue AS v, (l4 + 2 * l3 + 3 * l2 + 4 * l1) / 10 AS a, (l4 + l3 + l2 + l1) / 4 AS b, l1 AS c, d
        FROM (SELECT week_index, revenue, lag(revenue, 1) OVER w AS l1, lag(revenue, 2) OVER w AS l2,
                     lag(revenue, 3) OVER w AS l3, lag(revenue, 4) OVER w AS l4, lag(revenue, 52) OVER w AS d
              FROM dense WINDOW w AS (PARTITION BY stock_code ORDER BY week_index))
        WHERE week_index > 52 AND l4 + l3 + l2 + l1 > 0
    )
)
WHERE (SELECT max(n_weeks) FROM dense) > 52""")
