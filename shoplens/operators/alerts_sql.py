"""DuckDB SQL stating what the stored-forecast and alert queries return, used as a test oracle."""

from __future__ import annotations

from shoplens.operators.cleaning_sql import with_clean

_LATEST = """
latest AS (
    SELECT forecast_run_id, created_at, model_name, training_end_week, forecast_week, backtest_wape, sku_count
    FROM forecast_runs WHERE status = 'completed'
    ORDER BY created_at DESC, forecast_run_id DESC LIMIT 1
)"""

LATEST_FORECAST_RUN_SQL = "WITH " + _LATEST + "\nSELECT * FROM latest"

FORECAST_SUMMARY_SQL = "WITH " + _LATEST + """
SELECT l.forecast_week, l.backtest_wape, l.sku_count,
       CAST(coalesce(sum(r.forecast_revenue), 0) AS DECIMAL(22,2)) AS total_forecast,
       CAST(count(r.stock_code) FILTER (WHERE r.risk_level = 'high') AS BIGINT) AS high_risk
FROM latest l LEFT JOIN forecast_rows r USING (forecast_run_id)
GROUP BY l.forecast_week, l.backtest_wape, l.sku_count"""


def _with_products(select_sql: str) -> str:
    return with_clean(",\n" + _LATEST + "\n" + select_sql, facts=True, products=True)


FORECAST_TOP_RISKS_SQL = _with_products("""
SELECT r.stock_code, p.description, r.forecast_revenue, r.lower_revenue, r.upper_revenue,
       r.expected_change_pct, CAST(r.confidence_score * 100 AS DECIMAL(8,4)) AS confidence_pct
FROM forecast_rows r JOIN latest l USING (forecast_run_id) JOIN products p USING (stock_code)
WHERE r.risk_level = 'high'
ORDER BY r.expected_change_pct, r.confidence_score DESC, r.stock_code LIMIT 10""")

_RISK_ALERTS = """
SELECT r.stock_code, p.description, l.forecast_week AS period_end, r.forecast_revenue,
       r.expected_change_pct, r.confidence_score
FROM forecast_rows r JOIN latest l USING (forecast_run_id) JOIN products p USING (stock_code)
WHERE r.risk_level = 'high'
ORDER BY r.expected_change_pct, r.stock_code LIMIT 5"""

FORECAST_RISK_ALERTS_SQL = _with_products(_RISK_ALERTS)

FORECAST_ALERT_MESSAGE_SQL = _with_products("""
SELECT stock_code, period_end,
       'Product ' || stock_code || ' (' || description || ') is forecast to generate £'
       || format('{:,}', CAST(round_even(forecast_revenue, 0) AS BIGINT))
       || ' next week, a ' || printf('%.1f', round_even(expected_change_pct, 1))
       || '% change from its recent four-week average. Model confidence: '
       || CAST(CAST(round_even(confidence_score * 100, 0) AS INTEGER) AS VARCHAR)
       || '%. Review demand, stock, and promotion plans.' AS message
FROM (""" + _RISK_ALERTS + ")")

FORECAST_VS_ACTUAL_SQL = _with_products("""
SELECT * FROM (
    SELECT CAST(date_trunc('week', f.date_id) AS DATE) AS week_start,
           CAST(sum(f.revenue) AS DECIMAL(22,2)) AS actual_revenue,
           CAST(NULL AS DECIMAL(22,2)) AS forecast_revenue, CAST(NULL AS DECIMAL(22,2)) AS lower_revenue,
           CAST(NULL AS DECIMAL(22,2)) AS upper_revenue
    FROM facts f CROSS JOIN latest l
    WHERE NOT f.is_return AND f.date_id >= CAST(l.training_end_week - INTERVAL 49 DAY AS DATE)
      AND f.date_id < l.forecast_week
    GROUP BY 1
    UNION ALL
    SELECT l.forecast_week, CAST(NULL AS DECIMAL(22,2)), CAST(sum(r.forecast_revenue) AS DECIMAL(22,2)),
           CAST(sum(r.lower_revenue) AS DECIMAL(22,2)), CAST(sum(r.upper_revenue) AS DECIMAL(22,2))
    FROM latest l JOIN forecast_rows r USING (forecast_run_id)
    GROUP BY l.forecast_week
) ORDER BY week_start""")

_WINDOWS = """,
anchor AS (SELECT max(date_id) AS m FROM facts),
windows AS (
    SELECT f.stock_code, a.m AS period_end,
           CAST(sum(f.revenue) FILTER (WHERE f.date_id >= a.m - 6) AS DECIMAL(22,2)) AS recent_revenue,
           CAST(sum(f.profit) FILTER (WHERE f.date_id >= a.m - 6) AS DECIMAL(22,2)) AS recent_profit,
           CAST(sum(f.revenue) FILTER (WHERE f.date_id < a.m - 6) AS DECIMAL(22,2)) AS prior_revenue,
           CAST(sum(f.profit) FILTER (WHERE f.date_id < a.m - 6) AS DECIMAL(22,2)) AS prior_profit
    FROM facts f CROSS JOIN anchor a
    WHERE NOT f.is_return AND f.date_id BETWEEN a.m - 13 AND a.m
    GROUP BY f.stock_code, a.m
),
margins AS (
    SELECT *,
           CASE WHEN recent_revenue > 0 THEN CAST(recent_profit AS DOUBLE) / CAST(recent_revenue AS DOUBLE) * 100 END
               AS recent_margin_pct,
           CASE WHEN prior_revenue > 0 THEN CAST(prior_profit AS DOUBLE) / CAST(prior_revenue AS DOUBLE) * 100 END
               AS prior_margin_pct
    FROM windows
),
drops AS (
    SELECT m.stock_code, p.description, m.period_end, m.prior_revenue, m.recent_revenue,
           m.prior_margin_pct, m.recent_margin_pct
    FROM margins m JOIN products p USING (stock_code)
    WHERE m.prior_revenue > 50 AND m.recent_revenue IS NOT NULL AND m.recent_revenue <> 0
      AND CASE WHEN m.recent_revenue > 0
               THEN m.prior_profit * m.recent_revenue - m.recent_profit * m.prior_revenue > 0.1 * m.prior_revenue * m.recent_revenue
               ELSE m.prior_profit * m.recent_revenue - m.recent_profit * m.prior_revenue < 0.1 * m.prior_revenue * m.recent_revenue END
    ORDER BY CAST(m.prior_profit AS DOUBLE) / CAST(m.prior_revenue AS DOUBLE)
             - CAST(m.recent_profit AS DOUBLE) / CAST(m.recent_revenue AS DOUBLE) DESC, m.stock_code
    LIMIT 5
)"""


def _with_windows(select_sql: str) -> str:
    return with_clean(_WINDOWS + "\n" + select_sql, facts=True, products=True)


MARGIN_WINDOWS_SQL = _with_windows(
    "SELECT stock_code, period_end, recent_revenue, recent_profit, prior_revenue, prior_profit, "
    "recent_margin_pct, prior_margin_pct FROM margins"
)

MARGIN_DROPS_SQL = _with_windows("SELECT * FROM drops")

MARGIN_ALERT_MESSAGE_SQL = _with_windows("""
SELECT stock_code, period_end,
       'Product ' || stock_code || ' (' || description || ') margin dropped from '
       || printf('%.1f', round_even(prior_margin_pct, 1)) || '% to '
       || coalesce(printf('%.1f', round_even(recent_margin_pct, 1)) || '%', 'n/a')
       || ' week over week. Consider reviewing pricing, discounting, or supplier cost for this item.' AS message
FROM drops""")

RECENT_ALERTS_SQL = """
SELECT alert_id, CAST(triggered_at AS TIMESTAMP) AS triggered_at, stock_code, message
FROM alert_history ORDER BY triggered_at DESC, alert_id DESC LIMIT 10"""

FORECAST_SCORECARD_SQL = with_clean(""",
over AS (
    SELECT * FROM forecast_runs
    WHERE status = 'completed' AND forecast_week + 7 <= (SELECT date_trunc('week', max(date_id)) FROM facts)
),
scored AS (
    SELECT o.forecast_run_id, r.stock_code, r.forecast_revenue, r.lower_revenue, r.upper_revenue,
           coalesce((SELECT sum(f.revenue) FROM facts f WHERE f.stock_code = r.stock_code AND NOT f.is_return
                     AND f.date_id BETWEEN o.forecast_week AND o.forecast_week + 6), 0) AS actual
    FROM over o JOIN forecast_rows r USING (forecast_run_id)
)
SELECT o.forecast_run_id, o.forecast_week, count(s.stock_code) AS products, o.backtest_wape,
       CAST(sum(abs(actual - forecast_revenue)) AS DOUBLE) * 100 / nullif(CAST(sum(abs(actual)) AS DOUBLE), 0) AS wape,
       CAST(sum(forecast_revenue - actual) AS DOUBLE) * 100 / nullif(CAST(sum(abs(actual)) AS DOUBLE), 0) AS bias_pct,
       count(*) FILTER (WHERE actual BETWEEN lower_revenue AND upper_revenue) * 100.0::DOUBLE / nullif(count(s.stock_code), 0)
           AS coverage_pct
FROM over o LEFT JOIN scored s USING (forecast_run_id)
GROUP BY o.forecast_run_id, o.forecast_week, o.backtest_wape""", facts=True)

ALERT_BACKTEST_SQL = with_clean(""",
days AS (SELECT DISTINCT date_id AS d FROM facts WHERE date_id <= (SELECT max(date_id) FROM facts) - 7),
weeks AS (
    SELECT d, stock_code,
           sum(revenue) FILTER (WHERE date_id BETWEEN d - 13 AND d - 7) AS r0, sum(profit) FILTER (WHERE date_id BETWEEN d - 13 AND d - 7) AS p0,
           sum(revenue) FILTER (WHERE date_id BETWEEN d - 6 AND d) AS r1, sum(profit) FILTER (WHERE date_id BETWEEN d - 6 AND d) AS p1,
           sum(revenue) FILTER (WHERE date_id > d) AS r2, sum(profit) FILTER (WHERE date_id > d) AS p2
    FROM days JOIN facts ON date_id BETWEEN d - 13 AND d + 7
    WHERE NOT is_return GROUP BY d, stock_code
)
SELECT d AS period_end, stock_code, CASE WHEN r0 > 0 THEN p0::DOUBLE / r0::DOUBLE * 100 END AS prior_margin_pct,
       CASE WHEN r1 > 0 THEN p1::DOUBLE / r1::DOUBLE * 100 END AS recent_margin_pct,
       CASE WHEN r2 > 0 THEN p2::DOUBLE / r2::DOUBLE * 100 END AS next_margin_pct
FROM weeks
WHERE r0 > 50 AND r1 <> 0
  AND sign(r1) * (CAST(p0 AS DECIMAL(18,2)) * CAST(r1 AS DECIMAL(18,2)) - CAST(p1 AS DECIMAL(18,2)) * CAST(r0 AS DECIMAL(18,2)))
      > 0.1 * abs(CAST(r0 AS DECIMAL(18,2)) * CAST(r1 AS DECIMAL(18,2)))
QUALIFY row_number() OVER (PARTITION BY d ORDER BY p0::DOUBLE / r0::DOUBLE - p1::DOUBLE / r1::DOUBLE DESC, stock_code) <= 5""", facts=True)
