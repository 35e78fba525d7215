"""DuckDB SQL stating what the benchmark comparisons return, over the raw tables
registered as views under their own names."""

from strata.plans.market.market_sql import BENCHMARK_SQL, SECTOR_CTE, TRENDS_CTE

INDEX_BENCHMARK_BETA_SQL = f"""WITH {TRENDS_CTE},
pairs AS (
    SELECT t.index_name, t.trade_year, t.daily_return_pct AS x, b.daily_return_pct AS y
    FROM trends t JOIN trends b ON b.trade_date = t.trade_date AND b.index_name = {BENCHMARK_SQL}
    WHERE t.daily_return_pct IS NOT NULL AND b.daily_return_pct IS NOT NULL
)
SELECT index_name, trade_year, count(*) AS paired_days,
       CASE WHEN min(y) < max(y) THEN covar_samp(x, y) / var_samp(y) END AS beta,
       CASE WHEN min(y) < max(y) AND min(x) < max(x) THEN corr(x, y) END AS correlation,
       stddev_samp(x - y) AS tracking_error_pct
FROM pairs GROUP BY 1, 2"""

SECTOR_ROTATION_BACKTEST_SQL = f"""WITH {SECTOR_CTE},
moved AS (
    SELECT p.index_name, p.index_category, p.trade_month_date AS m, q.momentum_signal AS signal,
           (p.month_close / q.month_close - 1) * 100 AS r
    FROM perf p JOIN perf q ON q.index_name = p.index_name AND q.trade_month_date = p.trade_month_date - INTERVAL 1 MONTH
),
months AS (
    SELECT b.m, b.r AS benchmark_return_pct, count(s.r) AS held_indices, coalesce(avg(s.r), 0) AS portfolio_return_pct
    FROM moved b LEFT JOIN moved s ON s.m = b.m AND s.index_category = 'sector' AND s.signal = 'leading'
    WHERE b.index_name = {BENCHMARK_SQL} AND b.r IS NOT NULL GROUP BY 1, 2
)
SELECT m AS trade_month_date, held_indices, portfolio_return_pct, benchmark_return_pct,
       100 * product(1 + portfolio_return_pct / 100) OVER (ORDER BY m) AS portfolio_value,
       100 * product(1 + benchmark_return_pct / 100) OVER (ORDER BY m) AS benchmark_value
FROM months"""

ORACLES = {
    "index_benchmark_beta": INDEX_BENCHMARK_BETA_SQL,
    "sector_rotation_backtest": SECTOR_ROTATION_BACKTEST_SQL,
}
