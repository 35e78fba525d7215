"""DuckDB SQL stating what the market queries return, over the raw tables
registered as views under their own names. It is written independently of the
Spark plans (self-joins for period offsets, ``row_number`` picks) so that
tests can compare the two. Clock columns (load and run times) are left out."""

BENCHMARK_SQL = "'QX 50'"

_DATE = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({c} AS DATE) END"

UNIFIED_CTE = f"""
parsed_bars AS (
    SELECT r.index_name, r.index_category, {_DATE.format(c='b.Date')} AS trade_date,
           b.Open AS open, b.High AS high, b.Low AS low, b.Close AS close,
           CASE WHEN r.bar_layout = 'ohlc' THEN NULL ELSE b.Volume END AS volume,
           CASE WHEN r.bar_layout = 'ohlc' THEN NULL ELSE b.Turnover END AS turnover,
           b.PE AS pe, b.PB AS pb, b.DivYield AS div_yield
    FROM index_bars b JOIN index_registry r ON b.source_file = r.source_file
    WHERE b.Close > 0
),
ranked_bars AS (
    SELECT *, row_number() OVER (
        PARTITION BY index_name, trade_date
        ORDER BY close DESC, open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST,
                 volume ASC NULLS FIRST, turnover ASC NULLS FIRST, pe ASC NULLS FIRST,
                 pb ASC NULLS FIRST, div_yield ASC NULLS FIRST) AS rn
    FROM parsed_bars WHERE trade_date IS NOT NULL
),
unified AS (
    SELECT trade_date, index_name, index_category, open, high, low, close, volume, turnover,
           pe, pb, div_yield, (open IS NULL OR high IS NULL OR low IS NULL) AS is_zero_ohlc
    FROM ranked_bars WHERE rn = 1
)"""

VIX_CTE = f"""
vix_parsed AS (
    SELECT {_DATE.format(c='Date')} AS trade_date, Open AS open, High AS high, Low AS low,
           Close AS close, Previous AS previous_close, Change AS change_abs, PctChange AS change_pct
    FROM vol_index_bars WHERE Close > 0
),
vix_clean AS (SELECT * FROM vix_parsed WHERE trade_date IS NOT NULL)"""

TRENDS_CTE = UNIFIED_CTE + """,
with_prev AS (
    SELECT *, lag(close) OVER (PARTITION BY index_name ORDER BY trade_date) AS prev_close
    FROM unified WHERE NOT is_zero_ohlc
),
trends AS (
    SELECT trade_date, index_name, index_category, open, high, low, close, volume, turnover,
           pe, pb, div_yield, prev_close,
           CASE WHEN prev_close > 0 THEN (close - prev_close) / prev_close * 100 END AS daily_return_pct,
           CAST(year(trade_date) AS INTEGER) AS trade_year,
           CAST(month(trade_date) AS INTEGER) AS trade_month,
           CAST(quarter(trade_date) AS INTEGER) AS trade_quarter,
           CAST(weekofyear(trade_date) AS INTEGER) AS trade_week,
           CAST(dayofweek(trade_date) + 1 AS INTEGER) AS day_of_week,
           trade_date = last_day(trade_date) AS is_month_end,
           trade_date = last_day(trade_date) AND month(trade_date) IN (3, 6, 9, 12) AS is_quarter_end
    FROM with_prev
)"""

MONTHLY_CTE = TRENDS_CTE + """,
month_bars AS (
    SELECT index_name, index_category, trade_year, trade_month,
           CAST(date_trunc('month', trade_date) AS DATE) AS trade_month_date,
           count(*) AS total_trading_days, avg(daily_return_pct) AS avg_daily_return_pct,
           avg(pe) AS avg_pe, avg(pb) AS avg_pb, avg(div_yield) AS avg_div_yield,
           arg_min(close, trade_date) AS month_open, arg_max(close, trade_date) AS month_close
    FROM trends GROUP BY ALL
),
month_returns AS (
    SELECT *, CASE WHEN month_open > 0 THEN (month_close - month_open) / month_open * 100 END AS monthly_return_pct,
           year(trade_month_date) * 12 + month(trade_month_date) AS month_no
    FROM month_bars
),
monthly AS (
    SELECT m.index_name, m.index_category, m.trade_year, m.trade_month, m.trade_month_date,
           m.total_trading_days, m.avg_daily_return_pct, m.avg_pe, m.avg_pb, m.avg_div_yield,
           m.month_open, m.month_close, m.monthly_return_pct,
           m.monthly_return_pct - p1.monthly_return_pct AS return_mom_pct,
           m.monthly_return_pct - p12.monthly_return_pct AS return_yoy_pct,
           sum(m.monthly_return_pct) OVER (PARTITION BY m.index_name, m.index_category ORDER BY m.month_no
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_return_3m,
           sum(m.monthly_return_pct) OVER (PARTITION BY m.index_name, m.index_category ORDER BY m.month_no
               ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_return_6m
    FROM month_returns m
    LEFT JOIN month_returns p1 ON p1.index_name = m.index_name AND p1.index_category = m.index_category
         AND p1.month_no = m.month_no - 1
    LEFT JOIN month_returns p12 ON p12.index_name = m.index_name AND p12.index_category = m.index_category
         AND p12.month_no = m.month_no - 12
)"""

YTD_CTE = TRENDS_CTE + """,
ytd_anchor AS (SELECT max(trade_date) AS d FROM trends),
ytd_rows AS (SELECT t.* FROM trends t, ytd_anchor a WHERE year(t.trade_date) = year(a.d)),
ytd_ends AS (SELECT index_name, min(trade_date) AS first_d, max(trade_date) AS last_d FROM ytd_rows GROUP BY 1),
ytd AS (
    SELECT e.index_name, f.close AS ytd_open, l.close AS ytd_close,
           CASE WHEN f.close > 0 THEN (l.close - f.close) / f.close * 100 END AS ytd_return_pct,
           l.pe AS latest_pe, l.pb AS latest_pb
    FROM ytd_ends e
    JOIN ytd_rows f ON f.index_name = e.index_name AND f.trade_date = e.first_d
    JOIN ytd_rows l ON l.index_name = e.index_name AND l.trade_date = e.last_d
)"""

VOL_CTE = TRENDS_CTE + "," + VIX_CTE + """,
vol_base AS (
    SELECT trade_date, index_name, index_category, open, high, low, close, prev_close, daily_return_pct,
           CASE WHEN prev_close > 0 THEN (high - low) / prev_close * 100 END AS high_low_spread_pct,
           CASE WHEN prev_close IS NOT NULL
                THEN greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS true_range,
           stddev_samp(daily_return_pct) OVER (PARTITION BY index_name ORDER BY trade_date
               ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS rolling_vol_21d,
           stddev_samp(daily_return_pct) OVER (PARTITION BY index_name ORDER BY trade_date
               ROWS BETWEEN 62 PRECEDING AND CURRENT ROW) AS rolling_vol_63d,
           max(close) OVER (PARTITION BY index_name ORDER BY trade_date
               ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS rolling_52wk_high
    FROM trends
),
vol AS (
    SELECT b.trade_date, b.index_name, b.index_category, b.open, b.high, b.low, b.close, b.prev_close,
           b.daily_return_pct, b.high_low_spread_pct, b.true_range, b.rolling_vol_21d, b.rolling_vol_63d,
           b.rolling_52wk_high,
           CASE WHEN b.rolling_52wk_high > 0
                THEN (b.close - b.rolling_52wk_high) / b.rolling_52wk_high * 100 END AS drawdown_pct,
           v.close AS vix_close,
           CASE WHEN v.close IS NULL THEN NULL WHEN v.close < 15 THEN 'low' WHEN v.close < 25 THEN 'moderate'
                WHEN v.close < 40 THEN 'elevated' ELSE 'extreme' END AS vix_regime
    FROM vol_base b LEFT JOIN vix_clean v ON v.trade_date = b.trade_date
)"""

_SECTOR_PARTS = f"""
sector_bars AS (
    SELECT index_name, index_category, trade_year, trade_month,
           CAST(date_trunc('month', trade_date) AS DATE) AS trade_month_date,
           arg_min(close, trade_date) AS month_open, arg_max(close, trade_date) AS month_close,
           max(close) AS monthly_high, min(close) AS monthly_low
    FROM trends WHERE index_category IN ('sector', 'broad') GROUP BY ALL
),
sector_ret AS (
    SELECT *, CASE WHEN month_open > 0 THEN (month_close - month_open) / month_open * 100 END AS monthly_return_pct,
           CASE WHEN month_open > 0 THEN (monthly_high - monthly_low) / month_open * 100 END AS monthly_range_pct
    FROM sector_bars
),
bench_month AS (
    SELECT trade_month_date, max(monthly_return_pct) AS r FROM sector_ret
    WHERE index_name = {BENCHMARK_SQL} GROUP BY 1
),
sector_monthly AS (
    SELECT s.index_name, s.index_category, s.trade_year, s.trade_month, s.trade_month_date, s.month_open,
           s.month_close, s.monthly_high, s.monthly_low, s.monthly_return_pct, s.monthly_range_pct,
           b.r AS benchmark_monthly_return, s.monthly_return_pct - b.r AS relative_strength,
           CAST(dense_rank() OVER (PARTITION BY s.trade_month_date ORDER BY s.monthly_return_pct DESC) AS INTEGER)
               AS sector_rank_in_month
    FROM sector_ret s LEFT JOIN bench_month b ON b.trade_month_date = s.trade_month_date
),
perf_base AS (
    SELECT *,
           avg(relative_strength) OVER (PARTITION BY index_name ORDER BY trade_month_date
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_rs_3m,
           avg(relative_strength) OVER (PARTITION BY index_name ORDER BY trade_month_date
               ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rolling_rs_6m
    FROM sector_monthly
),
perf AS (
    SELECT *, CASE WHEN rolling_rs_3m IS NULL OR monthly_return_pct IS NULL THEN NULL
                   WHEN rolling_rs_3m > 0 AND monthly_return_pct > 0 THEN 'leading'
                   WHEN rolling_rs_3m > 0 THEN 'deteriorating'
                   WHEN monthly_return_pct > 0 THEN 'recovering' ELSE 'lagging' END AS momentum_signal
    FROM perf_base
)"""

SECTOR_CTE = TRENDS_CTE + "," + _SECTOR_PARTS

INDEX_DAILY_UNIFIED_SQL = f"WITH {UNIFIED_CTE} SELECT * FROM unified"

VIX_DAILY_CLEAN_SQL = f"WITH {VIX_CTE} SELECT * FROM vix_clean"

INDEX_TRENDS_DAILY_SQL = f"WITH {TRENDS_CTE} SELECT * FROM trends"

INDEX_MONTHLY_TRENDS_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM monthly"

INDEX_YEARLY_TRENDS_SQL = f"""WITH {MONTHLY_CTE},
years AS (
    SELECT index_name, index_category, trade_year, count(*) AS total_months,
           CAST(sum(total_trading_days) AS BIGINT) AS total_trading_days,
           sum(monthly_return_pct) AS annual_return_pct, max(monthly_return_pct) AS max_monthly_return,
           min(monthly_return_pct) AS min_monthly_return, avg(monthly_return_pct) AS avg_monthly_return,
           avg(avg_pe) AS avg_pe, avg(avg_pb) AS avg_pb, min(trade_month_date) AS year_start_date
    FROM monthly GROUP BY ALL
)
SELECT y.*, y.annual_return_pct - p.annual_return_pct AS return_yoy_pct
FROM years y LEFT JOIN years p ON p.index_name = y.index_name AND p.index_category = y.index_category
     AND p.trade_year = y.trade_year - 1"""

YTD_RETURNS_SQL = f"WITH {YTD_CTE} SELECT * FROM ytd"

TRENDS_EXEC_SUMMARY_SQL = f"""WITH {YTD_CTE},
best AS (SELECT index_name, ytd_return_pct FROM ytd WHERE ytd_return_pct IS NOT NULL
         ORDER BY ytd_return_pct DESC, index_name LIMIT 1),
worst AS (SELECT index_name, ytd_return_pct FROM ytd WHERE ytd_return_pct IS NOT NULL
          ORDER BY ytd_return_pct ASC, index_name LIMIT 1),
bench AS (SELECT latest_pe, latest_pb FROM ytd WHERE index_name = {BENCHMARK_SQL})
SELECT (SELECT max(trade_date) FROM trends) AS data_through_date,
       (SELECT count(DISTINCT index_name) FROM trends) AS total_indices,
       (SELECT index_name FROM best) AS best_ytd_index, (SELECT ytd_return_pct FROM best) AS best_ytd_return_pct,
       (SELECT index_name FROM worst) AS worst_ytd_index, (SELECT ytd_return_pct FROM worst) AS worst_ytd_return_pct,
       (SELECT max(latest_pe) FROM bench) AS benchmark_latest_pe,
       (SELECT max(latest_pb) FROM bench) AS benchmark_latest_pb"""

INDEX_VOLATILITY_DAILY_SQL = f"WITH {VOL_CTE} SELECT * FROM vol"

VOLATILITY_MONTHLY_SUMMARY_SQL = f"""WITH {VOL_CTE},
vol_m AS (SELECT *, CAST(date_trunc('month', trade_date) AS DATE) AS trade_month_date FROM vol),
vm AS (
    SELECT index_name, index_category, trade_month_date,
           avg(high_low_spread_pct) AS avg_high_low_spread_pct, avg(true_range) AS avg_true_range,
           stddev_samp(daily_return_pct) AS monthly_vol_stdev,
           sum(coalesce(daily_return_pct, 0)) AS monthly_return_pct,
           min(drawdown_pct) AS max_drawdown_in_month, avg(vix_close) AS avg_vix_in_month
    FROM vol_m GROUP BY ALL
),
regime_counts AS (
    SELECT index_name, index_category, trade_month_date, vix_regime, count(*) AS n
    FROM vol_m WHERE vix_regime IS NOT NULL GROUP BY ALL
),
regimes AS (
    SELECT *, row_number() OVER (PARTITION BY index_name, index_category, trade_month_date
                                 ORDER BY n DESC, vix_regime) AS rn
    FROM regime_counts
),
thresholds AS (
    SELECT index_name, index_category, quantile_disc(monthly_vol_stdev, 0.9) AS t
    FROM vm WHERE monthly_vol_stdev IS NOT NULL GROUP BY ALL
)
SELECT vm.index_name, vm.index_category, vm.trade_month_date, vm.avg_high_low_spread_pct, vm.avg_true_range,
       vm.monthly_vol_stdev, vm.monthly_return_pct, vm.max_drawdown_in_month, vm.avg_vix_in_month,
       r.vix_regime AS dominant_vix_regime,
       CASE WHEN vm.monthly_vol_stdev IS NULL THEN NULL ELSE vm.monthly_vol_stdev > t.t END AS instability_flag
FROM vm
LEFT JOIN regimes r ON r.index_name = vm.index_name AND r.index_category = vm.index_category
     AND r.trade_month_date = vm.trade_month_date AND r.rn = 1
LEFT JOIN thresholds t ON t.index_name = vm.index_name AND t.index_category = vm.index_category"""

VOLATILITY_EXEC_SUMMARY_SQL = f"""WITH {VOL_CTE},
latest AS (SELECT max(trade_date) AS d FROM vol),
on_latest AS (SELECT v.* FROM vol v, latest WHERE v.trade_date = latest.d),
most AS (SELECT index_name FROM on_latest WHERE rolling_vol_21d IS NOT NULL
         ORDER BY rolling_vol_21d DESC, index_name LIMIT 1),
least AS (SELECT index_name FROM on_latest WHERE rolling_vol_21d IS NOT NULL
          ORDER BY rolling_vol_21d ASC, index_name LIMIT 1),
bench_now AS (SELECT rolling_vol_21d, vix_close, vix_regime FROM on_latest WHERE index_name = {BENCHMARK_SQL}
              ORDER BY vix_close DESC NULLS LAST LIMIT 1),
highest AS (SELECT vix_close, trade_date FROM vol WHERE vix_close IS NOT NULL
            ORDER BY vix_close DESC, trade_date ASC LIMIT 1)
SELECT (SELECT d FROM latest) AS data_through_date,
       (SELECT index_name FROM most) AS most_volatile_index_21d,
       (SELECT index_name FROM least) AS least_volatile_index_21d,
       (SELECT rolling_vol_21d FROM bench_now) AS benchmark_current_vol_21d,
       (SELECT vix_close FROM bench_now) AS current_vix_close,
       (SELECT vix_regime FROM bench_now) AS current_vix_regime,
       (SELECT vix_close FROM highest) AS highest_ever_vix,
       (SELECT trade_date FROM highest) AS highest_ever_vix_date,
       (SELECT min(drawdown_pct) FROM vol WHERE index_name = {BENCHMARK_SQL}) AS max_benchmark_drawdown_ever"""

SECTOR_MONTHLY_RETURNS_SQL = f"WITH {SECTOR_CTE} SELECT * FROM sector_monthly"

SECTOR_MONTHLY_PERFORMANCE_SQL = f"WITH {SECTOR_CTE} SELECT * FROM perf"

SECTOR_LEADERS_LAGGARDS_SQL = f"""WITH {SECTOR_CTE},
numbered AS (
    SELECT trade_month_date, index_name, monthly_return_pct, relative_strength, sector_rank_in_month,
           row_number() OVER (PARTITION BY trade_month_date ORDER BY monthly_return_pct DESC NULLS LAST, index_name) AS down,
           row_number() OVER (PARTITION BY trade_month_date ORDER BY monthly_return_pct ASC NULLS LAST, index_name) AS up
    FROM perf WHERE index_category = 'sector'
)
SELECT trade_month_date, 'leader_' || down AS position_label, index_name, monthly_return_pct,
       relative_strength, sector_rank_in_month FROM numbered WHERE down <= 3
UNION ALL
SELECT trade_month_date, 'laggard_' || up AS position_label, index_name, monthly_return_pct,
       relative_strength, sector_rank_in_month FROM numbered WHERE up <= 3"""

SECTOR_EXEC_SUMMARY_SQL = f"""WITH {SECTOR_CTE},
latest AS (SELECT max(trade_month_date) AS d FROM perf),
cur AS (SELECT p.* FROM perf p, latest WHERE p.index_category = 'sector' AND p.trade_month_date = latest.d),
leading_s AS (SELECT index_name FROM cur WHERE relative_strength IS NOT NULL
              ORDER BY relative_strength DESC, index_name LIMIT 1),
lagging_s AS (SELECT index_name FROM cur WHERE relative_strength IS NOT NULL
              ORDER BY relative_strength ASC, index_name LIMIT 1),
ytd_s AS (SELECT p.index_name, sum(p.monthly_return_pct) AS ytd FROM perf p, latest
          WHERE p.index_category = 'sector' AND year(p.trade_month_date) = year(latest.d) GROUP BY 1),
best AS (SELECT index_name, ytd FROM ytd_s WHERE ytd IS NOT NULL ORDER BY ytd DESC, index_name LIMIT 1),
worst AS (SELECT index_name, ytd FROM ytd_s WHERE ytd IS NOT NULL ORDER BY ytd ASC, index_name LIMIT 1)
SELECT (SELECT d FROM latest) AS data_through_date,
       (SELECT index_name FROM leading_s) AS current_leading_sector,
       (SELECT index_name FROM lagging_s) AS current_lagging_sector,
       (SELECT index_name FROM best) AS best_sector_ytd, (SELECT index_name FROM worst) AS worst_sector_ytd,
       (SELECT ytd FROM best) AS best_sector_ytd_return_pct, (SELECT ytd FROM worst) AS worst_sector_ytd_return_pct"""

FORECAST_FEATURES_DAILY_SQL = f"""WITH {TRENDS_CTE}, {VIX_CTE},
feat AS (
    SELECT trade_date, index_name, index_category, close, daily_return_pct,
           lag(daily_return_pct, 1) OVER (PARTITION BY index_name ORDER BY trade_date) AS lag_return_1d,
           lag(daily_return_pct, 5) OVER (PARTITION BY index_name ORDER BY trade_date) AS lag_return_5d,
           lag(daily_return_pct, 21) OVER (PARTITION BY index_name ORDER BY trade_date) AS lag_return_21d,
           avg(close) OVER (PARTITION BY index_name ORDER BY trade_date
               ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_mean_5d,
           avg(close) OVER (PARTITION BY index_name ORDER BY trade_date
               ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS rolling_mean_21d,
           stddev_samp(daily_return_pct) OVER (PARTITION BY index_name ORDER BY trade_date
               ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS rolling_vol_21d,
           stddev_samp(daily_return_pct) OVER (PARTITION BY index_name ORDER BY trade_date
               ROWS BETWEEN 62 PRECEDING AND CURRENT ROW) AS rolling_vol_63d,
           CASE WHEN prev_close > 0 THEN (high - low) / prev_close * 100 END AS high_low_spread_pct,
           trade_year, trade_month, trade_quarter, day_of_week, is_month_end, is_quarter_end,
           sin(2 * pi() * trade_month / 12) AS month_sin, cos(2 * pi() * trade_month / 12) AS month_cos,
           sin(2 * pi() * day_of_week / 5) AS dow_sin, cos(2 * pi() * day_of_week / 5) AS dow_cos,
           pe, pb, div_yield
    FROM trends
)
SELECT f.trade_date, f.index_name, f.index_category, f.close, f.daily_return_pct, f.lag_return_1d,
       f.lag_return_5d, f.lag_return_21d, f.rolling_mean_5d, f.rolling_mean_21d, f.rolling_vol_21d,
       f.rolling_vol_63d, f.high_low_spread_pct, f.trade_year, f.trade_month, f.trade_quarter, f.day_of_week,
       f.is_month_end, f.is_quarter_end, f.month_sin, f.month_cos, f.dow_sin, f.dow_cos,
       v.close AS vix_close, f.pe, f.pb, f.div_yield
FROM feat f LEFT JOIN vix_clean v ON v.trade_date = f.trade_date"""

RETURN_DISTRIBUTION_STATS_SQL = f"""WITH {TRENDS_CTE},
r AS (SELECT index_name, trade_year, daily_return_pct AS x FROM trends WHERE daily_return_pct IS NOT NULL),
mu AS (SELECT index_name, trade_year, avg(x) AS m FROM r GROUP BY ALL),
moments AS (
    SELECT r.index_name, r.trade_year, avg(power(r.x - mu.m, 2)) AS m2, avg(power(r.x - mu.m, 3)) AS m3,
           avg(power(r.x - mu.m, 4)) AS m4
    FROM r JOIN mu ON mu.index_name = r.index_name AND mu.trade_year = r.trade_year GROUP BY ALL
),
stats AS (
    SELECT index_name, trade_year, count(*) AS n_trading_days, avg(x) AS mean_daily_return,
           stddev_samp(x) AS stddev_daily_return, avg(CASE WHEN x > 0 THEN 1.0 ELSE 0.0 END) AS pct_positive_days,
           max(x) AS max_daily_return, min(x) AS min_daily_return,
           quantile_disc(x, 0.05) AS percentile_5th, quantile_disc(x, 0.25) AS percentile_25th,
           quantile_disc(x, 0.75) AS percentile_75th, quantile_disc(x, 0.95) AS percentile_95th
    FROM r GROUP BY ALL
)
SELECT s.index_name, s.trade_year, s.n_trading_days, s.mean_daily_return, s.stddev_daily_return,
       CASE WHEN m.m2 = 0 OR s.n_trading_days = 1 THEN NULL ELSE m.m3 / power(m.m2, 1.5) END AS skewness_daily_return,
       CASE WHEN m.m2 = 0 OR s.n_trading_days = 1 THEN NULL ELSE m.m4 / (m.m2 * m.m2) - 3 END AS kurtosis_daily_return,
       s.pct_positive_days, s.max_daily_return, s.min_daily_return, s.percentile_5th, s.percentile_25th,
       s.percentile_75th, s.percentile_95th,
       CASE WHEN s.stddev_daily_return > 0 THEN s.mean_daily_return / s.stddev_daily_return * sqrt(252) END AS sharpe_proxy
FROM stats s JOIN moments m ON m.index_name = s.index_name AND m.trade_year = s.trade_year"""

DQ_WARN_REPORT_SQL = f"""WITH {VOL_CTE}, {_SECTOR_PARTS}
SELECT 'vix_daily_clean' AS table_name, 'vix_range' AS rule_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(close BETWEEN 8 AND 100, false)) AS rows_failed FROM vix_clean
UNION ALL
SELECT 'index_daily_unified', 'ohlc_sanity', count(*),
       count(*) FILTER (WHERE NOT coalesce(is_zero_ohlc OR (high >= low AND high >= close AND low <= close), false))
FROM unified
UNION ALL
SELECT 'index_trends_daily', 'return_range', count(*),
       count(*) FILTER (WHERE NOT coalesce(daily_return_pct IS NULL OR daily_return_pct BETWEEN -30 AND 30, false))
FROM trends
UNION ALL
SELECT 'index_volatility_daily', 'true_range_non_negative', count(*),
       count(*) FILTER (WHERE NOT coalesce(true_range IS NULL OR true_range >= 0, false)) FROM vol
UNION ALL
SELECT 'sector_monthly_returns', 'monthly_return_range', count(*),
       count(*) FILTER (WHERE NOT coalesce(monthly_return_pct IS NULL OR monthly_return_pct BETWEEN -60 AND 60, false))
FROM sector_monthly"""

MARKET_BRONZE_INGEST_SQL = """
SELECT source_file, Date, Open, High, Low, Close, Volume, Turnover, PE, PB, DivYield,
       CAST(NULL AS DOUBLE) AS Previous, CAST(NULL AS DOUBLE) AS Change, CAST(NULL AS DOUBLE) AS PctChange
FROM index_bars WHERE Date IS NOT NULL AND Close > 0
  AND source_file IN (SELECT source_file FROM index_registry)
UNION ALL
SELECT 'VOL_INDEX.csv', Date, Open, High, Low, Close, NULL, NULL, NULL, NULL, NULL, Previous, Change, PctChange
FROM vol_index_bars WHERE Date IS NOT NULL AND Close > 0"""

ORACLES = {
    "index_daily_unified": INDEX_DAILY_UNIFIED_SQL,
    "vix_daily_clean": VIX_DAILY_CLEAN_SQL,
    "index_trends_daily": INDEX_TRENDS_DAILY_SQL,
    "index_monthly_trends": INDEX_MONTHLY_TRENDS_SQL,
    "index_yearly_trends": INDEX_YEARLY_TRENDS_SQL,
    "ytd_returns": YTD_RETURNS_SQL,
    "trends_exec_summary": TRENDS_EXEC_SUMMARY_SQL,
    "index_volatility_daily": INDEX_VOLATILITY_DAILY_SQL,
    "volatility_monthly_summary": VOLATILITY_MONTHLY_SUMMARY_SQL,
    "volatility_exec_summary": VOLATILITY_EXEC_SUMMARY_SQL,
    "sector_monthly_returns": SECTOR_MONTHLY_RETURNS_SQL,
    "sector_monthly_performance": SECTOR_MONTHLY_PERFORMANCE_SQL,
    "sector_leaders_laggards": SECTOR_LEADERS_LAGGARDS_SQL,
    "sector_exec_summary": SECTOR_EXEC_SUMMARY_SQL,
    "forecast_features_daily": FORECAST_FEATURES_DAILY_SQL,
    "return_distribution_stats": RETURN_DISTRIBUTION_STATS_SQL,
    "dq_warn_report": DQ_WARN_REPORT_SQL,
    "market_bronze_ingest": MARKET_BRONZE_INGEST_SQL,
    "table_write_readback": INDEX_DAILY_UNIFIED_SQL,
    "bars_stream_ingest": INDEX_DAILY_UNIFIED_SQL,
}

INDEX_DRAWDOWN_EPISODES_SQL = f"""WITH {TRENDS_CTE},
numbered AS (
    SELECT index_name, index_category, trade_date, close,
           close >= max(close) OVER (PARTITION BY index_name ORDER BY trade_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS is_high
    FROM trends
),
numbered2 AS (
    SELECT *, sum(CASE WHEN is_high THEN 1 ELSE 0 END) OVER (PARTITION BY index_name ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
    FROM numbered
),
peaks AS (SELECT index_name, episode_no, trade_date AS peak_date, close AS peak_close FROM numbered2 WHERE is_high),
lows AS (
    SELECT index_name, episode_no, min(trade_date) AS start_date, min(close) AS trough_close, count(*) AS trading_days_below
    FROM numbered2 WHERE NOT is_high GROUP BY 1, 2
),
troughs AS (
    SELECT n.index_name, n.episode_no, min(n.trade_date) AS trough_date
    FROM numbered2 n JOIN lows l ON l.index_name = n.index_name AND l.episode_no = n.episode_no
    WHERE NOT n.is_high AND n.close = l.trough_close GROUP BY 1, 2
)
SELECT p.index_name, c.index_category, CAST(p.episode_no AS BIGINT) AS episode_no, p.peak_date, p.peak_close,
       l.start_date, t.trough_date, l.trough_close,
       (l.trough_close - p.peak_close) / p.peak_close * 100 AS max_drawdown_pct, l.trading_days_below,
       (SELECT min(n.peak_date) FROM peaks n WHERE n.index_name = p.index_name AND n.episode_no = p.episode_no + 1)
           AS recovery_date
FROM peaks p
JOIN lows l ON l.index_name = p.index_name AND l.episode_no = p.episode_no
JOIN troughs t ON t.index_name = p.index_name AND t.episode_no = p.episode_no
JOIN (SELECT DISTINCT index_name, index_category FROM trends) c ON c.index_name = p.index_name
WHERE (l.trough_close - p.peak_close) / p.peak_close * 100 <= -5.0"""

SECTOR_BREADTH_DAILY_SQL = f"""WITH {TRENDS_CTE},
s AS (
    SELECT trade_date, close,
           avg(close) OVER (PARTITION BY index_name ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS m
    FROM trends WHERE index_category = 'sector'
)
SELECT trade_date, count(*) AS sector_count, count(*) FILTER (WHERE close > m) AS above_mean_count,
       count(*) FILTER (WHERE close > m) * 100.0 / count(*) AS breadth_pct
FROM s GROUP BY 1"""

ORACLES["index_drawdown_episodes"] = INDEX_DRAWDOWN_EPISODES_SQL
ORACLES["sector_breadth_daily"] = SECTOR_BREADTH_DAILY_SQL
