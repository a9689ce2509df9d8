-- Monthly figures with a running total and a rank inside each financial year.
-- uses: series_metrics
SELECT
    market_id, report_month, monthname(report_month) AS month_name,
    year(report_month)::INT AS calendar_year, financial_year, volume_mn, value_cr, banks_live,
    volume_mom_pct, value_mom_pct, avg_txn_value_rs, volume_yoy_pct,
    (sum(volume_mn) OVER (fiscal ORDER BY report_month))::DECIMAL(22, 2) AS fy_cumulative_volume_mn,
    (rank() OVER (fiscal ORDER BY volume_mn DESC NULLS FIRST))::INT AS volume_rank_in_fy
FROM series_metrics
WINDOW fiscal AS (PARTITION BY market_id, financial_year)
