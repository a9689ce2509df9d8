-- The five model features of each complete month.
-- uses: series_metrics
SELECT *
FROM (
    SELECT
        market_id, report_month, monthname(report_month) AS month_name,
        year(report_month)::INT AS calendar_year, financial_year,
        month(report_month - INTERVAL 3 MONTH)::INT AS fy_month_num, volume_mn, value_cr,
        volume_mom_pct, value_mom_pct, avg_txn_value_rs, banks_live,
        volume_mom_pct - value_mom_pct AS vol_val_divergence,
        (avg_txn_value_rs / nullif(lag(avg_txn_value_rs IGNORE NULLS) OVER months, 0) - 1) * 100
            AS avg_txn_delta,
        fy_month_num AS fy_position
    FROM series_metrics
    WHERE volume_mom_pct IS NOT NULL AND value_mom_pct IS NOT NULL
    WINDOW months AS (PARTITION BY market_id ORDER BY report_month)
)
WHERE COLUMNS(*) IS NOT NULL
