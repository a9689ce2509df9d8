-- Growth quartiles at each point of the financial year, with and without a known event.
-- uses: zscore_anomalies
SELECT
    month(report_month - INTERVAL 3 MONTH)::INT AS fy_month_num,
    context IS NOT NULL AS has_known_event,
    count(*) AS row_count,
    quantile_cont(volume_mom_pct, 0.25) AS growth_p25,
    quantile_cont(volume_mom_pct, 0.5) AS growth_median,
    quantile_cont(volume_mom_pct, 0.75) AS growth_p75,
    count(*) FILTER (anomaly_flag = 'ANOMALY' AND volume_mom_pct > 0) AS spike_count,
    count(*) FILTER (anomaly_flag = 'ANOMALY' AND volume_mom_pct <= 0) AS dip_count
FROM zscore_anomalies
LEFT JOIN known_events USING (report_month)
GROUP BY ALL
