-- UPI beside its rivals and the retail total.
-- uses: market_share_ranking
SELECT
    market_id, report_month, month_name, calendar_year,
    any_value(volume_mn) FILTER (system_name = 'UPI') AS upi_volume_mn,
    any_value(share_of_volume_pct) FILTER (system_name = 'UPI') AS upi_volume_share_pct,
    any_value(share_of_value_pct) FILTER (system_name = 'UPI') AS upi_value_share_pct,
    any_value(volume_mn) FILTER (system_name = 'NEFT') AS neft_volume_mn,
    any_value(volume_mn) FILTER (system_name = 'IMPS') AS imps_volume_mn,
    any_value(value_cr) FILTER (system_name = 'RTGS') AS rtgs_value_cr,
    sum(if(system_category = 'Retail', volume_mn, 0))::DECIMAL(22, 2) AS total_retail_volume_mn
FROM market_share_ranking
GROUP BY ALL
