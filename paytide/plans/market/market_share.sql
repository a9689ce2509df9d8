-- Each tracked system's share of its market's month.
SELECT
    market_id, report_month, payment_system, volume_mn, value_cr,
    coalesce(sum(volume_mn) OVER peers, 0)::DECIMAL(22, 2) AS total_volume_mn,
    coalesce(sum(value_cr) OVER peers, 0)::DECIMAL(25, 2) AS total_value_cr,
    round_even(volume_mn::DOUBLE / nullif(total_volume_mn, 0) * 100 * 100, 0) / 100
        AS share_of_volume_pct,
    round_even(value_cr::DOUBLE / nullif(total_value_cr, 0) * 100 * 100, 0) / 100
        AS share_of_value_pct
FROM system_figures
WHERE report_month IS NOT NULL
    AND payment_system IN ('UPI', 'IMPS', 'NEFT', 'RTGS', 'Credit_Card', 'Debit_Card')
WINDOW peers AS (PARTITION BY market_id, report_month)
