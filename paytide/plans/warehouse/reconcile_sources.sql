-- The UPI figures of the two feeds, compared month by month.
SELECT
    market_id, report_month, monthly.volume_mn AS monthly_volume_mn,
    systems.volume_mn AS systems_volume_mn,
    systems.volume_mn - monthly.volume_mn AS volume_diff_mn,
    systems.value_cr - monthly.value_cr AS value_diff_cr,
    CASE
        WHEN systems.market_id IS NULL THEN 'only_monthly'
        WHEN monthly.market_id IS NULL THEN 'only_systems'
        WHEN volume_diff_mn <> 0 OR value_diff_cr <> 0 THEN 'differs'
        WHEN volume_diff_mn IS NULL OR value_diff_cr IS NULL THEN 'incomplete'
        ELSE 'match'
    END AS status
FROM monthly_figures AS monthly
FULL JOIN (
    SELECT * FROM system_figures WHERE payment_system = 'UPI' AND report_month IS NOT NULL
) AS systems USING (market_id, report_month)
