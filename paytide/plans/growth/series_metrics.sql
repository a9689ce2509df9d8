-- Growth, ticket size and financial year of each market's monthly figures.
SELECT
    market_id, report_month, banks_live, volume_mn, value_cr,
    round_even((volume / nullif(lag(volume) OVER months, 0) - 1) * 100 * 100, 0) / 100
        AS volume_mom_pct,
    round_even((worth / nullif(lag(worth) OVER months, 0) - 1) * 100 * 100, 0) / 100
        AS value_mom_pct,
    round_even(value_cr::DOUBLE * 10 / nullif(volume_mn, 0) * 100, 0) / 100 AS avg_txn_value_rs,
    round_even((volume / nullif(lag(volume, 12) OVER months, 0) - 1) * 100 * 100, 0) / 100
        AS volume_yoy_pct,
    printf('FY%d-%02d', start_year, (start_year + 1) % 100) AS financial_year
FROM (
    SELECT
        *,
        last_value(volume_mn::DOUBLE IGNORE NULLS) OVER months AS volume,
        last_value(value_cr::DOUBLE IGNORE NULLS) OVER months AS worth,
        year(report_month - INTERVAL 3 MONTH) AS start_year
    FROM monthly_figures
    WINDOW months AS (PARTITION BY market_id ORDER BY report_month)
)
WINDOW months AS (PARTITION BY market_id ORDER BY report_month)
