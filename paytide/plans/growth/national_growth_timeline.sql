-- The growth timeline of all markets added together.
WITH country AS (
    SELECT
        report_month, count(*) AS market_count, sum(volume_mn)::DECIMAL(22, 2) AS volume_mn,
        sum(value_cr)::DECIMAL(25, 2) AS value_cr
    FROM monthly_figures
    GROUP BY report_month
),
filled AS (
    SELECT
        *,
        last_value(volume_mn::DOUBLE IGNORE NULLS) OVER months AS volume,
        last_value(value_cr::DOUBLE IGNORE NULLS) OVER months AS worth,
        year(report_month - INTERVAL 3 MONTH) AS start_year
    FROM country
    WINDOW months AS (ORDER BY report_month)
),
measured AS (
    SELECT
        *,
        round_even((volume / nullif(lag(volume) OVER months, 0) - 1) * 100 * 100, 0) / 100
            AS volume_mom_pct,
        round_even((worth / nullif(lag(worth) OVER months, 0) - 1) * 100 * 100, 0) / 100
            AS value_mom_pct,
        round_even(value_cr::DOUBLE * 10 / nullif(volume_mn, 0) * 100, 0) / 100 AS avg_txn_value_rs,
        round_even((volume / nullif(lag(volume, 12) OVER months, 0) - 1) * 100 * 100, 0) / 100
            AS volume_yoy_pct,
        printf('FY%d-%02d', start_year, (start_year + 1) % 100) AS financial_year
    FROM filled
    WINDOW months AS (ORDER BY report_month)
)
SELECT
    report_month, financial_year, market_count, volume_mn, value_cr, volume_mom_pct, value_mom_pct,
    avg_txn_value_rs, volume_yoy_pct,
    (sum(volume_mn) OVER (fiscal ORDER BY report_month))::DECIMAL(32, 2) AS fy_cumulative_volume_mn,
    (rank() OVER (fiscal ORDER BY volume_mn DESC NULLS FIRST))::INT AS volume_rank_in_fy
FROM measured
WINDOW fiscal AS (PARTITION BY financial_year)
