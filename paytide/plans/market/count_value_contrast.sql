-- Each system's country-wide shares and average ticket per financial year.
-- uses: market_share dim_date
SELECT
    financial_year, payment_system, volume_mn, value_cr,
    volume_mn::DOUBLE / nullif(sum(volume_mn) OVER fiscal, 0) * 100 AS share_of_volume_pct,
    value_cr::DOUBLE / nullif(sum(value_cr) OVER fiscal, 0) * 100 AS share_of_value_pct,
    avg_txn_value_rs
FROM (
    SELECT
        financial_year, payment_system, sum(volume_mn)::DECIMAL(22, 2) AS volume_mn,
        sum(value_cr)::DECIMAL(25, 2) AS value_cr,
        (sum(value_cr) FILTER (volume_mn IS NOT NULL))::DOUBLE * 10
            / nullif(sum(volume_mn) FILTER (value_cr IS NOT NULL), 0) AS avg_txn_value_rs
    FROM market_share
    JOIN dim_date USING (report_month)
    GROUP BY financial_year, payment_system
)
WINDOW fiscal AS (PARTITION BY financial_year)
