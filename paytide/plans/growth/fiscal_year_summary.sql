-- Totals per market and financial year. Growth is rounded in whole numbers, so ties are exact.
-- uses: series_metrics
WITH years AS (
    SELECT
        market_id, financial_year, count(*) AS months_count,
        sum(volume_mn)::DECIMAL(22, 2) AS total_volume_mn,
        sum(value_cr)::DECIMAL(25, 2) AS total_value_cr,
        avg(volume_mn)::DOUBLE AS avg_monthly_volume,
        max(volume_mn) AS peak_volume_mn,
        min(volume_mn) AS trough_volume_mn,
        max(volume_mn) - min(volume_mn) AS volume_range_mn,
        avg(avg_txn_value_rs) AS avg_txn_value_rs,
        max(banks_live) AS max_banks_live,
        (sum(volume_mn) * 100)::HUGEINT AS total
    FROM series_metrics
    GROUP BY market_id, financial_year
)
SELECT
    * EXCLUDE (total, base),
    sign(total - base) * sign(base)
        * ((20000 * abs(total - base) + abs(base)) // (2 * abs(base))) / 100
        AS fyoy_volume_growth_pct
FROM (
    SELECT *, nullif(lag(total) OVER (PARTITION BY market_id ORDER BY financial_year), 0) AS base
    FROM years
)
