-- The smoothed ticket size and its change since the first month, rounded in whole paise.
-- uses: series_metrics
SELECT
    market_id, report_month, financial_year, monthname(report_month) AS month_name,
    avg_txn_value_rs, volume_mn,
    sign(total) * ((2 * abs(total) + n) // (2 * n)) / 100 AS rolling_3m_avg_txn_value,
    sign(paise - base) * sign(base)
        * ((20000 * abs(paise - base) + abs(base)) // (2 * abs(base))) / 100
        AS pct_change_from_start
FROM (
    SELECT
        *,
        sum(paise) OVER (months ROWS 2 PRECEDING) AS total,
        nullif(count(paise) OVER (months ROWS 2 PRECEDING), 0) AS n,
        nullif(first_value(paise) OVER months, 0) AS base
    FROM (SELECT *, round(avg_txn_value_rs * 100)::HUGEINT AS paise FROM series_metrics)
    WINDOW months AS (PARTITION BY market_id ORDER BY report_month)
)
