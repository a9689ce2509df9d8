-- The rows that differ once the first report of every new month has been added.
-- uses: series_metrics
WITH enlarged AS (
    SELECT *, 'recomputed' AS change_kind FROM monthly_figures
    UNION ALL BY NAME
    SELECT *, 'inserted' AS change_kind
    FROM monthly_revisions
    ANTI JOIN monthly_figures USING (market_id, report_month)
    WHERE report_month IS NOT NULL AND NOT is_withdrawn
    QUALIFY row_number() OVER (
        PARTITION BY market_id, report_month ORDER BY received_at, revision_id
    ) = 1
)
SELECT
    market_id, report_month, change_kind, banks_live, volume_mn, value_cr,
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
    FROM enlarged
    WINDOW months AS (PARTITION BY market_id ORDER BY report_month)
)
WINDOW months AS (PARTITION BY market_id ORDER BY report_month)
EXCEPT
SELECT market_id, report_month, 'recomputed', * EXCLUDE (market_id, report_month)
FROM series_metrics
