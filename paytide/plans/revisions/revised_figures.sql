-- The monthly figures once the latest revision of each month has been applied.
WITH winners AS (
    SELECT *
    FROM monthly_revisions
    WHERE report_month IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, report_month ORDER BY received_at DESC, revision_id DESC
    ) = 1
)
SELECT * FROM monthly_figures ANTI JOIN winners USING (market_id, report_month)
UNION ALL BY NAME
SELECT * EXCLUDE (is_withdrawn) FROM winners WHERE NOT is_withdrawn
