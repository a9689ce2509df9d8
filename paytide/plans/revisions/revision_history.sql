-- Every state of each month that differs from the one before it.
WITH states AS (
    SELECT *, false AS is_withdrawn FROM monthly_figures
    UNION ALL BY NAME
    SELECT DISTINCT * REPLACE (
        if(is_withdrawn, NULL, banks_live) AS banks_live,
        if(is_withdrawn, NULL, volume_mn) AS volume_mn,
        if(is_withdrawn, NULL, value_cr) AS value_cr
    )
    FROM monthly_revisions
    WHERE report_month IS NOT NULL
),
changes AS (
    SELECT *
    FROM (SELECT *, struct_pack(is_withdrawn, banks_live, volume_mn, value_cr) AS held FROM states)
    QUALIFY held IS DISTINCT FROM lag(held) OVER (
        PARTITION BY market_id, report_month ORDER BY received_at NULLS FIRST, revision_id
    )
)
SELECT
    market_id, report_month, (row_number() OVER arrival)::INT AS version_no, revision_id,
    is_withdrawn, banks_live, volume_mn, value_cr, received_at AS valid_from,
    lead(received_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (
    PARTITION BY market_id, report_month ORDER BY received_at NULLS FIRST, revision_id
)
