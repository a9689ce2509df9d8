-- Six systems with shares from the first indicator workbook of each market and month.
-- uses: dated_indicator_files extract_labelled_rows tracked_systems
WITH winners AS (
    SELECT *
    FROM dated_indicator_files
    QUALIFY row_number() OVER (
        PARTITION BY market_id, report_month ORDER BY pattern_rank, file_path
    ) = 1
),
panel AS (
    SELECT
        *,
        nullif(sum(volume_mn::DECIMAL(38, 2)) OVER (PARTITION BY file_path), 0) AS total_volume,
        nullif(sum(value_cr::DECIMAL(38, 2)) OVER (PARTITION BY file_path), 0) AS total_value
    FROM (
        SELECT *, unnest((SELECT list(payment_system) FROM tracked_systems)) AS payment_system
        FROM winners
    )
    LEFT JOIN (SELECT * FROM extract_labelled_rows WHERE is_last)
        USING (file_path, market_id, payment_system)
)
SELECT
    market_id, report_month, month_label, payment_system, volume_mn, value_cr,
    round_even(volume_mn / total_volume * 100 * 100, 0) / 100 AS share_of_volume_pct,
    round_even(value_cr / total_value * 100 * 100, 0) / 100 AS share_of_value_pct
FROM panel
