-- Where each label sits in each month's indicator workbooks.
-- uses: dated_indicator_files report_rows tracked_systems
SELECT
    report_month, label, count(*) AS file_count,
    count(*) FILTER (place <= 60) AS files_found,
    count(*) FILTER (place > 60) AS files_too_low,
    count(*) FILTER (place IS NULL) AS files_missing,
    min(place) AS min_row_no, max(place) AS max_row_no
FROM (
    SELECT *, unnest((SELECT list(label) FROM tracked_systems)) AS label FROM dated_indicator_files
)
LEFT JOIN (
    SELECT file_path, texts[2] AS label, min(row_no) AS place
    FROM report_rows
    WHERE is_active
    GROUP BY ALL
) USING (file_path, label)
GROUP BY ALL
