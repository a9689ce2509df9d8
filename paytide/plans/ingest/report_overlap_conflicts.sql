-- The months that are reported more than once.
-- uses: read_monthly_sheets
SELECT
    market_id, report_month, count(*) AS copies, count(DISTINCT file_path) AS file_count,
    count(DISTINCT (banks_live, volume_mn, value_cr)) AS versions,
    first(file_path ORDER BY file_path, row_no) AS kept_file_path,
    first(row_no ORDER BY file_path, row_no) AS kept_row_no,
    first(volume_mn ORDER BY file_path, row_no) AS kept_volume_mn,
    min(volume_mn) AS min_volume_mn, max(volume_mn) AS max_volume_mn
FROM read_monthly_sheets
WHERE status = 'ok'
GROUP BY market_id, report_month
HAVING copies > 1
