-- The indicator workbooks whose first sheet names a month.
-- uses: report_rows
SELECT DISTINCT
    file_path, market_id, pattern_rank, sheet_name AS month_label,
    try_strptime(sheet_name, '%B %Y')::DATE AS report_month
FROM report_rows
WHERE kind = 'systems'
    AND sheet_index = 0
    AND regexp_full_match(sheet_name, '[A-Za-z]+ \d{4}')
    AND report_month IS NOT NULL
