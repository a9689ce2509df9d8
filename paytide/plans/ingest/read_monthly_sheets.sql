-- The typed data rows of monthly workbooks with their status.
-- uses: report_rows
SELECT
    file_path, market_id, row_no,
    CASE WHEN has_width AND regexp_full_match(texts[1], '[A-Za-z]+-\d{4}')
        THEN try_strptime(texts[1], '%B-%Y')::DATE
    END AS report_month,
    if(has_width AND numbers[2] = floor(numbers[2]), TRY_CAST(numbers[2] AS BIGINT), NULL)
        AS banks_live,
    if(has_width, numbers[3], NULL) AS volume_mn,
    if(has_width, numbers[4], NULL) AS value_cr,
    CASE
        WHEN NOT has_width THEN 'bad_width'
        WHEN report_month IS NULL THEN 'bad_month'
        WHEN numbers[2] IS NOT NULL AND banks_live IS NULL THEN 'bad_count'
        ELSE 'ok'
    END AS status
FROM (
    SELECT *, max(len(cells)) OVER (PARTITION BY file_path) = 4 AS has_width
    FROM report_rows
    WHERE kind = 'monthly' AND sheet_index = 0
)
WHERE row_no > 1
