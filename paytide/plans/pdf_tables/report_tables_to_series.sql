-- The dated rows of tables that have a month, a volume and a value column.
-- uses: kept_table_rows
WITH typed AS (
    SELECT
        *,
        [regexp_extract(lower(title), '^[\s\v\x85\pZ]*(month|volume|value)', 1) FOR title IN header]
            AS roles,
        [regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR cell IN cells]
            AS texts,
        [
            if(isfinite(TRY_CAST(bare AS DOUBLE)) AND bare ~ '[-+.0-9eE]+', bare::DOUBLE, NULL)
            FOR bare IN [regexp_replace(cell, '[,₹\s\v\x85\pZ]', '', 'g') FOR cell IN cells]
        ] AS numbers
    FROM kept_table_rows
)
SELECT
    source_file, table_name, row_no,
    try_strptime(texts[list_position(roles, 'month')], '%B-%Y')::DATE AS report_month,
    numbers[list_position(roles, 'volume')] AS volume_mn,
    numbers[list_position(roles, 'value')] AS value_cr
FROM typed
WHERE list_has_all(roles, ['month', 'volume', 'value'])
    AND regexp_full_match(texts[list_position(roles, 'month')], '[A-Za-z]+-\d{4}')
    AND report_month IS NOT NULL
