-- The distinct sheet rows of reports, with every cell also trimmed and read as a number.
-- uses: report_patterns
SELECT DISTINCT
    sheet_rows.*, kind, pattern_rank,
    [regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR cell IN cells]
        AS texts,
    [
        if(isfinite(TRY_CAST(bare AS DOUBLE)) AND bare ~ '[-+.0-9eE]+', bare::DOUBLE, NULL)
        FOR bare IN [regexp_replace(cell, '[,₹\s\v\x85\pZ]', '', 'g') FOR cell IN cells]
    ] AS numbers
FROM sheet_rows
JOIN report_patterns ON parse_filename(file_path, 'forward_slash') GLOB pattern
