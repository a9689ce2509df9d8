-- Each landed file under every kind of report that its name matches.
-- uses: report_patterns
SELECT
    file_path, market_id, parse_filename(file_path, 'forward_slash') AS file_name,
    coalesce(kind, 'ignored') AS report_kind, pattern_rank,
    coalesce(octet_length(content), 0) AS size_bytes
FROM workbook_files
LEFT JOIN report_patterns ON parse_filename(file_path, 'forward_slash') GLOB pattern
