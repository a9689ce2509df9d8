-- The data rows of each report's chosen tables, beside their table's name and header.
-- uses: extractor_fallback_audit
SELECT
    source_file, table_name, page_number, table_index, table_rows[1] AS header,
    generate_subscripts(table_rows[2:], 1)::INT AS row_no, unnest(table_rows[2:]) AS cells
FROM (
    SELECT
        *,
        lower(replace(replace(source_file, '.pdf', ''), ' ', '_')) || '_table_' || (
            row_number() OVER (PARTITION BY source_file ORDER BY page_number NULLS FIRST, table_index)
            - 1
        ) AS table_name
    FROM (SELECT DISTINCT * FROM report_tables)
    JOIN extractor_fallback_audit USING (source_file)
    WHERE extractor = chosen AND chosen <> 'none' AND len(table_rows) > 1
)
