-- The usable tables of each report by extractor, and the extractor that is used.
SELECT
    source_file,
    count(*) FILTER (body > 0 AND extractor = 'primary') AS primary_tables,
    count(*) FILTER (body > 0 AND extractor = 'fallback') AS fallback_tables,
    count(*) FILTER (body = 0) AS skipped_tables,
    CASE WHEN primary_tables > 0 THEN 'primary' WHEN fallback_tables > 0 THEN 'fallback' ELSE 'none'
    END AS chosen,
    CASE chosen
        WHEN 'primary' THEN sum(body) FILTER (extractor = 'primary')
        WHEN 'fallback' THEN sum(body) FILTER (extractor = 'fallback')
        ELSE 0
    END::BIGINT AS data_rows
FROM (SELECT DISTINCT *, greatest(len(table_rows) - 1, 0) AS body FROM report_tables)
WHERE ends_with(source_file, '.pdf')
GROUP BY source_file
