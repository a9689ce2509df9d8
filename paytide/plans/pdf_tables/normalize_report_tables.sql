-- One row per data cell. Lists that are unnested side by side are padded to the longer one.
-- uses: kept_table_rows
SELECT
    source_file, table_name, page_number, table_index, row_no,
    unnest(range(greatest(len(header), len(cells))))::INT AS column_no,
    unnest(header) AS column_name, unnest(cells) AS cell_value
FROM kept_table_rows
