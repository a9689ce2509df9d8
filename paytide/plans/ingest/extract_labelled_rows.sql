-- The rows of indicator sheets that bear a system's label.
-- uses: report_rows tracked_systems
SELECT *, row_no = max(row_no) OVER (PARTITION BY file_path, payment_system) AS is_last
FROM (
    SELECT
        file_path, market_id, row_no,
        CASE
            WHEN system_category <> 'Card' THEN payment_system
            WHEN row_no = min(row_no) OVER (PARTITION BY file_path, system_category)
                THEN 'Credit_Card'
            ELSE 'Debit_Card'
        END AS payment_system,
        printf('%.2f', numbers[6] / 10)::DOUBLE AS volume_mn,
        printf('%.2f', numbers[10])::DOUBLE AS value_cr
    FROM report_rows
    JOIN tracked_systems ON label = texts[2]
    WHERE kind = 'systems' AND is_active AND row_no <= 60
)
