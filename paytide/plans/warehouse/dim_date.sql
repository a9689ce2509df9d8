-- The calendar of the months seen in either feed.
SELECT
    (row_number() OVER (ORDER BY report_month))::INT AS date_id,
    report_month,
    month(report_month)::SMALLINT AS month_num,
    monthname(report_month) AS month_name,
    quarter(shifted)::SMALLINT AS quarter,
    year(report_month)::SMALLINT AS calendar_year,
    printf('FY%d-%02d', year(shifted), (year(shifted) + 1) % 100) AS financial_year,
    month(shifted)::SMALLINT AS fy_month_num
FROM (
    SELECT report_month, report_month - INTERVAL 3 MONTH AS shifted
    FROM (SELECT report_month FROM monthly_figures UNION SELECT report_month FROM system_figures)
    WHERE report_month IS NOT NULL
)
