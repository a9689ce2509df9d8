-- Z-scores of volume growth. In whole hundredths, z squared is exactly `above / below`, which
-- settles the flag and the rounding wherever doubles are too close to call.
-- uses: series_metrics
WITH growth AS (
    SELECT *, round(volume_mom_pct * 100)::HUGEINT AS x
    FROM series_metrics
    WHERE volume_mom_pct IS NOT NULL
),
moments AS (
    SELECT *, count(*) OVER market AS n, sum(x) OVER market AS s, sum(x * x) OVER market AS q
    FROM growth
    WINDOW market AS (PARTITION BY market_id)
),
scored AS (
    SELECT
        *,
        (n * x - s) * (n * x - s) * (n - 1) AS above,
        n * (n * q - s * s) AS below,
        100 * sqrt(above / nullif(below, 0)) AS size,
        2 * floor(size)::HUGEINT + 1 AS tie
    FROM moments
)
SELECT
    market_id, report_month, monthname(report_month) AS month_name,
    year(report_month)::INT AS calendar_year, volume_mn, volume_mom_pct,
    s / n / 100 AS avg_growth,
    sqrt(below / nullif(n * n * (n - 1), 0)) / 100 AS stddev_growth,
    sign(n * x - s) * CASE
        WHEN abs(size - tie / 2) > 1e-4 THEN round(size)
        ELSE floor(size) + (40000 * above >= tie * tie * below)::INT
    END / 100 + 0 AS z_score,
    CASE WHEN 4 * above > 9 * below THEN 'ANOMALY' ELSE 'NORMAL' END AS anomaly_flag
FROM scored
