WITH series AS (
    SELECT *,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(report_date AS DATE) END AS report_day
    FROM full_grouped
    WHERE country_region IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_region, report_day ORDER BY loaded_at DESC, row_ord) = 1
), reports AS (
    SELECT * FROM series WHERE confirmed IS NOT NULL
), latest AS (
    SELECT * FROM reports QUALIFY report_day = max(report_day) OVER (PARTITION BY country_region)
)
SELECT latest.country_region, latest.report_day, latest.confirmed, latest.deaths,
       base.report_day AS base_day, base.confirmed AS base_confirmed,
       latest.confirmed - base.confirmed AS week_change,
       (latest.confirmed - base.confirmed) / nullif(base.confirmed, 0) * 100 AS week_change_pct
FROM latest
LEFT JOIN reports base ON base.country_region = latest.country_region AND base.report_day <= latest.report_day - 7
QUALIFY row_number() OVER (PARTITION BY latest.country_region ORDER BY base.report_day DESC) = 1
