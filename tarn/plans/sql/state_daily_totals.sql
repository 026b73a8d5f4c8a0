WITH series AS (
    SELECT *,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(report_date AS DATE) END AS report_day
    FROM usa_county_wise
    WHERE county IS NOT NULL AND state_name IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_name, county, report_day ORDER BY loaded_at DESC, row_ord) = 1
), reports AS (
    SELECT *, lead(report_day) OVER (PARTITION BY state_name, county ORDER BY report_day) AS next_report
    FROM series
    WHERE confirmed IS NOT NULL
), calendar AS (
    SELECT DISTINCT report_day AS day FROM reports
)
SELECT state_name, day AS report_day, CAST(sum(confirmed) AS BIGINT) AS confirmed, count(*) AS counties,
       count(*) FILTER (reports.report_day < day) AS carried_counties
FROM reports JOIN calendar ON day >= reports.report_day AND day < coalesce(next_report, DATE 'infinity')
GROUP BY state_name, day
