WITH series AS (
    SELECT *,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(report_date AS DATE) END AS report_day
    FROM usa_county_wise
    WHERE county IS NOT NULL AND state_name IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state_name, county, report_day ORDER BY loaded_at DESC, row_ord) = 1
), changes AS (
    SELECT today.state_name, today.county, today.report_day, today.confirmed,
           today.confirmed - yesterday.confirmed AS new_cases
    FROM series today
    LEFT JOIN series yesterday ON yesterday.state_name = today.state_name AND yesterday.county = today.county
                              AND yesterday.report_day = today.report_day - 1
)
SELECT *, avg(new_cases) OVER last_week AS avg_7d, CAST(count(new_cases) OVER last_week AS INT) AS days_in_avg
FROM changes
WINDOW last_week AS (PARTITION BY state_name, county ORDER BY report_day RANGE INTERVAL 6 DAYS PRECEDING)
