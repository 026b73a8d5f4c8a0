WITH arrivals AS (
    SELECT 'full_grouped' AS table_name, loaded_at, report_date,
           row_number() OVER (PARTITION BY report_date, country_region ORDER BY loaded_at, row_ord) AS report_no
    FROM full_grouped
    UNION ALL
    SELECT 'covid_19_clean_complete', loaded_at, report_date,
           row_number() OVER (PARTITION BY report_date, country_region, province_state ORDER BY loaded_at, row_ord)
    FROM covid_19_clean_complete
    UNION ALL
    SELECT 'usa_county_wise', loaded_at, report_date,
           row_number() OVER (PARTITION BY county, state_name, report_date ORDER BY loaded_at, row_ord)
    FROM usa_county_wise
), dated AS (
    SELECT *, CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_day,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(report_date AS DATE) END AS report_day
    FROM arrivals
), delays AS (
    SELECT table_name, CAST(load_day - report_day AS INT) AS delay_days, count(*) AS row_count,
           count(*) FILTER (report_no = 1) AS first_reports
    FROM dated
    GROUP BY 1, 2
)
SELECT *, CASE WHEN delay_days IS NOT NULL
               THEN sum(row_count) OVER (alike ORDER BY delay_days) / sum(row_count) OVER alike * 100 END AS arrived_pct
FROM delays
WINDOW alike AS (PARTITION BY table_name, delay_days IS NULL)
