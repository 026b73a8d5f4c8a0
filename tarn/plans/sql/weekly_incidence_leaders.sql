WITH series AS (
    SELECT *,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(report_date AS DATE) END AS report_day
    FROM full_grouped
    WHERE country_region IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_region, report_day ORDER BY loaded_at DESC, row_ord) = 1
), regions AS (
    SELECT country_region, population FROM worldometer_data
    QUALIFY row_number() OVER (PARTITION BY country_region ORDER BY loaded_at DESC, row_ord) = 1
), weeks AS (
    SELECT CAST(date_trunc('week', report_day) AS DATE) AS week_start, country_region, population,
           CAST(sum(new_cases) AS BIGINT) AS cases, CAST(count(*) AS INT) AS days_reported,
           sum(new_cases) * 100000 / population AS cases_per_100k
    FROM series JOIN regions USING (country_region)
    WHERE country_region <> 'World' AND population > 0 AND new_cases IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY cases_per_100k DESC, country_region) AS INT) AS rank,
       country_region, cases AS new_cases, days_reported, population, cases_per_100k
FROM weeks
QUALIFY rank <= 20
