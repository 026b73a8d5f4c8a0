WITH series AS (
    SELECT *,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(report_date AS DATE) END AS report_day
    FROM full_grouped
    WHERE country_region IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_region, report_day ORDER BY loaded_at DESC, row_ord) = 1
)
SELECT earlier.country_region, CAST(later.report_day - earlier.report_day AS INT) AS lag_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT earlier.new_cases) = 1 OR count(DISTINCT later.new_deaths) = 1 THEN NULL
            WHEN abs(corr(earlier.new_cases, later.new_deaths)) < 1e-9 THEN 0
            ELSE corr(earlier.new_cases, later.new_deaths) END AS correlation
FROM series earlier
JOIN series later ON later.country_region = earlier.country_region
                 AND later.report_day - earlier.report_day BETWEEN 0 AND 28
WHERE earlier.new_cases IS NOT NULL AND later.new_deaths IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 14
