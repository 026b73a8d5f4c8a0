WITH current_provinces AS (
    SELECT * FROM covid_19_clean_complete
    QUALIFY row_number() OVER (
        PARTITION BY report_date, country_region, province_state ORDER BY loaded_at DESC, row_ord
    ) = 1
), summed AS (
    SELECT report_date, country_region, count(*) AS n, CAST(sum(confirmed) AS BIGINT) AS confirmed
    FROM current_provinces
    GROUP BY report_date, country_region
), stated AS (
    SELECT * FROM full_grouped
    QUALIFY row_number() OVER (PARTITION BY report_date, country_region ORDER BY loaded_at DESC, row_ord) = 1
)
SELECT coalesce(summed.report_date, stated.report_date) AS report_date,
       coalesce(summed.country_region, stated.country_region) AS country_region,
       CASE WHEN n IS NULL THEN 'no_provinces' WHEN row_ord IS NULL THEN 'no_region' ELSE 'mismatch' END AS finding,
       coalesce(n, 0) AS provinces, summed.confirmed AS province_confirmed, stated.confirmed AS region_confirmed,
       summed.confirmed - stated.confirmed AS difference
FROM summed
FULL JOIN stated ON summed.report_date IS NOT DISTINCT FROM stated.report_date
                AND summed.country_region IS NOT DISTINCT FROM stated.country_region
WHERE n IS NULL OR row_ord IS NULL OR summed.confirmed IS DISTINCT FROM stated.confirmed
