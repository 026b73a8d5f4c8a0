WITH series AS (
    SELECT *,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(report_date AS DATE) END AS report_day
    FROM full_grouped
    WHERE country_region IS NOT NULL AND report_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_region, report_day ORDER BY loaded_at DESC, row_ord) = 1
), reports AS (
    SELECT * FROM series WHERE new_cases IS NOT NULL
), compared AS (
    SELECT own.country_region, own.report_day, own.new_cases,
           CASE WHEN count(other.new_cases) >= 5 THEN median(CAST(other.new_cases AS DOUBLE)) END AS local_median
    FROM reports own
    LEFT JOIN reports other ON other.country_region = own.country_region
                           AND abs(other.report_day - own.report_day) BETWEEN 1 AND 7
    GROUP BY 1, 2, 3
)
SELECT *, if(new_cases < 0, 'correction', 'spike') AS finding
FROM compared
WHERE new_cases < 0 OR (new_cases >= 20 AND new_cases > 4 * local_median)
