WITH regions AS (
    SELECT country_region AS label, total_cases AS cases, total_deaths AS deaths, total_recovered AS recovered,
           population
    FROM worldometer_data
    QUALIFY row_number() OVER (PARTITION BY country_region ORDER BY loaded_at DESC, row_ord) = 1
)
SELECT 'daily' AS panel, report_date AS label, new_cases AS cases, new_deaths AS deaths, new_recovered AS recovered,
       CAST(NULL AS DOUBLE) AS cases_pct, CAST(NULL AS DOUBLE) AS recovery_pct, CAST(NULL AS DOUBLE) AS death_pct
FROM day_wise
QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY loaded_at DESC, row_ord) = 1
UNION ALL
SELECT 'totals', NULL, CAST(sum(cases) AS BIGINT), CAST(sum(deaths) AS BIGINT), CAST(sum(recovered) AS BIGINT),
       NULL, NULL, NULL
FROM regions
UNION ALL (
    SELECT 'countries', label, cases, deaths, recovered, cases / nullif(population, 0) * 100, NULL, NULL
    FROM regions
    WHERE label <> 'World'
    ORDER BY cases DESC NULLS LAST, label
    LIMIT 20
)
UNION ALL (
    SELECT 'rates', label, cases, deaths, recovered, NULL, recovered / cases * 100, deaths / cases * 100
    FROM regions
    WHERE cases > 1000
    ORDER BY cases DESC, label NULLS LAST
    LIMIT 20
)
