WITH snapshots AS (
    SELECT *
    FROM (SELECT DISTINCT loaded_at AS moment FROM worldometer_data) JOIN worldometer_data ON loaded_at <= moment
    QUALIFY row_number() OVER (PARTITION BY moment, country_region ORDER BY loaded_at DESC, row_ord) = 1
)
SELECT make_timestamp(epoch_us(moment)) AS as_of, count(*) AS regions,
       CAST(sum(total_cases) AS BIGINT) AS total_cases,
       CAST(sum(total_deaths) AS BIGINT) AS total_deaths,
       CAST(sum(total_recovered) AS BIGINT) AS total_recovered,
       CAST(sum(active_cases) AS BIGINT) AS active_cases
FROM snapshots
GROUP BY moment
