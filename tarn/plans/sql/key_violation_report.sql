WITH variants AS (
    SELECT 'trending_videos' AS table_name, [country, video_id] AS key_values, copies
    FROM (SELECT * EXCLUDE (row_ord, loaded_at), count(*) AS copies FROM trending_videos GROUP BY ALL)
    UNION ALL
    SELECT 'worldometer_data', [country_region], copies
    FROM (SELECT * EXCLUDE (row_ord, loaded_at), count(*) AS copies FROM worldometer_data GROUP BY ALL)
    UNION ALL
    SELECT 'day_wise', [report_date], copies
    FROM (SELECT * EXCLUDE (row_ord, loaded_at), count(*) AS copies FROM day_wise GROUP BY ALL)
    UNION ALL
    SELECT 'full_grouped', [report_date, country_region], copies
    FROM (SELECT * EXCLUDE (row_ord, loaded_at), count(*) AS copies FROM full_grouped GROUP BY ALL)
    UNION ALL
    SELECT 'covid_19_clean_complete', [report_date, country_region, province_state], copies
    FROM (SELECT * EXCLUDE (row_ord, loaded_at), count(*) AS copies FROM covid_19_clean_complete GROUP BY ALL)
    UNION ALL
    SELECT 'usa_county_wise', [county, state_name, report_date], copies
    FROM (SELECT * EXCLUDE (row_ord, loaded_at), count(*) AS copies FROM usa_county_wise GROUP BY ALL)
), per_key AS (
    SELECT table_name, sum(copies) AS key_rows, count(*) AS variants,
           list_count(key_values) < len(key_values) AS has_null
    FROM variants
    GROUP BY table_name, key_values
), names(table_name) AS (
    VALUES ('trending_videos'), ('worldometer_data'), ('day_wise'), ('full_grouped'), ('covid_19_clean_complete'),
           ('usa_county_wise')
)
SELECT table_name, CAST(coalesce(sum(key_rows), 0) AS BIGINT) AS row_count, count(key_rows) AS distinct_keys,
       CAST(coalesce(sum(key_rows) FILTER (has_null), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (key_rows > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
       CAST(coalesce(max(key_rows), 0) AS BIGINT) AS max_key_rows
FROM names LEFT JOIN per_key USING (table_name)
GROUP BY table_name
