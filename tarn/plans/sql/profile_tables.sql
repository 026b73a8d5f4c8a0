WITH counts AS (
    SELECT 'trending_videos' AS table_name, * FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM trending_videos) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'worldometer_data', * FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM worldometer_data) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'day_wise', * FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM day_wise) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'full_grouped', * FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM full_grouped) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'covid_19_clean_complete', * FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM (
            SELECT * REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon)
            FROM covid_19_clean_complete
        )) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'usa_county_wise', * FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM (
            SELECT * REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon)
            FROM usa_county_wise
        )) ON COLUMNS(*)
    )
)
SELECT counts.table_name, column_name, CAST(ordinal_position AS INT) AS column_no,
       replace(split_part(lower(data_type), ' ', 1), 'varchar', 'string') AS data_type,
       max(value) OVER whole_table AS row_count, max(value) OVER whole_table - value AS null_count
FROM counts JOIN information_schema.columns described ON described.table_name = counts.table_name AND column_name = name
WINDOW whole_table AS (PARTITION BY counts.table_name)
