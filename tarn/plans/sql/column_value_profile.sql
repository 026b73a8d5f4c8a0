WITH texts AS (
    SELECT CAST(COLUMNS(* EXCLUDE (row_ord, loaded_at)) AS VARCHAR) FROM trending_videos
), counted AS (
    SELECT name AS column_name, value, count(*) AS uses FROM (UNPIVOT texts ON COLUMNS(*)) GROUP BY name, value
), ordered AS (
    SELECT column_name, value, uses, if(data_type = 'BIGINT', TRY_CAST(value AS BIGINT), NULL) AS number
    FROM information_schema.columns LEFT JOIN counted USING (column_name)
    WHERE table_name = 'trending_videos' AND column_name NOT IN ('row_ord', 'loaded_at')
)
SELECT column_name, count(value) AS distinct_count, first(value ORDER BY number, value) AS min_value,
       last(value ORDER BY number, value) AS max_value, first(value ORDER BY uses DESC, number, value) AS top_value,
       coalesce(max(uses), 0) AS top_count
FROM ordered
GROUP BY column_name
