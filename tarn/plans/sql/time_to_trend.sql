WITH sightings AS (
    SELECT *,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day
    FROM trending_videos
    WHERE video_id <> '#NAME?' AND trending_day IS NOT NULL
), debuts AS (
    SELECT *,
           CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                                     || '(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(publish_time AS TIMESTAMPTZ))) END AS published_at
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY country, video_id ORDER BY trending_day, row_ord) = 1
), waits AS (
    SELECT country, coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category_name,
           CAST(trending_day - CAST(published_at AS DATE) AS INT) AS wait
    FROM debuts v LEFT JOIN video_categories c USING (category_id)
    WHERE wait >= 0
)
SELECT country, category_name, count(*) AS videos, avg(wait) AS mean_days,
       list_sort(list(wait))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(wait))[(count(*) * 9 + 9) // 10] AS p90_days, max(wait) AS max_days
FROM waits
GROUP BY country, category_name
