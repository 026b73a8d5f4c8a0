WITH spread AS (
    SELECT country, video_id, views, coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category_name,
           CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day,
           CAST(unnest(range(7)) AS INT) AS days_back
    FROM trending_videos v LEFT JOIN video_categories c USING (category_id)
)
SELECT trending_day - days_back AS window_start, country, category_name, count(video_id) AS video_count,
       avg(views) AS avg_views
FROM spread
WHERE trending_day IS NOT NULL
GROUP BY 1, 2, 3
