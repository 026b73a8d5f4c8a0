WITH named AS (
    SELECT country, video_id, views, coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category_name
    FROM trending_videos v LEFT JOIN video_categories c USING (category_id)
)
SELECT ['country_category', 'country', 'category', 'all'][grouping(country, category_name) + 1] AS grain,
       country, category_name, count(*) AS row_count, count(DISTINCT nullif(video_id, '#NAME?')) AS distinct_videos,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views, avg(views) AS avg_views
FROM named
GROUP BY CUBE (country, category_name)
HAVING count(*) > 0
