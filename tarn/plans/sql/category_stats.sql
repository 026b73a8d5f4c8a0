SELECT country, coalesce(c.category_name, CAST(v.category_id AS VARCHAR)) AS category_name,
       count(video_id) AS video_count, avg(views) AS avg_views, avg(likes) AS avg_likes,
       avg(comment_count) AS avg_comments
FROM trending_videos v LEFT JOIN video_categories c USING (category_id)
GROUP BY 1, 2
ORDER BY country, video_count DESC, 2 NULLS LAST
