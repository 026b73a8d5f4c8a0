WITH rated AS (
    SELECT *, (CAST(likes AS DOUBLE) + comment_count) / nullif(views, 0) * 100 AS engagement_rate
    FROM trending_videos
)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY engagement_rate DESC, row_ord) AS INT) AS rank,
       row_ord, video_id, title, views, engagement_rate
FROM rated
WHERE engagement_rate IS NOT NULL
QUALIFY rank <= 10
