SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY views DESC, row_ord) AS INT) AS rank,
       row_ord, video_id, title, channel_title, views
FROM trending_videos
WHERE views IS NOT NULL
QUALIFY rank <= 10
