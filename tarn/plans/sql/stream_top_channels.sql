WITH merged AS (
    SELECT * FROM trending_videos
    QUALIFY row_number() OVER (PARTITION BY country, video_id ORDER BY loaded_at DESC, row_ord) = 1
), channels AS (
    SELECT country, channel_title, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
           count(video_id) AS video_count
    FROM merged
    WHERE channel_title IS NOT NULL
    GROUP BY country, channel_title
)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY total_views DESC, channel_title) AS INT) AS rank,
       channel_title, total_views, video_count
FROM channels
QUALIFY rank <= 5
